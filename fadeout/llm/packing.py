"""Pack documents into fixed-capacity training sequences, splitting only those that exceed it.

Packing is global across the corpus. Spark computes a histogram of piece lengths, packing patterns
are chosen from it (see :mod:`fadeout.llm.packing_patterns`), and each piece is assigned a slot by
its rank among pieces of the same length. Token ids are serialized as little-endian uint32 bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fadeout.llm.packing_patterns import PackingPattern, choose_patterns
from fadeout.llm.texts import select_id_and_text, slice_batches
from fadeout.llm.tokens import broadcast_encoder
from fadeout.operators.ordering import with_position
from fadeout.session import create_local_df
from fadeout.storage import create_scratch_dir, write_table

MAX_SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "length long, first long, last long, each long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. Only a document's first piece can be shorter than
    ``capacity``. A null or empty text yields just ``eos_id``. Duplicate rows and rows with a null
    id are treated as separate documents.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_file)
    schema = to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA))

    def split_document(doc_id: int, text: str) -> Iterator[tuple]:
        ids = np.array(encode(text) + [eos_id], "<u4")
        first_stop = (len(ids) - 1) % capacity + 1
        for piece_index, stop in enumerate(range(first_stop, len(ids) + 1, capacity)):
            start = max(stop - capacity, 0)
            yield doc_id, piece_index, start, stop - start, ids[start:stop].tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            pieces = [
                piece for row in batch.to_pylist() for piece in split_document(**row)
            ]
            yield pa.record_batch(list(zip(*pieces)), schema=schema)

    return select_id_and_text(docs).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` columns.

    Sequence ids start at 0, and pieces are contiguous within a sequence. Pieces of equal length are
    assigned in a seeded random order, so duplicate documents get different neighbours. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all other columns are preserved.
    """
    spark = pieces.sparkSession
    with_row_ids = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("whole")
    )
    staged = write_table(
        with_row_ids, create_scratch_dir(spark, "pieces"), {"compression": "zstd"}
    )
    keys = staged.select("row", "whole.doc_id", "whole.piece", "whole.length")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(keys.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    placements = create_local_df(
        spark, _iter_placements(choose_patterns(counts, capacity)), _PLACEMENT_SCHEMA
    )

    ordered, _ = with_position(keys, "doc_id", "piece", "length")
    hashed = ordered.select(
        "row", "length", F.xxhash64(F.lit(seed), "position").alias("draw")
    )
    ranked, _ = with_position(hashed, "length", "draw")
    assignments = ranked.join(F.broadcast(placements), "length").where(
        "position BETWEEN first AND last"
    )
    assignments = assignments.selectExpr(
        "row",
        "first_sequence + (position - first) div each AS sequence_id",
        "first_offset + (position - first) % each * length AS offset",
    )
    # Use a shuffle hash join to avoid sorting the rows that carry the token ids.
    joined = staged.join(assignments.hint("shuffle_hash"), "row")
    return joined.select("whole.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns ``sequence_id, length, ids``, plus the pieces' ``doc_ids`` and ``offsets`` for masking.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple]:
    """Yield rows that map position ranges of the length-sorted pieces to sequences and offsets."""
    allocations, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.pieces.items():
            allocations.append(
                (
                    length,
                    sequence_id,
                    offset,
                    per_sequence,
                    per_sequence * pattern.sequences,
                )
            )
            offset += per_sequence * length
        sequence_id += pattern.sequences
    position = 0
    for length, sequence_id, offset, per_sequence, n_pieces in sorted(allocations):
        yield length, position, position + n_pieces - 1, per_sequence, sequence_id, offset
        position += n_pieces
