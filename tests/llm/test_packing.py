"""Tests for tokenization, packing patterns and lossless recovery of documents from sequences."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fadeout.llm import queries
from fadeout.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from fadeout.llm.packing_patterns import best_fit_decreasing, choose_patterns
from fadeout.llm.tokens import broadcast_encoder
from fadeout.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    read_parquet_rows,
)

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(BYTE_BPE)


def reference_chunks(doc_id, text, capacity: int) -> list[tuple]:
    ids = np.array(
        TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
    )
    offsets = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
    chunks = enumerate(zip(offsets, np.split(ids, offsets[1:])))
    return [
        (doc_id, piece, start, len(chunk), chunk.tobytes())
        for piece, (start, chunk) in chunks
    ]


def get_packed_lengths(packed_rows: list, capacity: int) -> list[int]:
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return list(lengths.values())


@pytest.fixture(scope="module")
def encode(spark):
    return broadcast_encoder(spark, BYTE_BPE)


def test_query_packs_all_tokens_within_one_sequence_of_optimal(spark, small_data):
    packed_rows = queries.sequence_packing(spark, small_data).collect()
    docs = read_parquet_rows(small_data)
    pieces = [
        piece
        for doc in docs
        for piece in reference_chunks(doc["doc_id"], doc["text"], 2048)
    ]
    assert_same_rows(
        [row[:5] for row in packed_rows], [(*p[:4], zlib.crc32(p[4])) for p in pieces]
    )
    lengths = get_packed_lengths(packed_rows, 2048)
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_edge_case_rows_round_trip_through_sequences(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(make_edge_case_documents(spark), BYTE_BPE, 500), 500
    )
    rows = packed_df.drop("ids").collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    recovered = [
        (*row[:4], sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length])
        for row in rows
    ]
    assert_same_rows(
        recovered,
        [p for i, text, _ in EDGE_CASE_ROWS for p in reference_chunks(i, text, 500)],
    )
    assert sorted(get_packed_lengths(rows, 500)) == sorted(
        row.length for row in sequences.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_edge_case_documents(spark, []), BYTE_BPE)
        ).collect()
        == []
    )


def test_packing_of_tied_lengths_is_independent_of_partitioning(spark, many_partitions):
    columns = (
        "id div 2 AS doc_id",
        "0 AS piece",
        "if(id < 2000, 7L, id % 50 + 1) AS length",
    )
    pieces_df = spark.range(3000).selectExpr(
        *columns, "'mine' AS row", "'old' AS offset"
    )
    packed = pack_pieces(pieces_df, 50).collect()
    assert_same_rows(pack_pieces(pieces_df.repartition(3), 50), packed)
    assert np.mean(get_packed_lengths(packed, 50)) > 49.5 and {
        row.row for row in packed
    } == {"mine"}


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    pieces_df = create_local_df(
        spark, [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(pieces_df, 10)


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_patterns_use_each_piece_once_within_capacity(counts):
    for patterns in (choose_patterns(counts, 40), best_fit_decreasing(counts, 40)):
        used = Counter()
        for pattern in patterns:
            assert (
                0 <= pattern.gap == 40 - sum(pattern.pieces.elements())
                and pattern.sequences
            )
            used.update(
                {length: n * pattern.sequences for length, n in pattern.pieces.items()}
            )
        assert used == Counter(counts) and len(patterns) <= 4 * len(counts)


def test_complement_matching_uses_fewer_sequences_than_best_fit():
    counts = {5: 2, 4: 2, 3: 2}
    assert sum(pattern.sequences for pattern in best_fit_decreasing(counts, 12)) == 3
    assert choose_patterns(counts, 12) == [(Counter([5, 4, 3]), 2, 0)]
    first_pattern, _ = choose_patterns({11: 1, 8: 1, 4: 1, 3: 1, 2: 1}, 20)
    assert first_pattern.pieces == Counter([11, 4, 3, 2])


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text() | st.sampled_from([" ", "  ", "\n", "'s", "<|endoftext|>"])).map(
        "".join
    )
)
@example(" " * 1_200_000 + "x")
@example("ab" * 20_000)
def test_token_ids_match_tokenizers_library(encode, text):
    assert encode(text) == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_encoder_supports_other_tokenizer_types(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Two  WORDS"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert broadcast_encoder(spark, path)(text) == expected
