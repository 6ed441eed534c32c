"""Mix data sources to target weights using a low-discrepancy schedule.

Each source is reshuffled every epoch and split into blocks with a fixed word count. The output is a
sequence of slots. Slot i is assigned to the source whose cumulative weight interval contains the
i-th point of the golden-ratio sequence. A source's k-th slot receives its k-th block. Unlike random
sampling, this keeps any contiguous range of slots close to the target proportions.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeout.llm.skew import skew_safe_left_join, with_prefix_sums
from fadeout.llm.texts import WORD_PATTERN, null_to_empty
from fadeout.operators.ordering import with_position
from fadeout.storage import checkpoint

_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
_POINTS_PER_CELL = 1024


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    return F.array(*map(F.lit, weights))[F.col("source_rank") % len(weights)]


def named_weights(weights: Mapping[str | None, float], default: float = 0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = (F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items())
    return F.coalesce(*cases, F.lit(default))


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`.

    Each row of ``segments`` maps part of a document to a block for one ``epoch``: ``words`` words,
    starting at the document's ``first_word``, are placed at ``block_offset`` in the ``slot``.
    """

    rows: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target``, words ``taken`` and ``source`` per input row."""
        sampled_words = self.segments.groupBy("row").agg(F.sum("words").alias("taken"))
        row_usage = self.rows.join(sampled_words, "row", "left").fillna(0, "taken")
        return row_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, docs: DataFrame, in_slot_order: bool = False) -> DataFrame:
        """Return the sampled rows of ``docs`` with all columns, once per epoch they appear in.

        Texts are never truncated: the document that crosses a source's target is included if at
        least half of it was sampled. Sorting by slot requires a second shuffle of the texts.
        """
        samples = self.segments.groupBy("row", "identity", "size", "epoch").agg(
            F.sum("words").alias("words"),
            F.min(F.struct("slot", "block_offset")).alias("place"),
        )
        keyed_docs = docs.select(
            _document_key().alias("identity"), F.struct("*").alias("document")
        )
        selected = samples.filter("2 * words >= size")
        mixed = keyed_docs.dropDuplicates(["identity"]).join(selected, "identity")
        return (mixed.orderBy("place") if in_slot_order else mixed).select("document.*")


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    seed: int = 0,
) -> MixResult:
    """Build a mix of ``docs`` (``doc_id, text, source``) with ``budget`` times their word count.

    ``weight`` is an expression over ``source``, ``source_rank`` and ``source_size``. Each source's
    target is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.
    Each source contributes exactly its target word count, rounded down, so its last block may be
    partial.

    A null source is treated as a regular source, and a null or negative weight as 0. Texts with no
    words are never sampled. Duplicate rows and rows with a null ID count as separate documents. The
    result is deterministic for the given rows and seed, regardless of row order or partitioning.
    Texts are read in full, other columns are ignored, and empty input produces empty output.
    """
    if min(budget, max_epochs, block_words) <= 0:
        raise ValueError("budget, max_epochs and block_words must be positive")
    doc_sizes = checkpoint(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            _document_key().alias("identity"),
            F.regexp_count(null_to_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources = _with_target_word_counts(doc_sizes, weight, budget, max_epochs)
    sources = sources.withColumn("n_blocks", F.ceil(F.floor("target") / block_words))
    prefix_sum_cols = {"first_block": "n_blocks", "words_before": "source_size"}
    sources = checkpoint(with_prefix_sums(sources, ["source_rank"], **prefix_sum_cols))
    n_sources, n_slots = sources.agg(F.count("*"), F.sum("n_blocks")).first()
    # Hash the source name to get a non-null join key whose size doesn't depend on the name's length.
    join_key = F.coalesce(F.md5(F.col("source").cast("string")), F.lit(""))
    keyed_sources = sources.withColumn("key", join_key).drop("source")
    rows = skew_safe_left_join(
        doc_sizes.withColumn("key", join_key), keyed_sources, "key", "row", n_sources
    )

    blocks = _split_into_blocks(rows, math.ceil(max_epochs), block_words, seed)
    return MixResult(
        rows,
        blocks.join(_schedule_blocks(sources, n_slots or 0), "block").drop("block"),
    )


def golden_stride(n_slots: int) -> int:
    """Return a stride coprime to ``n_slots`` and close to ``n_slots`` divided by the golden ratio.

    A coprime stride visits every residue, so each source gets exactly its number of slots. Among
    nearby candidates, the one with the smallest continued-fraction terms has the most even spread.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, a, b = 0, n_slots, stride
        while b:
            total, a, b = total + a // b, b, a % b
        return total

    ideal = round(n_slots * _GOLDEN_FRACTION)
    candidates = sorted(
        range(max(1, ideal - 64), ideal + 65), key=lambda stride: abs(stride - ideal)
    )
    return min(
        [s for s in candidates if math.gcd(s, n_slots) == 1][:16],
        key=sum_partial_quotients,
    )


def _document_key() -> Column:
    return F.struct(
        "doc_id", F.xxhash64("source", F.isnull("source"), "text").alias("content")
    )


def _with_target_word_counts(
    doc_sizes: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Compute source targets by water-filling: raise words per unit weight until the budget is met."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked, _ = with_position(source_sizes, F.asc_nulls_last("source"))
    sources = checkpoint(ranked.withColumnRenamed("position", "source_rank"))
    weight = F.greatest(weight.cast("double"), F.lit(0.0))
    max_words = F.col("source_size") * float(max_epochs)
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * rate >= max_words
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * rate, max_words))
        rate = max(rate, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _schedule_blocks(sources: DataFrame, n_slots: int) -> DataFrame:
    """Return ``slot, block`` assignments, with blocks numbered globally in source order."""
    point = (
        F.col("slot").cast("decimal(19, 0)") * golden_stride(n_slots) % max(n_slots, 1)
    )
    slots = (
        sources.sparkSession.range(n_slots)
        .toDF("slot")
        .withColumn("point", point.cast("long"))
    )
    first = F.col("first_block")
    last = F.col("first_block") + F.col("n_blocks") - 1
    # Bin the points and intervals to turn the range join into an equi-join without key skew.
    cells = F.sequence(
        F.floor(first / _POINTS_PER_CELL), F.floor(last / _POINTS_PER_CELL)
    )
    intervals = sources.filter("n_blocks > 0").withColumn("cell", F.explode(cells))
    binned_slots = slots.withColumn("cell", F.floor(F.col("point") / _POINTS_PER_CELL))
    assigned_slots = binned_slots.join(intervals, "cell").filter(
        F.col("point").between(first, last)
    )
    ranked, _ = with_position(
        assigned_slots.select("first_block", "slot"), "first_block", "slot"
    )
    return ranked.select("slot", F.col("position").alias("block"))


def _split_into_blocks(
    df: DataFrame, n_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's epochs and split the documents into segments at block boundaries."""
    doc_epochs = df.filter("size > 0").withColumn(
        "epoch", F.explode(F.lit(list(range(n_epochs))))
    )
    doc_epochs = doc_epochs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "identity")
    )
    sort_cols = ["source_rank", "epoch", "draw", "doc_id", "row"]
    doc_offsets = with_prefix_sums(doc_epochs.drop("key"), sort_cols, start="size")
    start = F.col("start") - n_epochs * F.col("words_before")
    stop = F.least(start + F.col("size"), F.floor("target"))
    doc_offsets = doc_offsets.withColumns({"start": start, "stop": stop})
    block_index = F.expr(
        f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))"
    )
    segments = doc_offsets.filter("start < stop").withColumn("nth", block_index)
    segment_start = F.greatest("start", F.col("nth") * block_words)
    return segments.select(
        (F.col("first_block") + F.col("nth")).alias("block"),
        *("row", "identity", "doc_id", "source", "size", "epoch"),
        (segment_start % block_words).alias("block_offset"),
        (segment_start - F.col("start")).alias("first_word"),
        (F.least("stop", (F.col("nth") + 1) * block_words) - segment_start).alias(
            "words"
        ),
    )
