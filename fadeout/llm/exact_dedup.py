"""Exact deduplication by two-pass Bloom filtering.

Texts are compared after collapsing each whitespace run to one space; null equals empty. The first
pass counts the text hashes in a Bloom filter. The second probes it for each row: rows known to be
unique skip the shuffle, and only candidate duplicates are shuffled and grouped by their full
SHA-256. False positives thus add a little shuffling but never change the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeout.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from fadeout.llm.skew import skew_safe_left_join
from fadeout.llm.texts import WHITESPACE_CHARS, null_to_empty
from fadeout.storage import checkpoint

# Skips single spaces, which account for most whitespace and need no replacement.
_IRREGULAR_WHITESPACE = rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))"


def text_digest(text: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of the whitespace-normalized text."""
    return F.unhex(
        F.sha2(F.regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE, " "), 256)
    )


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    ``keep_id`` is the smallest id among equal texts. Duplicate rows each count towards
    ``group_size`` and get the same result. A null id is kept only if its group has no non-null id.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    digests = checkpoint(docs.select("doc_id", text_digest().alias("digest")))
    is_candidate = BloomFilter.of(digests, "digest", 2, max_filter_bytes).might_hold(
        "digest"
    )
    unique_docs = digests.filter(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    candidates = checkpoint(digests.filter(is_candidate))
    groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return unique_docs.unionByName(
        skew_safe_left_join(candidates, groups, "digest", spread_by="doc_id")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep the row with the smallest id for each distinct text, with all columns unchanged.

    Duplicate rows collapse to one, and null ids rank last. Each task deduplicates its own rows
    before the shuffle, so large duplicate groups do not cause skew.
    """
    is_candidate = BloomFilter.of(docs, text_digest(), 2, max_filter_bytes).might_hold(
        text_digest()
    )
    candidates = docs.filter(is_candidate).select(
        text_digest().alias("digest"),
        F.struct(F.isnull("doc_id"), "doc_id").alias("rank"),
        F.struct("*").alias("row"),
    )
    deduplicated = candidates.groupBy("digest").agg(
        F.min_by("row", "rank").alias("row")
    )
    return docs.filter(~is_candidate).union(deduplicated.select("row.*"))
