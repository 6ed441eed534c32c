"""Threshold-scaled sketches of documents, in built-in functions only.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. Unlike a sketch of
fixed size it grows with its text, and any two texts keep or drop a shingle alike. So the share of a
short text that a very long one contains can be read off their sketches, and the sketch of several
texts is the union of theirs. A sketch is a sorted array of non-negative 63-bit numbers.

A text that has no hash in that range keeps its smallest one. Otherwise most texts of a few words
would have the same empty sketch, and pass for copies of each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeout.llm.spans import let
from fadeout.llm.texts import WORD_PATTERN, null_to_empty

SCALE = 8


def scaled_sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = 5
) -> Column:
    """The sketch of a text's lower-case word shingles.

    A text with too few words has them all as its one shingle. Only a null or blank text has an
    empty sketch.
    """

    def kept(values: Column) -> Column:
        return F.array_append(_sample_hashes(values, scale), F.array_min(values))

    def hashes(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        hashed = F.transform(
            starts,
            lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(shingle_words))),
        )
        unsigned = F.transform(hashed, lambda value: F.shiftrightunsigned(value, 1))
        return F.when(F.size(words) > 0, let(unsigned, kept)).otherwise(F.array())

    words = F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(WORD_PATTERN), 0)
    return F.sort_array(F.array_distinct(let(words, hashes)))


def fingerprint_documents(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = 5
) -> DataFrame:
    """Per row: ``doc_id``, its ``sketch``, and that as a string, the ``fingerprint``.

    Each row is sketched alone, so equal texts have equal fingerprints whatever their ids.
    Texts of any length are read whole, other columns are ignored, and no rows give no rows.
    """
    sketches = docs.select(
        "doc_id", scaled_sketch("text", scale, shingle_words).alias("sketch")
    )
    return sketches.withColumn("fingerprint", sketch_to_hex("sketch"))


def downsample_sketch(sketch: Column | str, scale: int) -> Column:
    """The sketch that the same text has at a greater ``scale``."""
    return F.filter(sketch, lambda value, i: (value <= _max_hash(scale)) | (i == 0))


def merge_sketches(*sketches: Column | str, scale: int = SCALE) -> Column:
    """The sketch of all the shingles of several texts, from theirs at ``scale`` or a finer one."""
    return downsample_sketch(F.sort_array(F.array_distinct(F.concat(*sketches))), scale)


def containment(part: Column | str, whole: Column | str, scale: int = SCALE) -> Column:
    """The estimated share of ``part``'s shingles that ``whole`` has too.

    It is null if ``part`` has no hash in the range of ``scale``, as only those are sure to be kept.
    """
    sample = _sample_hashes(part, scale)
    return F.try_divide(F.size(F.array_intersect(sample, whole)), F.size(sample))


def jaccard_similarity(one: Column | str, other: Column | str) -> Column:
    """The estimated Jaccard similarity. Equal sketches have 1, even empty ones."""
    share = F.try_divide(
        F.size(F.array_intersect(one, other)), F.size(F.array_union(one, other))
    )
    return F.coalesce(share, F.lit(1.0))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Sixteen hexadecimal digits per hash."""
    digits = F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def _max_hash(scale: int) -> int:
    return (2**63 - 1) // scale


def _sample_hashes(hashes: Column | str, scale: int) -> Column:
    return F.filter(hashes, lambda value: value <= _max_hash(scale))
