"""Handing texts to tasks, and splitting them into words there, a bounded slice at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITESPACE_CHARS}]+"
ALPHANUMERIC = r"\p{L}\p{M}\p{N}"
SLICE_BYTES = 2 << 20

_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


class TokenizedTexts(NamedTuple):
    """All words of some texts in order: the i-th is ``distinct[codes[i]]``, in text ``rows[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each word."""
        spelled = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, spelled), np.uint64)[
            self.codes
        ]


def null_to_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` and a ``text`` that is never null."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), null_to_empty().alias("text")
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most one text more than ``SLICE_BYTES``."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=-1))
        for start, stop in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, stop - start)
        # Workers outlive their tasks, and would keep the memory of their largest batch.
        pa.default_memory_pool().release_unused()


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """The matches of ``WORD``."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.dictionary_encode()
    rows = pc.list_parent_indices(pieces).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[filled], rows[filled]
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Runs of letters and digits of any script, in lower case."""
    # Other punctuation than ASCII's is rare, so the slower replacement by pattern is kept for it.
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), rf"[^\x00-\x7F{ALPHANUMERIC}]", " "
    )
    validity, offsets, data = lowered.buffers()
    spaced = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    buffers = [validity, offsets, spaced]
    return tokenize_whitespace(
        pa.Array.from_buffers(lowered.type, len(lowered), buffers)
    )
