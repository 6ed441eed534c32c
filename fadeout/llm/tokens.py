"""Encode texts as token ids on the executors."""

import json
from collections.abc import Callable
from contextlib import suppress

import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[str], list[int]]:
    """Return an executor-side encoder that matches ``tokenizers`` and adds no special tokens.

    The file is read on the driver and broadcast, so executors need no access to it. Plain
    byte-level BPE uses ``tiktoken``, which produces the same ids six times as fast.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    tiktoken_bc = spark.sparkContext.broadcast(
        _to_tiktoken_encoding(json.loads(tokenizer.to_str()))
    )

    def encode(text: str) -> list[int]:
        if tiktoken_bc.value:
            # tiktoken's regex engine fails on a run of about a million whitespace characters.
            with suppress(ValueError):
                return tiktoken_bc.value.encode(text, allowed_special="all")
        return tokenizer_bc.value.encode(text, add_special_tokens=False).ids

    return encode


def _to_tiktoken_encoding(spec: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer spec to tiktoken, or return None if merge ranks cannot represent it."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(model[option] for option in _MODEL_OPTIONS)
        and len(added) <= 1
        and not any(token[option] for token in added for option in _TOKEN_OPTIONS)
        and all(
            model["vocab"][a + b] == i for i, (a, b) in enumerate(model["merges"], 256)
        )
    )
    if not is_plain_bpe:
        return None
    # Vocabulary files store printable bytes as themselves, and the rest as code points from 256 on.
    printable = [b for b in range(256) if chr(b).isprintable() and b != 32]
    non_printable = [b for b in range(256) if b not in printable]
    code_point_to_byte = dict(enumerate(non_printable, 256))
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(model["merges"])
    }
    special = {token["content"]: token["id"] for token in added}
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special,
    )
