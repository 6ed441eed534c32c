"""Two interpolated Kneser-Ney bigram models, one per class, with shared backoff counts.

For a class with bigram counts c and discount D::

    P(w | h) = max(c(h, w) - D, 0) / c(h)  +  backoff(h) * P(w)

``P(w)`` is estimated from continuation counts: the number of distinct words that precede w.
Class-specific counts are used only for *marked* bigrams and words, those whose frequencies differ
clearly between the classes. All others are smoothed using the pooled counts of both classes. Rare
n-grams and small chance differences therefore favor neither class. With two independent models,
noise from hundreds of common words would outweigh the few discriminative ones.

The models are DataFrames that cover the full training vocabulary and grow with it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeout.llm.skew import checkpoint_and_count, skew_safe_left_join
from fadeout.llm.texts import tokenize_alphanumeric, slice_batches, null_to_empty

CLASSES = ("ordinary", "toxic")
BIGRAM_COLUMNS = ("history", "word")
STEM_LENGTHS = range(3, 9)
DISCOUNT = 0.75
# The history of the first word in a text.
START_TOKEN = ""


def per_class(expr_fn: Callable[[str], Column], suffix: str = "") -> list[Column]:
    return [expr_fn(label).alias(label + suffix) for label in CLASSES]


def word_and_stems(word_col: str) -> Column:
    """Return a deduplicated array of the word and its candidate stems (prefixes)."""
    return F.array_distinct(
        F.array(word_col, *(F.substring(word_col, 1, n) for n in STEM_LENGTHS))
    )


def bigram_hash() -> Column:
    """Return a 64-bit hash of ``history`` and ``word``; the lowest bit depends only on ``word``."""
    return F.shiftleft(F.xxhash64("history"), 1).bitwiseXOR(F.xxhash64("word"))


def count_ngrams(
    texts: DataFrame,
    key: str,
    *token_cols: str,
    wanted: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Return n-grams, one column per token, with their count ``n`` per batch slice and key.

    ``wanted`` filters n-grams by the :func:`bigram_hash` of their last two words. Filtering the
    result instead would first copy all n-grams to the JVM, and a Python filter would need a second
    worker per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = tokenize_alphanumeric(batch["text"])
            keys = batch[key].dictionary_encode()
            vocab = pa.concat_arrays(
                [tokens.distinct, pa.array([START_TOKEN], tokens.distinct.type)]
            )
            codes = [tokens.codes]
            for _ in token_cols[1:]:
                codes.insert(
                    0, _lag_within_rows(codes[0], tokens.rows, len(tokens.distinct))
                )
            ngrams = np.array([keys.indices.to_numpy()[tokens.rows], *codes])
            if wanted:
                hashes = _xxhash64(vocab)
                ngrams = ngrams[:, wanted(hashes[ngrams[-2]] << 1 ^ hashes[ngrams[-1]])]
            ngrams = ngrams[:, np.lexsort(ngrams)]
            group_starts = np.flatnonzero(np.diff(ngrams, prepend=-1).any(axis=0))
            key_codes, *token_codes = ngrams[:, group_starts]
            counts = np.diff(group_starts, append=ngrams.shape[1])
            columns = [
                keys.dictionary.take(key_codes),
                *map(vocab.take, token_codes),
                counts,
            ]
            yield pa.record_batch(columns, names=[key, *token_cols, "n"])

    fields = [
        f"{key} {dict(texts.dtypes)[key]}",
        *(f"{c} string" for c in token_cols),
        "n long",
    ]
    return texts.select(key, null_to_empty().alias("text")).mapInArrow(
        count_partition, ", ".join(fields)
    )


@dataclass(frozen=True)
class Stemming:
    """Lookup table from each ``spelling`` to its longest marked ``stem``, if it has one."""

    table: DataFrame
    size: int | None = None

    @classmethod
    def of(cls, words: DataFrame, marked_words: DataFrame) -> "Stemming":
        """Build the lookup table. Both inputs must have a ``word`` column."""
        stems = words.select("word", F.explode(word_and_stems("word"))).toDF(
            "spelling", "stem"
        )
        matched = stems.join(marked_words.selectExpr("word AS stem"), "stem")
        return cls(matched.groupBy("spelling").agg(F.max("stem").alias("stem")))

    def stored(self) -> "Stemming":
        return Stemming(*checkpoint_and_count(self.table))

    def apply(self, bigrams: DataFrame) -> DataFrame:
        """Replace words with their stems and flag bigrams that contain a stem as ``stemmed``."""
        bigrams = bigrams.withColumn("stemmed", F.lit(False))
        for token_col, other_col in (BIGRAM_COLUMNS, BIGRAM_COLUMNS[::-1]):
            joined = skew_safe_left_join(
                bigrams,
                self.table.toDF(token_col, "stem"),
                token_col,
                other_col,
                self.size,
            )
            is_stemmed = F.expr("stemmed OR stem IS NOT NULL")
            updates = {token_col: F.coalesce("stem", token_col), "stemmed": is_stemmed}
            bigrams = joined.withColumns(updates).drop("stem")
        return bigrams


@dataclass(frozen=True)
class ClassModels:
    """Model tables with one column per class. ``unseen`` is the out-of-vocabulary ``P(w)``."""

    discounted: DataFrame
    backoff: DataFrame
    continuation: DataFrame
    unseen: dict[str, float]
    n_marked: int

    @classmethod
    def estimate(
        cls,
        bigram_counts: DataFrame,
        history_counts: DataFrame,
        continuation_counts: DataFrame,
    ) -> "ClassModels":
        """Estimate the models from counts per marked bigram, per ``history`` and per ``word``.

        The history and continuation counts cover all bigrams, marked or not. The continuation
        counts include every word, with a ``marked`` flag.
        """
        history_totals = history_counts.select("history", *per_class(F.col, "_total"))
        discounted_probs = per_class(
            lambda c: _apply_discount(c) / F.greatest(f"{c}_total", F.lit(1))
        )
        discounted, n_bigrams = checkpoint_and_count(
            bigram_counts.join(history_totals, "history").select(
                *BIGRAM_COLUMNS, *discounted_probs
            )
        )
        backoff = discounted.groupBy("history").agg(*per_class(lambda c: 1 - F.sum(c)))

        def discounted_count(label: str) -> Column:
            return F.when(F.col("marked"), _apply_discount(label)).otherwise(0)

        pooled_count = sum(map(F.col, CLASSES)) + 1
        agg_exprs = [
            F.count("*").alias("words"),
            F.sum(pooled_count).alias("shared"),
            *per_class(F.sum),
        ]
        agg_exprs += per_class(lambda c: F.sum(discounted_count(c)), "_own")
        aggregated = continuation_counts.groupBy("marked").agg(*agg_exprs)
        groups = {False: dict.fromkeys(aggregated.columns, 0)}
        groups |= {row.marked: row.asDict() for row in aggregated.collect()}
        # Treat all out-of-vocabulary words as one additional unmarked word.
        groups[False]["shared"] += 1
        totals = {
            c: sum(group[c] + DISCOUNT for group in groups.values()) for c in CLASSES
        }

        def pooled_weight(label: str, is_marked: bool) -> float:
            group = groups.get(is_marked)
            return (
                (group[label] - group[f"{label}_own"] + DISCOUNT) / group["shared"]
                if group
                else 0
            )

        def smoothed_prob(label: str) -> Column:
            weight = F.when(F.col("marked"), pooled_weight(label, True)).otherwise(
                pooled_weight(label, False)
            )
            return (discounted_count(label) + weight * pooled_count) / totals[label]

        continuation = continuation_counts.select(
            "word", "marked", *per_class(smoothed_prob)
        )
        oov_probs = {
            label: pooled_weight(label, False) / totals[label] for label in CLASSES
        }
        n_words = groups[True]["words"] if True in groups else 0
        return cls(discounted, backoff, continuation, oov_probs, n_words + n_bigrams)

    def probabilities(self, bigrams: DataFrame) -> DataFrame:
        """Add ``P(word | history)`` for each class. ``bigrams`` must already be stemmed."""
        joined = bigrams
        for table, join_keys, suffix in (
            (self.continuation, ["word"], "_alone"),
            (self.backoff, ["history"], "_backoff"),
            (self.discounted, [*BIGRAM_COLUMNS], "_own"),
        ):
            joined = joined.join(
                table.select(*join_keys, *per_class(F.col, suffix)), join_keys, "left"
            )

        def interpolated_prob(label: str) -> Column:
            continuation_prob = F.coalesce(f"{label}_alone", F.lit(self.unseen[label]))
            backoff = F.coalesce(f"{label}_backoff", F.lit(1))
            return F.coalesce(f"{label}_own", F.lit(0)) + backoff * continuation_prob

        return joined.select(*bigrams.columns, *per_class(interpolated_prob))

    def log_likelihoods(self, texts: DataFrame, key: str) -> DataFrame:
        """Return each class's per-word log-likelihood by ``key``, omitting keys with no words."""
        words = count_ngrams(texts, key, "word").select("word").distinct()
        stemming = Stemming.of(words, self.continuation.filter("marked"))
        probs = self.probabilities(
            stemming.apply(count_ngrams(texts, key, *BIGRAM_COLUMNS))
        )
        means = per_class(lambda label: F.sum(F.col("n") * F.log(label)) / F.sum("n"))
        return probs.groupBy(key).agg(*means)

    @cached_property
    def log_ratio(self) -> Column:
        """Per-word log-likelihood ratio of ``text`` (toxic over ordinary), with no shuffle.

        The pooled counts cancel in the ratio, so it is exact even though only the ``n_marked``
        words and bigrams are broadcast.
        """
        ratio = F.log(F.col("toxic") / F.col("ordinary")).alias("ratio")
        stems = self.continuation.filter("marked").select("word", ratio).toArrow()
        histories = self.backoff.select("history", ratio).toArrow()
        bigrams = (
            self.probabilities(self.discounted.select(*BIGRAM_COLUMNS))
            .select(*BIGRAM_COLUMNS, ratio)
            .toArrow()
        )
        chunks = [
            *stems["word"].chunks,
            *bigrams["history"].chunks,
            *bigrams["word"].chunks,
        ]
        vocab = pa.chunked_array(chunks, stems["word"].type).unique()

        def encode_words(words: pa.ChunkedArray) -> np.ndarray:
            return pc.index_in(words, vocab).to_numpy().astype(np.int64)

        vocab_size, n_stems = len(vocab) + 1, len(stems)
        unigram_ratios = np.full(
            vocab_size, np.log(self.unseen["toxic"] / self.unseen["ordinary"])
        )
        unigram_ratios[:n_stems] = stems["ratio"].to_numpy()
        backoff_ratios = np.zeros(vocab_size)
        backoff_ratios[encode_words(histories["history"])] = histories[
            "ratio"
        ].to_numpy()
        keys = encode_words(bigrams["history"]) * vocab_size + encode_words(
            bigrams["word"]
        )
        order = np.argsort(keys)
        broadcast_model = self.discounted.sparkSession.sparkContext.broadcast(
            (
                vocab,
                unigram_ratios,
                backoff_ratios,
                keys[order],
                bigrams["ratio"].to_numpy()[order],
            )
        )

        @F.arrow_udf("double")
        def mean_log_ratio(texts: pa.Array) -> pa.Array:
            vocab, unigram_ratios, backoff_ratios, marked_keys, bigram_ratios = (
                broadcast_model.value
            )
            means = [np.empty(0)]
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                tokens = tokenize_alphanumeric(batch["text"])
                words = tokens.distinct.cast(vocab.type)
                prefixes = [
                    pc.utf8_slice_codeunits(words, 0, n) for n in reversed(STEM_LENGTHS)
                ]
                stem_ids = [
                    pc.index_in(form, vocab[:n_stems]) for form in (words, *prefixes)
                ]
                vocab_ids = pc.coalesce(*stem_ids, pc.index_in(words, vocab)).fill_null(
                    len(vocab)
                )
                token_ids = vocab_ids.to_numpy().astype(np.int64)[tokens.codes]
                prev_ids = _lag_within_rows(
                    token_ids,
                    tokens.rows,
                    vocab.index(START_TOKEN).as_py() % vocab_size,
                )
                scores = backoff_ratios[prev_ids] + unigram_ratios[token_ids]
                keys = prev_ids * vocab_size + token_ids
                is_marked = pc.is_in(keys, pa.array(marked_keys)).to_numpy(
                    zero_copy_only=False
                )
                scores[is_marked] = bigram_ratios[
                    np.searchsorted(marked_keys, keys[is_marked])
                ]
                lengths = np.bincount(tokens.rows, minlength=len(batch)).clip(1)
                means.append(np.bincount(tokens.rows, scores, len(batch)) / lengths)
            return pa.array(np.hstack(means))

        return mean_log_ratio(null_to_empty())


def _apply_discount(count_col: str) -> Column:
    return F.greatest(F.col(count_col) - DISCOUNT, F.lit(0))


def _xxhash64(words: pa.Array) -> np.ndarray:
    """Hash each word with seed 42 to match Spark's ``xxhash64`` bit for bit."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, word_bytes, repeat(42)), np.uint64)


def _lag_within_rows(
    token_ids: np.ndarray, row_ids: np.ndarray, start_id: int
) -> np.ndarray:
    return np.where(np.diff(row_ids, prepend=-1), start_id, np.roll(token_ids, 1))
