"""Toxicity scores from class-conditional language models.

A text is scored by comparing its per-word log-likelihood under the toxic and ordinary models (see
:mod:`fadeout.llm.kneser_ney`). Spark counts every bigram in the labelled texts, and the fitted
models are stored as tables that are joined to a text's bigrams. When the marked (discriminative)
words and bigrams are few enough to broadcast, the same scores are computed without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeout.llm.bloom import BloomFilter
from fadeout.llm.kneser_ney import (
    CLASSES,
    BIGRAM_COLUMNS,
    ClassModels,
    Stemming,
    word_and_stems,
    bigram_hash,
    per_class,
    count_ngrams,
)
from fadeout.llm.skew import BROADCAST_ROWS
from fadeout.llm.texts import select_id_and_text, null_to_empty
from fadeout.storage import checkpoint, create_scratch_dir, write_table

THRESHOLD = 0.3

# Critical value of the likelihood-ratio statistic at p = 0.001.
_CHI_SQUARE_CRITICAL_VALUE = 10.83
# Per-word log-likelihood ratios beyond this are compressed so that outliers do not distort the fit.
_LINEAR_RANGE = 0.1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class ToxicityModel:
    models: ClassModels
    max_broadcast_rows: int = BROADCAST_ROWS
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and each class's per-word log-likelihood.

        The score depends only on the text, so duplicate rows score the same. A null text or one
        with no words has log-likelihoods of 0 and the score of a neutral text.
        Texts are never truncated, other columns are ignored, and empty input gives empty output.
        The log-likelihoods need a join on all bigrams, which Spark prunes unless they are selected.
        """
        rows, log_likelihoods, margin = self._fitted(docs.select("doc_id", "text"))
        likelihood_cols = per_class(log_likelihoods.get, "_log_likelihood")
        return rows.select(
            "doc_id", self._probability(margin).alias("score"), *likelihood_cols
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        rows, _, margin = self._fitted(docs.select("text", F.struct("*").alias("row")))
        return rows.filter(self._probability(margin) < threshold).select("row.*")

    def _probability(self, margin: Column) -> Column:
        return 1 / (1 + F.exp(-self.slope * margin - self.intercept))

    def _fitted(self, texts: DataFrame) -> tuple[DataFrame, dict[str, Column], Column]:
        """Return the rows, with expressions for each class's log-likelihood and for the margin."""
        keyed = texts.withColumn("digest", F.unhex(F.sha2(null_to_empty(), 256)))
        rows = keyed.join(
            self.models.log_likelihoods(keyed, "digest"), "digest", "left"
        )
        log_liks = {name: F.coalesce(name, F.lit(0.0)) for name in CLASSES}
        can_broadcast = self.models.n_marked <= self.max_broadcast_rows
        ratio = (
            self.models.log_ratio
            if can_broadcast
            else log_liks["toxic"] - log_liks["ordinary"]
        )
        return rows, log_liks, F.asinh(ratio / _LINEAR_RANGE)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    min_odds_ratio: float = 4.0,
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> ToxicityModel:
    """Fit a model on all ``docs`` labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    A word, stem or bigram is marked as discriminative if it is significantly more than
    ``min_odds_ratio`` times as frequent in one class. Any two words can form a marked bigram, and
    all marked terms are kept. With more than ``max_broadcast_rows`` of them, scoring falls back to
    joins; the scores are the same.

    Null labels and ids are ignored, and duplicate labels resolve to the highest. With only one
    class to train on, all texts score close to that class's label; with none, close to 0.
    """
    valid_labels = checkpoint(
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("boolean")).alias("label"))
        .dropna()
    )
    pruned = select_id_and_text(docs).filter(
        BloomFilter.of(valid_labels, "doc_id").might_hold("doc_id")
    )
    labelled = pruned.join(valid_labels.hint("shuffle_hash"), "doc_id").drop("doc_id")
    examples = _stored(labelled, "labelled-texts")
    model = ToxicityModel(
        _estimate_models(examples, min_odds_ratio), max_broadcast_rows
    )

    rows, _, margin = model._fitted(examples)
    rounded = rows.select(F.round(margin, 2).alias("margin"), "label")
    histogram = (
        rounded.groupBy("margin").agg(F.count("*"), F.count_if("label")).collect()
    )
    slope, intercept = _fit_platt_scaling(sorted(histogram))
    return replace(model, slope=slope, intercept=intercept)


def _estimate_models(examples: DataFrame, min_odds: float) -> ClassModels:
    def count_bigrams(ngrams: DataFrame) -> DataFrame:
        # Most bigrams occur once per task, so map-side aggregation would gain little.
        counts = per_class(
            lambda name: F.sum(F.when(_has_class_label(name), F.col("n")).otherwise(0))
        )
        return ngrams.repartition(*BIGRAM_COLUMNS).groupBy(*BIGRAM_COLUMNS).agg(*counts)

    raw_bigrams = _count_in_two_passes(
        examples, BIGRAM_COLUMNS, count_bigrams, "word-pairs"
    )

    # Weight each word by its number of distinct predecessors, so duplicates add nothing.
    n_histories = per_class(lambda name: F.count_if(F.col(name) > 0))
    words = _stored(raw_bigrams.groupBy("word").agg(*n_histories), "words")
    stems = words.withColumn("word", F.explode(word_and_stems("word"))).groupBy("word")
    is_marked = _is_discriminative(
        _class_totals(words), dict.fromkeys(CLASSES, F.lit(min_odds))
    )
    marked = _stored(
        stems.agg(*per_class(F.sum)).filter(is_marked).select("word"), "stems"
    )
    stemming = Stemming.of(words, marked).stored()

    normalized = stemming.apply(raw_bigrams)
    merged = _stored(
        normalized.filter("stemmed").groupBy(*BIGRAM_COLUMNS).agg(*per_class(F.sum)),
        "stem-pairs",
    )
    bigrams = normalized.filter("NOT stemmed").drop("stemmed").unionByName(merged)

    flagged = bigrams.unionByName(
        marked.withColumn("marked", F.lit(True)), allowMissingColumns=True
    )
    continuations = flagged.groupBy("word").agg(
        (F.count("marked") > 0).alias("marked"), *n_histories
    )
    continuations = _stored(continuations, "continuations")
    return ClassModels.estimate(
        _select_discriminative_bigrams(
            _count_bigram_contexts(examples, stemming, raw_bigrams, bigrams),
            continuations,
            min_odds,
        ),
        bigrams.groupBy("history").agg(*per_class(F.sum)),
        continuations,
    )


def _select_discriminative_bigrams(
    context_counts: DataFrame, words: DataFrame, min_odds: float
) -> DataFrame:
    """Return counts for the bigrams that are more discriminative than their marked words explain.

    Otherwise "the" before an insult would count that insult twice, and every other "the" would be
    evidence that a text is ordinary, biasing scores in favour of languages with the most labels.
    """
    totals = _class_totals(context_counts)
    required_odds = dict.fromkeys(CLASSES, F.lit(min_odds))
    bigrams = context_counts.filter(_is_discriminative(totals, required_odds))
    for column in BIGRAM_COLUMNS:
        rates = per_class(
            lambda name: (F.col(name) + 1) / (totals[name] + 1), f"_{column}"
        )
        marked = words.filter("marked").select(F.col("word").alias(column), *rates)
        bigrams = bigrams.join(marked, column, "left")
        for target, other in (CLASSES, CLASSES[::-1]):
            required_odds[target] *= F.expr(
                f"greatest({target}_{column} / {other}_{column}, 1)"
            )
    counts = per_class(lambda name: F.col(f"{name}_count"))
    return bigrams.filter(_is_discriminative(totals, required_odds)).select(
        *BIGRAM_COLUMNS, *counts
    )


def _count_bigram_contexts(
    examples: DataFrame, stemming: Stemming, raw_bigrams: DataFrame, bigrams: DataFrame
) -> DataFrame:
    """Return the exact distinct context count per bigram and class, alongside its raw ``_count``.

    Duplicate documents therefore count once. A context is the word before the bigram together with
    the bigram's unstemmed last word. Only repeated bigrams need their contexts counted.
    """
    bigrams = bigrams.select("*", *per_class(F.col, "_count"))
    is_repeated = F.greatest(*CLASSES) > 1
    key = F.xxhash64(*BIGRAM_COLUMNS).alias("pair")
    repeated = bigrams.filter(is_repeated).drop(*CLASSES).select("*", key)
    # A raw bigram that occurs once may still share its stems with another.
    normalized = stemming.apply(raw_bigrams.withColumn("hash", bigram_hash()))
    candidates = _stored(
        normalized.filter(is_repeated | F.col("stemmed")).select("hash"), "repeats"
    )
    bloom_filter = BloomFilter.of_hashes(candidates, F.col("hash"))

    def count_contexts(ngrams: DataFrame) -> DataFrame:
        context = F.xxhash64("before", F.when(F.col("stemmed"), F.col("last"))).alias(
            "context"
        )
        keyed = stemming.apply(ngrams.withColumn("last", F.col("word"))).select(
            key, context, "label"
        )
        keyed = keyed.repartition("pair", "context").distinct()
        return keyed.groupBy("pair").agg(
            *per_class(lambda name: F.count_if(_has_class_label(name)))
        )

    # A context includes the unstemmed last word, so none is counted in both passes.
    partial_counts = _count_in_two_passes(
        examples,
        ("before", *BIGRAM_COLUMNS),
        count_contexts,
        "context-counts",
        bloom_filter,
    )
    context_counts = partial_counts.groupBy("pair").agg(*per_class(F.sum))
    repeated_counts = _stored(
        repeated.join(context_counts, "pair").drop("pair"), "contexts"
    )
    return bigrams.filter(~is_repeated).unionByName(repeated_counts)


def _count_in_two_passes(
    examples: DataFrame,
    ngram_cols: tuple[str, ...],
    aggregate: Callable[[DataFrame], DataFrame],
    scratch_name: str,
    among: BloomFilter | None = None,
) -> DataFrame:
    """Apply ``aggregate`` to all n-grams, or to those whose last bigram passes filter ``among``.

    Shuffled n-grams are larger than their source texts, so they are split into two buckets by last
    word. The shuffle files of the first bucket are released before those of the second are written.
    """

    def count_bucket(bucket: int) -> DataFrame:
        def select_indices(hashes: np.ndarray) -> np.ndarray:
            indices = np.flatnonzero(hashes & 1 == bucket)
            return indices[among.holds(hashes[indices])] if among else indices

        return _stored(
            aggregate(
                count_ngrams(examples, "label", *ngram_cols, wanted=select_indices)
            ),
            scratch_name,
        )

    return count_bucket(0).union(count_bucket(1))


def _has_class_label(name: str) -> Column:
    return F.col("label") == (name == "toxic")


def _stored(rows: DataFrame, scratch_name: str) -> DataFrame:
    """Materialize ``rows`` as a compressed table and let Spark clean up its shuffle files."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return write_table(
            rows, create_scratch_dir(spark, scratch_name), {"compression": "zstd"}
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def _class_totals(counts: DataFrame) -> dict[str, int]:
    return counts.agg(*per_class(F.sum)).fillna(0).first().asDict()


def _is_discriminative(totals: dict[str, int], min_odds: dict[str, Column]) -> Column:
    """Test whether either class's frequency ratio significantly exceeds ``min_odds`` (G-test)."""
    if not all(totals.values()):
        return F.lit(False)
    row_total = sum(map(F.col, CLASSES))

    def g_term(observed: Column, share: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (row_total * share))
        ).otherwise(0)

    statistics = []
    for target, other in (CLASSES, CLASSES[::-1]):
        other_share = totals[other] / (
            min_odds[target] * totals[target] + totals[other]
        )
        statistic = g_term(F.col(target), 1 - other_share) + g_term(
            F.col(other), other_share
        )
        statistics.append(F.when(F.col(other) < row_total * other_share, statistic))
    return F.coalesce(*statistics) >= _CHI_SQUARE_CRITICAL_VALUE


def _fit_platt_scaling(histogram: list) -> tuple[float, float]:
    """Fit Platt scaling to (margin, total, toxic count) rows and return the slope and intercept."""
    margins, totals, toxic = np.array(histogram, float).reshape(-1, 3).T
    n_toxic = toxic.sum()
    n_ordinary = (totals - toxic).sum()
    if not (n_toxic and n_ordinary):
        return 0.0, 20.0 if n_toxic else -20.0
    # Smooth the targets to keep the slope finite when the classes are perfectly separable.
    targets = toxic * (n_toxic + 1) / (n_toxic + 2) + (totals - toxic) / (
        n_ordinary + 2
    )
    inputs = np.column_stack([margins, np.ones_like(margins)])
    weights = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = inputs.T * (totals * probs * (1 - probs)) @ inputs
        step = np.linalg.lstsq(hessian, inputs.T @ (targets - totals * probs))[0]
        weights += step
        if np.abs(step).max() < 1e-8:
            return float(weights[0]), float(weights[1])
    raise ArithmeticError("the calibration of toxicity scores did not converge")
