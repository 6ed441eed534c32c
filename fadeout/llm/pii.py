"""Finding personal data with strict rules and with boosted trees that judge further candidates.

MLlib fits the trees. They are then written out as one SQL expression, so that a scan of the corpus
is a projection of built-in functions, with neither Python nor a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import median_high

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeout.llm.pii_candidates import KINDS, RULES, candidates
from fadeout.llm.spans import let, prefix_max_end, find_rule_spans, span, with_redaction
from fadeout.llm.texts import select_id_and_text, null_to_empty
from fadeout.storage import checkpoint

_FIT_PARTITIONS = 2


@dataclass(frozen=True)
class PiiDetector:
    """``probability`` is SQL over ``candidate.features``; ``thresholds`` has one entry per kind."""

    probability: str
    thresholds: dict[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Per row: ``doc_id``, the sorted ``spans`` of personal data, and the ``redacted`` text.

        Findings of the strict rules are always reported. A candidate is added, with its probability
        as the score, if that reaches the threshold of its kind and no other finding covers it. Of
        candidates for the very same span the likeliest stays, and of tied ones the earlier kind.
        Each row is scanned alone; a null or empty text has no spans.
        Texts of any length are read whole, other columns are ignored, and no rows give no rows.
        """
        proposed = select_id_and_text(docs).withColumn(
            "candidates", candidates(F.col("text"))
        )
        chances = _score_candidates("candidates", self.probability)
        scored = F.zip_with(
            "candidates", chances, lambda c, p: span(c, c["kind"], c["rank"], p)
        )
        thresholds = F.lit([self.thresholds[kind] for kind in KINDS])
        likely = F.filter(scored, lambda s: s["score"] >= thresholds[s["rank"]])
        spans = _drop_contained_spans(
            F.concat(find_rule_spans(F.col("text"), RULES), likely)
        )
        return with_redaction(proposed.select("doc_id", "text", spans.alias("spans")))


def fit_pii_detector(
    labelled: DataFrame,
    max_candidates: int = 200_000,
    miss_cost: float = 2.0,
    trees: int = 20,
    depth: int = 6,
) -> PiiDetector:
    """Learn from rows of ``text`` and its true ``spans`` (``kind, start, end``).

    At most ``max_candidates`` candidates are used, chosen by a hash of their text. Those of a
    quarter of the texts are held out to calibrate each kind's threshold: the one with the least
    cost, where a miss costs ``miss_cost`` false alarms. Null spans count as none. Texts without any
    candidate teach nothing, and if there are only such, that is an error.
    """
    sample = _labelled_candidates(labelled, max_candidates)
    held_out = F.pmod("draw", F.lit(4)) == 0
    features = array_to_vector(F.col("candidate.features")).alias("features")
    train = sample.filter(~held_out).select(features, "label")
    if train.isEmpty():
        raise ValueError("the labelled texts hold no candidates to learn from")
    boosting = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=3
    )
    probability = probability_sql(boosting.setSeed(0).fit(train))

    percent = F.floor(
        _score_candidates("array(candidate)", probability)[0] * 100
    ).alias("percent")
    histogram = (
        sample.filter(held_out)
        .groupBy("candidate.kind", percent, "label")
        .count()
        .collect()
    )
    bins = {kind: [row[1:] for row in histogram if row.kind == kind] for kind in KINDS}
    return PiiDetector(
        probability, {kind: _select_threshold(bins[kind], miss_cost) for kind in KINDS}
    )


def probability_sql(model: GBTClassificationModel) -> str:
    """The probability that ``model`` gives to ``candidate.features``, as nested conditions."""

    def subtree(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
            return f"{float(line.removeprefix('Predict: '))!r}D"
        below = subtree(lines)
        _ = next(lines)
        above = subtree(lines)
        return f"if(candidate.features[{split[1]}] <= {split[2]}D, {below}, {above})"

    votes = (subtree(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees)
    margin = " + ".join(
        f"{weight!r}D * {vote}" for weight, vote in zip(model.treeWeights, votes)
    )
    return f"1 / (1 + exp(-2 * ({margin})))"


def _labelled_candidates(labelled: DataFrame, limit: int) -> DataFrame:
    """``draw, candidate, label``, placed so that a fit does not depend on the input's order."""

    def place(finding: Column) -> Column:
        return F.struct(finding["kind"], finding["start"], finding["end"])

    texts = labelled.select(
        F.xxhash64("text").alias("draw"), "spans", null_to_empty().alias("text")
    )
    proposed = texts.withColumn("candidate", F.explode(candidates(F.col("text"))))
    is_true = F.exists("spans", lambda truth: place(truth) == place(F.col("candidate")))
    rows = proposed.select(
        "draw", "candidate", is_true.eqNullSafe(True).cast("int").alias("label")
    )
    sample = rows.orderBy(*rows.columns).limit(limit)
    return checkpoint(
        sample.repartition(_FIT_PARTITIONS).sortWithinPartitions(*rows.columns)
    )


def _select_threshold(bins: list[tuple], miss_cost: float) -> float:
    """The middle one of the cheapest cuts through counts by (percent, label)."""

    def cost(cut: int) -> float:
        misses = sum(n for percent, label, n in bins if label and percent < cut)
        false_alarms = sum(
            n for percent, label, n in bins if not label and percent >= cut
        )
        return miss_cost * misses + false_alarms

    least = min(map(cost, range(101)))
    return median_high(cut for cut in range(101) if cost(cut) == least) / 100


def _score_candidates(candidates_sql: str, probability: str) -> Column:
    # Inside a lambda the trees are interpreted; as generated code they would outgrow a JVM method.
    return F.expr(f"transform({candidates_sql}, candidate -> {probability})")


def _drop_contained_spans(spans: Column) -> Column:
    """Sort ``spans``, dropping each scored one that lies within another."""

    def precedence(finding: Column) -> Column:
        keys = (finding["start"], -finding["end"], -finding["score"])
        return F.struct(*keys, finding.alias("finding"))

    def uncovered(ordered: Column, reach: Column) -> Column:
        return F.filter(
            ordered, lambda s, i: s["score"].isNull() | (s["end"] > reach[i])
        )

    ordered = F.sort_array(F.transform(spans, precedence))["finding"]
    kept = let(
        ordered,
        lambda all_: let(prefix_max_end(all_), lambda reach: uncovered(all_, reach)),
    )
    return F.sort_array(kept)
