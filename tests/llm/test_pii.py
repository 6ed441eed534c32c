"""Test PII rules against a Python reference and the GBT model on unseen text. PII is synthetic."""

import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from fadeout.llm import queries
from fadeout.llm.pii import PiiDetector, fit_pii_detector, probability_sql
from fadeout.llm.pii_candidates import KINDS, RULES
from fadeout.llm.pii_examples import generate_synthetic_examples
from fadeout.llm.spans import span_report
from fadeout.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
)
from tests.llm.plain_scans import (
    PII_RULES,
    assert_report_follows_rules,
    generate_fuzz_texts,
)

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

RULE_FALSE_NEGATIVES = {
    "Ask jo.doe [at] mail [dot] example about it": "Ask [EMAIL] about it",
    "Our desk (212) 555-0142 is open": "Our desk [PHONE] is open",
    "please call 2125550142 today": "please call [PHONE] today",
    "The peer 2001:db8::8a2e:7334 timed out": "The peer [IP] timed out",
    "use 4111 1111 1111 1111 12/29 once": "use [CARD] 12/29 once",
    "both 4111111111111111 5555555555554444 work": "both [CARD] [CARD] work",
    "Her SSN is 219-09-9999.": "Her SSN is [SSN].",
    "Pay GB82 WEST 1234 5698 7654 32 soon": "Pay [IBAN] soon",
    "Sam was born on 3 May 1984 in town": "Sam was born on [BIRTHDATE] in town",
    "They live at 42 Willow Creek Road, upstairs": "They live at [ADDRESS], upstairs",
}
HARD_NEGATIVES = [
    "the code 4111111111111112 means little",
    "Your order 212-555-0142 has shipped",
    "it took 1493596800 ms",
    "the year 2017 had 31536000 seconds",
    "use icon@2x_dark.9 here",
    "The report of 2017-05-01 came at 12:30:45.",
    "digest 9fa2125550142be7 differs",
    "a 10 minute drive from here",
]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_pii_detector(generate_synthetic_examples(spark))


def test_query_matches_rules_without_python_udfs_or_shuffle(spark, small_data):
    report_df = queries.personal_data_spans(spark, small_data)
    texts = {
        row["doc_id"]: row["text"] for row in corpora.read_parquet_rows(small_data)
    }
    assert_report_follows_rules(rows := report_df.collect(), texts, PII_RULES)
    assert sum(bool(row.spans) and not any(row[1:5]) for row in rows) <= 2
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", corpora.get_executed_plan(report_df)
    )


def test_report_matches_rules_on_fuzzed_text(spark, detector):
    fragments = "a@b.c x_ @ .org 1. 255. 0256. 007 4111111111111111 1111 +1 +44 (20) 555-0142 10.0."
    texts = generate_fuzz_texts([*fragments.split(), *" -.\n𝒳٣"], 3000)
    report = span_report(detector.find(documents(spark, texts)), RULES).collect()
    assert_report_follows_rules(report, dict(enumerate(texts)), PII_RULES)
    assert all(sum(row[column] for row in report) > 10 for column in (1, 2, 3, 4))


def test_model_redacts_rule_false_negatives_and_ignores_hard_negatives(spark, detector):
    redacted = collect_by_id(
        detector.find(documents(spark, [*RULE_FALSE_NEGATIVES, *HARD_NEGATIVES])),
        "redacted",
    )
    assert redacted == dict(
        enumerate([*RULE_FALSE_NEGATIVES.values(), *HARD_NEGATIVES])
    )


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 1500, seed=1).collect()
    detected = collect_by_id(
        detector.find(documents(spark, (row.text for row in examples))), "spans"
    )
    expected = {(n, *span) for n, row in enumerate(examples) for span in row.spans}
    scores = {
        (n, s.kind, s.start, s.end): s.score
        for n, spans in detected.items()
        for s in spans
    }
    model_spans = {span for span, score in scores.items() if score is not None}
    assert len(expected & set(scores)) > 0.97 * len(expected) and len(
        model_spans & expected
    ) > 0.97 * len(model_spans)


def test_probability_sql_matches_mllib(spark):
    features = "named_struct('features', array(id % 7 / 1e6D, sin(id), -1e9D * id)) AS candidate"
    df = spark.range(0, 300, numPartitions=1).selectExpr(
        features, "int(id * id % 11 < 4) label"
    )
    df = df.withColumn("features", array_to_vector("candidate.features"))
    model = GBTClassifier(maxIter=4, maxDepth=3).fit(df)
    abs_error = F.abs(
        vector_to_array("probability")[1] - F.expr(probability_sql(model))
    )
    assert model.transform(df).agg(F.max(abs_error)).first()[0] < 1e-12


def test_miss_cost_controls_redaction_of_ambiguous_candidates(spark):
    rows = [
        (f"212-555-{n:04d}", [("phone", 0, 12)] if n % 2 else None) for n in range(200)
    ]
    labelled_df = create_local_df(spark, [*rows, (None, None)], LABELLED_SCHEMA)
    docs = documents(spark, ["212-555-0142"])
    for miss_cost, expected in ((5, "[PHONE]"), (0.2, "212-555-0142")):
        detector = fit_pii_detector(labelled_df, miss_cost=miss_cost, trees=1)
        assert detector.find(docs).first().redacted == expected
    with pytest.raises(ValueError, match="no candidates"):
        fit_pii_detector(labelled_df.where("text IS NULL"))


def test_ties_on_same_span_are_broken_by_kind_order(spark):
    accept_all_detector = PiiDetector("1D", dict.fromkeys(KINDS, 0.5))
    (span,) = accept_all_detector.find(documents(spark, ["219099999"])).first().spans
    assert span.kind == "phone"


def test_edge_case_rows(spark, detector):
    long_runs = f"{'a' * 100_000} @ {'1' * 100_000} {'1 ' * 20_000}"
    cases = {
        7: (f"{LONG_TEXT} 𝒳 jo@mail.example", f"{LONG_TEXT} 𝒳 [EMAIL]"),
        8: ("10.0.0.1, " * 3000, "[IP], " * 3000),
        9: (f"{long_runs} a@{'b.' * 20_000}c", f"{long_runs} [EMAIL]"),
    }
    docs = make_edge_case_documents(
        spark, EDGE_CASE_ROWS + [(i, text, "a") for i, (text, _) in cases.items()]
    )
    expected = [(i, text or "") for i, text, _ in EDGE_CASE_ROWS] + [
        (i, case[1]) for i, case in cases.items()
    ]
    assert_same_rows(detector.find(docs).select("doc_id", "redacted"), expected)
    assert detector.find(make_edge_case_documents(spark, [])).collect() == []
