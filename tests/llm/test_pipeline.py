"""End-to-end tests of all five stages on a synthetic corpus with toxic and duplicate documents."""

from collections import Counter

import pytest

import corpus_pipeline
from fadeout.llm.tables import SCHEMAS, read_corpus_table
from fadeout.session import create_local_df
from fadeout.storage import write_table
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, with_conflicting_columns

CLEAN_DOCS = {n: generate_text(100, n) for n in range(100, 250)}
TOXIC_DOCS = {
    n: " dolt ".join(generate_text(25, n + part / 4) for part in range(4))
    for n in range(300, 340)
}
EXACT_DUPLICATES = {
    400 + n: CLEAN_DOCS[100 + n % 3].replace(" ", "\n ", n) for n in range(20)
}
NEAR_DUPLICATES = {
    500 + n: f"{CLEAN_DOCS[110 + n % 3]} postscript{n}" for n in range(20)
}


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    docs = [
        (i, text, None, source, text and len(text) or None) for i, text, source in rows
    ]
    labels = [
        (i, None, int(i in TOXIC_DOCS)) for i, *_ in rows if i is not None and i % 3
    ]
    for name, records in (("documents", docs), ("labels", labels)):
        create_local_df(spark, records, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    rows = [
        (i, text, "abc"[i % 3])
        for i, text in (
            CLEAN_DOCS | TOXIC_DOCS | EXACT_DUPLICATES | NEAR_DUPLICATES
        ).items()
    ]
    rows += EDGE_CASE_ROWS
    data_dir = write_corpus(spark, tmp_path, rows)
    docs = with_conflicting_columns(read_corpus_table(spark, data_dir))
    input_rows = set(docs.collect())
    input_dtypes = docs.dtypes
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes and set(docs.collect()) <= input_rows
        docs = write_table(stage(spark, docs, data_dir), f"{data_dir}/{name}")
        doc_level_df = docs.filter("piece = 0") if name == "packing" else docs
        id_counts[name] = Counter(
            row.doc_id for row in doc_level_df.select("doc_id").collect()
        )

    assert Counter(i for i, *_ in rows) - id_counts["toxicity"] == Counter(
        list(TOXIC_DOCS)
    )
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter(
        [*EXACT_DUPLICATES, 2, 6]
    )
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter(
        list(NEAR_DUPLICATES)
    )
    assert set(id_counts["near_dedup"]) - set(id_counts["mixing"]) == {1, 3}
    assert (
        set(id_counts["mixing"].values()) == {1, 2}
        and id_counts["packing"] == id_counts["mixing"]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "two words", None)]], ids=["no rows", "one row"]
)
def test_pipeline_handles_empty_and_single_row_corpora(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    placements = sorted(
        packed_df.select("doc_id", "sequence_id", "offset", "length").collect()
    )
    assert placements == [(1, 0, 0, 3), (1, 0, 3, 3)] * len(rows)
