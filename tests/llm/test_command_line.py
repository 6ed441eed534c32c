"""End-to-end tests that run queries through the CLI."""

from fadeout.llm.__main__ import main
from fadeout.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.helpers import assert_matches_sql
from tests.llm.corpora import collect_by_id, read_parquet_rows


def test_writes_result_under_output_dir(spark, tiny_data, tmp_path):
    main(["exact-copies", "--data", tiny_data, "--output", str(tmp_path)], spark)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/exact_copies"), tiny_data, EXACT_DUPLICATES_SQL
    )


def test_fingerprints_every_non_blank_document(spark, tiny_data, tmp_path):
    main(["fingerprints", "--data", tiny_data, "--output", str(tmp_path)], spark)
    fingerprints = collect_by_id(
        spark.read.parquet(f"{tmp_path}/fingerprints"), "fingerprint"
    )
    has_words = {
        row["doc_id"]: bool(row["text"].split()) for row in read_parquet_rows(tiny_data)
    }
    assert {
        doc_id: bool(fingerprint) for doc_id, fingerprint in fingerprints.items()
    } == has_words
