"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeout.session import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """block candidate candidates component_id count digest document draw epoch fit group
hash host identity ids item kept key length load node offset part path paths piece position rank row
salt score size sketch slot spans start target toxic whole words x""".split()


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ri to va ze po".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


LONG_TEXT = generate_text(400_000, seed=-1)

# Null, empty, blank, very long and non-ASCII texts, a duplicate row, a null id and min/max ids.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n", None),
    (4, LONG_TEXT, "b"),
    (5, "Größe 𝒳   日本語 \x00 İ.", None),
    (6, "said twice over", "b"),
    (6, "said twice over", "b"),
    (None, "a row without any id at all", "a"),
    (-(2**63), "lowest", ""),
    (2**63 - 1, "highest", "é"),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def make_edge_case_documents(
    spark: SparkSession, rows: Iterable[tuple] = EDGE_CASE_ROWS
) -> DataFrame:
    """Build ``doc_id, text, source`` rows plus columns whose names conflict or need quoting."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string, source string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, "odd.name")}
    )


def read_parquet_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select(df.columns[0], column).collect())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
