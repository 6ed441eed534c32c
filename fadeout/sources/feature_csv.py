"""Read and write the labelled table as CSV, the input format of the model job.

Exports from this library start with ``uid``. Exports from pandas start with an unnamed index
column and format counts as floats, such as ``12.0``. The reader supports both layouts.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fadeout.operators.parsing import with_pushdown_barrier
from fadeout.schema import FEATURES, LABELLED_COLUMNS, INTEGER_FEATURES
from fadeout.session import create_local_df
from fadeout.storage import checkpoint, create_overwrite_writer

log = logging.getLogger(__name__)

HEADER = ",".join(LABELLED_COLUMNS)
SOUND = "sound"
HEADER_LINE = "header"
WRONG_FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

# Validate with a regex, since Spark's CSV reader and casts also accept 'NaN', '1d' and hex numbers.
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+"
_RECORD_PATTERN = (
    rf"[+-]?[0-9]++(?:,{_DECIMAL_PATTERN}){{{len(FEATURES)}}},(?i:true|false)"
)
_FIELDS = (
    f"{name} {'string' if name in INTEGER_FEATURES else 'double'}" for name in FEATURES
)
_RECORD_SCHEMA = ", ".join(["uid bigint", *_FIELDS, "label boolean"])

# Parse decimal ``text`` as an exact integer, or null. Casting via double would lose precision. In
# the rare case of scientific notation, a value is an integer if rounding keeps its significant digits.
_PARSE_COUNT_SQL = r"""
    CASE WHEN text RLIKE r'^[^.eE]++(\.0*+)?$'
         THEN try_cast(substring_index(text, '.', 1) AS bigint)
         WHEN text RLIKE '^[-+.0]++([eE]|$)' THEN 0
         WHEN double(text) NOT BETWEEN 1 AND 1e19 THEN NULL
         WHEN btrim(regexp_replace(text, '[eE].*|[+.]', ''), '0')
              = btrim(string(try_cast(text AS decimal(20, 0))), '0')
         THEN try_cast(try_cast(text AS decimal(20, 0)) AS bigint) END
"""


def write_feature_csv(df: DataFrame, path: str) -> None:
    """Write the labelled table with a header in each file, overwriting any previous export."""
    create_overwrite_writer(df.select(*LABELLED_COLUMNS), path).csv(path, header=True)


def read_feature_csv(
    spark: SparkSession,
    path: str,
    report: str | None = None,
    has_index: bool | None = None,
) -> DataFrame:
    """Return the valid rows of a CSV file or directory, parsed once and checkpointed.

    If ``has_index`` is None, the index column is detected from each file's header. Invalid lines
    are skipped and, if ``report`` is set, written to that directory with their file name and reason.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_name AS file_name",
        "_metadata.file_path AS file_path",
        "value AS line",
    )
    lines_df = (
        _with_index_flag(lines_df)
        if has_index is None
        else lines_df.withColumn("indexed", F.lit(has_index))
    )
    classified_df = classify_csv_lines(lines_df, F.col("indexed"))
    invalid_line_sql = f"if(outcome IN ('{SOUND}', '{HEADER_LINE}'), NULL, struct(file_name, line, outcome))"
    parsed_df = checkpoint(
        classified_df.selectExpr(
            *LABELLED_COLUMNS, "outcome", f"{invalid_line_sql} AS unsound"
        )
    )
    if report:
        observation = Observation()
        invalid_df = parsed_df.where("unsound IS NOT NULL").select("unsound.*")
        create_overwrite_writer(
            invalid_df.observe(observation, F.count("*").alias("lines")), report
        ).parquet(report)
        if observation.get["lines"]:
            log.warning(
                "skipped %d unsound CSV lines, listed in %s",
                observation.get["lines"],
                report,
            )
    return parsed_df.where(F.col("outcome") == SOUND).select(*LABELLED_COLUMNS)


def parse_valid_csv_rows(lines_df: DataFrame, has_index: bool = True) -> DataFrame:
    """Return the rows with a valid ``line``, adding the 25 typed columns."""
    return (
        classify_csv_lines(lines_df, has_index)
        .where(F.col("outcome") == SOUND)
        .drop("outcome")
    )


def classify_csv_lines(
    lines_df: DataFrame, has_index: Column | bool = True
) -> DataFrame:
    """Add an ``outcome`` for each ``line``, plus the 25 typed columns, populated for valid lines.

    A valid line has a 64-bit uid, finite non-negative features (integers for count features) and
    a label. Also supports streaming DataFrames.
    """
    fields_after_index = F.when(
        F.lit(has_index), F.expr("substring(line, instr(line, ',') + 1)")
    )
    record_sql = (
        rf"nullif(regexp_extract(fields, r'\A({_RECORD_PATTERN})\r?\z', 1), '')"
    )
    counts_sql = (
        f"transform(array({', '.join(INTEGER_FEATURES)}), text -> {_PARSE_COUNT_SQL})"
    )
    typed_df = (
        lines_df.withColumn("fields", fields_after_index.otherwise(F.col("line")))
        .selectExpr("*", f"from_csv({record_sql}, '{_RECORD_SCHEMA}') AS record")
        .select(*lines_df.columns, "fields", "record.*")
        .selectExpr("*", f"{counts_sql} AS counts")
    )
    double_cols = ", ".join(name for name in FEATURES if name not in INTEGER_FEATURES)
    outcome_sql = rf"""
        CASE WHEN uid IS NOT NULL AND least({double_cols}) >= 0 AND greatest({double_cols}) < double('inf')
                  AND forall(counts, n -> n >= 0) THEN '{SOUND}'
             WHEN fields RLIKE r'\A{HEADER}\r?\z' THEN '{HEADER_LINE}'
             WHEN size(split(fields, ',')) = {len(LABELLED_COLUMNS)} THEN '{BAD_VALUE}'
             ELSE '{WRONG_FIELD_COUNT}' END
    """
    integer_cols = {
        name: F.col("counts")[index] for index, name in enumerate(INTEGER_FEATURES)
    }
    return (
        with_pushdown_barrier(typed_df, "outcome", outcome_sql)
        .withColumns(integer_cols)
        .drop("fields", "counts")
    )


def _with_index_flag(lines_df: DataFrame) -> DataFrame:
    """Add an ``indexed`` flag inferred from each file's header.

    Headerless files are assumed to have an index, unless there are headers and none has one.
    """
    headers_by_file = lines_df.where(F.col("line").rlike(r"\A,?uid,")).groupBy(
        "file_path"
    )
    # Collecting one row per file is safe: the driver already holds the file list to plan the scan.
    has_index_by_path = {}
    for path, header in headers_by_file.agg(
        F.max_by("line", F.col("line").contains(HEADER))
    ).collect():
        if not HEADER.startswith(header.strip(",\r")[: len(HEADER)]):
            raise ValueError(
                f"expected the columns {HEADER}, but the header is {header}"
            )
        has_index_by_path[path] = header.startswith(",")
    default_has_index = not has_index_by_path or any(has_index_by_path.values())
    overrides = [
        (path, has_index)
        for path, has_index in has_index_by_path.items()
        if has_index != default_has_index
    ]
    overrides = create_local_df(
        lines_df.sparkSession, overrides, "file_path string, indexed boolean"
    )
    return lines_df.join(F.broadcast(overrides), "file_path", "left").fillna(
        default_has_index, "indexed"
    )
