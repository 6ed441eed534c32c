"""Parse tab-separated log lines into typed events and record each line's validation outcome."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.functions.text import strip, to_integer
from fadeout.schema import DOWN, EVENT_FIELDS, PLAY, TEXT_FIELDS, TITLE_FIELD, LogKind

BAD_UTF8 = "bad_utf8"
TOO_FEW_FIELDS = "too_few_fields"
BAD_INTEGER = "bad_integer"
OUT_OF_RANGE = "out_of_range"
KEPT = "kept"

MALFORMED = (BAD_UTF8, TOO_FEW_FIELDS, BAD_INTEGER)
OUTCOMES = (*MALFORMED, OUT_OF_RANGE, KEPT)


def with_kind(df: DataFrame, kind: LogKind) -> DataFrame:
    return df.withColumn("kind", F.lit(kind.name))


def union_kinds(play_df: DataFrame, down_df: DataFrame) -> DataFrame:
    return with_kind(play_df, PLAY).unionByName(with_kind(down_df, DOWN))


def with_pushdown_barrier(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column that blocks predicate pushdown, for filters on expensive parsed values.

    Catalyst pushes a filter below projections by inlining their expressions at every reference,
    which would split each line dozens of times. It cannot push a filter on a generator's output.
    """
    return df.selectExpr("*", f"explode_outer(array({expression})) AS {name}")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``n_fields``, the typed fields and an ``outcome`` to rows with a ``kind`` and a ``line``.

    The outcome is the first of :data:`OUTCOMES` that applies. Fields that belong to the other kind
    are null, so plays and downloads can be parsed in one pass.
    """
    field_exprs = (
        f"{(strip if name in TEXT_FIELDS else to_integer)(_field_text_sql(name))} AS {name}"
        for name in EVENT_FIELDS
    )
    parsed_df = lines.selectExpr("*", "split(line, '\t', -1) AS fields").selectExpr(
        *lines.columns, "size(fields) AS n_fields", *field_exprs
    )
    outcome_sql = (
        f"if(is_valid_utf8(line), {_switch_on_kind_sql(_outcome_sql)}, '{BAD_UTF8}')"
    )
    return with_pushdown_barrier(parsed_df, "outcome", outcome_sql)


def parse_events(lines: DataFrame, kind: LogKind) -> DataFrame:
    """Parse lines into typed events, dropping malformed and out-of-range records."""
    classified_df = classify_lines(with_kind(lines, kind))
    return classified_df.filter(F.col("outcome") == KEPT).select(
        "log_date", *kind.fields
    )


def malformed_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse. Out-of-range plays do not count as malformed."""
    return classified_df.filter(F.col("outcome").isin(*MALFORMED)).select(
        "kind", "log_date", "line", "n_fields", F.col("outcome").alias("reason")
    )


def _switch_on_kind_sql(build_expr: Callable[[LogKind], object]) -> str:
    return f"if(kind = '{PLAY.name}', {build_expr(PLAY)}, {build_expr(DOWN)})"


def _field_text_sql(name: str) -> str:
    if name == TITLE_FIELD:
        start = _switch_on_kind_sql(lambda kind: len(kind.head) + 1)
        num_other_fields = _switch_on_kind_sql(lambda kind: len(kind.fields) - 1)
        return f"concat_ws(' ', slice(fields, {start}, greatest(size(fields) - {num_other_fields}, 0)))"

    def get_field_index(kind: LogKind) -> int | str:
        if name in kind.head:
            return kind.head.index(name) + 1
        return kind.tail.index(name) - len(kind.tail) if name in kind.tail else "NULL"

    return f"try_element_at(fields, {_switch_on_kind_sql(get_field_index)})"


def _outcome_sql(kind: LogKind) -> str:
    has_invalid_integer = " OR ".join(f"{name} IS NULL" for name in kind.integers)
    return f"""
        CASE WHEN n_fields < {len(kind.fields)} THEN '{TOO_FEW_FIELDS}'
             WHEN {has_invalid_integer} THEN '{BAD_INTEGER}'
             WHEN NOT ({kind.in_range}) THEN '{OUT_OF_RANGE}'
             ELSE '{KEPT}' END
    """
