"""Find, report and redact text spans using only built-in column functions.

All expressions are row-level, so a scan needs neither a Python UDF nor a shuffle.
Positions are zero-based code point offsets, and ends are exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
_SCAN_BLOCK_SIZE = 128
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports matches of ``pattern`` as ``kind`` if they pass ``check``.

    ``needs`` is an optional, cheaper prefilter pattern; texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] = F.isnotnull
    needs: str | None = None

    def matches(self, text: Column) -> Column:
        """Return all leftmost matches, unvalidated, as ``start, end, value, before, after``.

        Spark has no function for the positions of all matches, so they are computed from the
        cumulative lengths of the matches and the gaps between them. Context stops at the
        adjacent match.
        """

        def locate_matches(values: Column, gaps: Column) -> Column:
            lengths = F.transform(
                values, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return F.transform(
                _prefix_scan(lengths, add),
                lambda end, i: F.struct(
                    (end - F.length(values[i])).alias("start"),
                    end.alias("end"),
                    values[i].alias("value"),
                    F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                    F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
                ),
            )

        def locate_if_any(values: Column) -> Column:
            located = let(
                F.split(text, self.pattern), lambda gaps: locate_matches(values, gaps)
            )
            return F.when(F.size(values) > 0, located).otherwise(F.array())

        values = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        return let(
            F.when(text.rlike(self.needs), values) if self.needs else values,
            locate_if_any,
        )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def span(
    match: Column, kind: Column, rank: Column, score: Column | None = None
) -> Column:
    """Build a span struct that sorts by start, then by ``rank``. Rule spans have a null score."""
    return F.struct(
        match["start"].alias("start"),
        rank.alias("rank"),
        match["end"].alias("end"),
        kind.alias("kind"),
        F.lit(score).cast("double").alias("score"),
    )


def find_rule_spans(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the spans of all ``rules``, ranked in rule order. Different rules may overlap."""

    def apply_rule(rank: int, rule: Rule) -> Column:
        valid_matches = F.filter(
            rule.matches(text), lambda match: rule.check(match["value"])
        )
        return F.transform(
            valid_matches, lambda match: span(match, F.lit(rule.kind), F.lit(rank))
        )

    return F.concat(*(apply_rule(rank, rule) for rank, rule in enumerate(rules)))


def prefix_max_end(spans: Column) -> Column:
    """Return the maximum end of the spans preceding each span, followed by the overall maximum."""
    return F.concat(F.array(F.lit(0)), _prefix_scan(spans["end"], F.greatest))


def with_redaction(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``redacted``, masking overlapping ``spans`` as a single ``[KIND]``."""
    text, spans = F.col("text"), F.col("spans")

    def redact(max_ends: Column, chunks: Column) -> Column:
        def render_segment(finding: Column, i: Column) -> Column:
            gap = finding["start"] - max_ends[i]
            label = F.format_string("[%s]", F.upper(finding["kind"]))
            return F.when(
                gap >= 0, F.concat(_chunked_substring(chunks, max_ends[i], gap), label)
            )

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    redacted = let(
        prefix_max_end(spans), lambda ends: let(chunks, lambda c: redact(ends, c))
    )
    output_text = F.when(F.size(spans) > 0, redacted).otherwise(text)
    return df.withColumn("redacted", output_text).drop("text")


def span_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Report each document's span count per rule, a digest of its rule spans, and all its spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(rule_spans, lambda s: s["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    rule_spans = F.filter("spans", lambda s: s["score"].isNull())
    return df.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in rules),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _chunked_substring(chunks: Column, start: Column, length: Column) -> Column:
    """Extract a substring from ``chunks``; plain ``substr`` would scan the text from the start."""
    first_chunk, n_chunks = (
        (chars / _CHUNK_CHARS).cast("int") for chars in (start, length)
    )
    segment = F.array_join(F.slice(chunks, first_chunk + 1, n_chunks + 2), "")
    return F.substr(segment, start % _CHUNK_CHARS + 1, length)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima from 0, in blocks because each append copies the array."""

    def scan(values: Column, initial: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(values, F.array(initial), accumulate)

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, y: combine(x, y))
        )
        return let(
            scan(totals, F.lit(0)),
            lambda prefixes: F.transform(
                blocks, lambda b, i: F.slice(scan(b, prefixes[i]), 2, _SCAN_BLOCK_SIZE)
            ),
        )

    return F.flatten(let(let(numbers, split_into_blocks), scan_blocks))
