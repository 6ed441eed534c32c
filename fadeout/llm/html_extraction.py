"""Main text extraction from web pages using per-host consensus.

Scoring a page in isolation is unreliable, as a teaser may be longer than a short article. Since
pages on a host share templates, each page votes for the tag-and-class path of its best container.
Spark aggregates the votes per host, and a second pass extracts each page at the consensus path.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeout.llm.page_outline import OutlineParser
from fadeout.llm.skew import skew_safe_left_join
from fadeout.llm.texts import slice_batches, null_to_empty
from fadeout.storage import checkpoint

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


def extract_main_text(
    pages: DataFrame, min_votes: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Map each ``page_id, url, html`` row to ``page_id, url, text, n_chars, path, by_consensus``.

    A consensus path needs at least ``min_votes`` votes and ``min_share`` of its host's votes, so a
    host may have several templates. Each page uses the top-voted consensus path it contains,
    including all parts of the article there (see :meth:`OutlineParser.article_at`). Ambiguity is
    resolved using the names shared by most pages that voted for the path.
    A page with no consensus path or no host falls back to its own best container. Null or empty
    HTML produces empty text and does not vote. Duplicate rows each vote and are each returned.
    Ties between paths are broken by text length.
    Pages are never truncated, other columns are ignored, and empty input produces empty output.

    Pages are shuffled only if there are too many hosts to broadcast, and then the join is salted.
    """
    if not 0.05 <= min_share <= 1:
        raise ValueError("min_share must be from 0.05 to 1")
    pages = pages.select(
        "page_id",
        "url",
        null_to_empty("html").alias("html"),
        _host_hash().alias("host"),
    )
    host_paths = checkpoint(_find_consensus_paths(pages, min_votes, min_share))

    def extract_page(html: str, paths: list[dict] | None) -> tuple[str, str, bool]:
        outline = OutlineParser(html)
        matches = (outline.article_at(**path_spec) for path_spec in paths or ())
        consensus_match = next(filter(None, matches), None)
        containers = consensus_match or [outline.best()]
        return (
            outline.text(containers),
            containers[0].readable_path(),
            bool(consensus_match),
        )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            columns = zip(
                *map(
                    extract_page, batch["html"].to_pylist(), batch["paths"].to_pylist()
                )
            )
            names = ["page_id", "url", "text", "path", "by_consensus"]
            yield pa.record_batch([batch["page_id"], batch["url"], *columns], names)

    pages_with_paths = skew_safe_left_join(
        pages, host_paths, "host", "page_id", host_paths.count()
    )
    id_schema = pages.select("page_id", "url").schema.toDDL()
    schema = f"{id_schema}, text string, path string, by_consensus boolean"
    extracted = pages_with_paths.mapInArrow(extract_partition, schema)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def _host_hash() -> Column:
    host = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))
    return F.when(host != "", F.xxhash64(host))


def _find_consensus_paths(
    pages: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return up to ``1 / min_share`` consensus ``paths`` per ``host``, by votes then text length.

    Each entry holds a ``path`` and the ``variant`` with a strict majority of its votes, if any.
    """

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            best_nodes = (
                OutlineParser(html).best() for html in batch["html"].to_pylist()
            )
            columns = zip(
                *((node.path, node.variant, round(node.weight)) for node in best_nodes)
            )
            yield pa.record_batch(
                [batch["host"], *columns], ["host", "path", "variant", "chars"]
            )

    pages_with_host = pages.filter(F.isnotnull("host")).select("host", "html")
    votes = pages_with_host.mapInArrow(
        emit_votes, "host long, path long, variant long, chars long"
    )
    chars = F.sum("chars").alias("chars")
    path_votes = checkpoint(
        votes.filter("chars > 0")
        .groupBy("host", "path", "variant")
        .agg(F.count("*").alias("votes"), chars)
        .groupBy("host", "path")
        .agg(
            F.sum("votes").alias("votes"),
            chars,
            F.max(F.struct("votes", "variant")).alias("top"),
        )
    )
    host_totals = path_votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    candidates = skew_safe_left_join(
        path_votes.filter(F.col("votes") >= min_votes), host_totals, "host", "path"
    )
    majority_variant = F.when(
        2 * F.col("top.votes") > F.col("votes"), F.col("top.variant")
    )
    path_spec = F.struct("path", majority_variant.alias("variant")).alias("winner")
    ranked = F.sort_array(
        F.collect_list(F.struct("votes", "chars", path_spec)), asc=False
    )
    consensus_paths = candidates.filter(F.col("votes") >= F.col("turnout") * min_share)
    return consensus_paths.groupBy("host").agg(ranked["winner"].alias("paths"))
