"""Connected components of a document graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.llm.skew import checkpoint_and_count, skew_safe_left_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id, component_id`` for each id connected to a smaller one.

    ``edges`` is a two-column edge list. Each vertex takes its smallest neighbour as its parent. In
    every iteration, edges to a parent are redirected to the grandparent, and other edges move to
    the parents of their endpoints (the connect, shortcut and alter steps of Liu and Tarjan, 2019).
    Path lengths halve each iteration, until every component is a star.
    """
    edges = _canonicalize_edges(edges)
    while True:
        endpoints = edges.select(
            F.col("high").alias("id"),
            F.col("low").alias("parent"),
            F.lit(0).alias("is_parent"),
        ).union(edges.select("low", F.lit(None), F.lit(1)))
        # In a star, a vertex either has exactly one parent or is a parent, but not both.
        role_count = (F.count("parent") + F.max("is_parent")).alias("roles")
        parents = endpoints.groupBy("id").agg(
            F.min("parent").alias("parent"), role_count
        )
        unconverged, n_unconverged = checkpoint_and_count(
            parents.filter("roles > 1").drop("roles")
        )
        if not n_unconverged:
            return edges.toDF("doc_id", "component_id")
        for key, salt_col in (("high", "low"), ("low", "high")):
            edges = skew_safe_left_join(
                edges,
                unconverged.toDF(key, f"{key}_parent"),
                key,
                salt_col,
                n_unconverged,
            )
        new_high = F.when(F.col("high_parent") != F.col("low"), F.col("high_parent"))
        edges = _canonicalize_edges(
            edges.select(F.coalesce(new_high, "high"), F.coalesce("low_parent", "low"))
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.toDF("a", "b").filter("a != b")
    ordered = non_loops.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    return checkpoint_and_count(ordered.distinct())[0]
