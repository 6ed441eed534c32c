"""Near-duplicate detection using a Chosen Path set similarity join.

Documents with identical shingle sets are deduplicated first. The rest are bucketed into the nodes
of independent trees (see :mod:`fadeout.llm.chosen_path`). All pairs within a small node are
compared on their full shingle sets, so there are no false positives. Duplicate clusters are the
connected components of the resulting similarity graph.

Oversized nodes are merged into *crowds*, which are never processed in a single task. A crowd is
first compared in random blocks, which connects a large cluster of near-duplicates at linear cost.
After that, only pairs involving its *minority members*, the documents outside its largest
component, need checking. If there are none, the crowd is resolved. If there are few, they are
compared blockwise with all its documents. If there are many, its nodes are split further, and at
the maximum depth it is compared blockwise regardless of cost. No candidate is ever dropped.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fadeout.llm.bloom import BloomFilter
from fadeout.llm.chosen_path import LEVELS_PER_SHUFFLE, ChosenPathConfig
from fadeout.llm.components import connected_components
from fadeout.llm.shingles import link_within_groups, compute_signatures
from fadeout.llm.skew import checkpoint_and_count, skew_safe_left_join
from fadeout.llm.texts import select_id_and_text
from fadeout.storage import checkpoint

SHINGLES_PER_LOAD_UNIT = 1000
MINORITY_BLOCK_THRESHOLD = 3
BLOCKING_ROUNDS = 2


def find_near_duplicates(
    docs: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. The similarity threshold is inclusive. Rows with no words or a null id never match and
    are always kept. Repeated rows are treated as one document and get the same result.
    """
    texts = select_id_and_text(docs)
    signatures = checkpoint(compute_signatures(texts, shingle_words))
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    distinct_sets, _ = checkpoint_and_count(
        signatures.filter(is_matchable)
        .groupBy(
            "set_digest",
            "signature",
            _blocks("n_shingles", SHINGLES_PER_LOAD_UNIT).alias("load"),
        )
        .agg(F.min("doc_id").alias("doc_id"))
    )
    components = _find_components(
        distinct_sets.drop("set_digest"), texts, config, shingle_words
    )
    set_components = _with_component_id(distinct_sets, components).select(
        "set_digest", "component_id"
    )
    labelled = skew_safe_left_join(
        signatures.drop("signature"), set_components, "set_digest", spread_by="doc_id"
    )
    component_id = F.when(is_matchable, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    shingle_words: int = 5,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns.

    Only rows that match a Bloom filter of the duplicate ids are shuffled for the anti join.
    """
    labelled = find_near_duplicates(docs, config, shingle_words)
    duplicate_ids, _ = checkpoint_and_count(
        labelled.filter(~F.col("kept")).select("doc_id")
    )
    is_candidate = BloomFilter.of(duplicate_ids, "doc_id").might_hold(
        F.col("doc_id").cast("long")
    )
    candidates = docs.filter(is_candidate).select("doc_id", F.struct("*").alias("row"))
    return docs.filter(~is_candidate).union(
        candidates.join(duplicate_ids, "doc_id", "anti").select("row.*")
    )


def _find_components(
    signed: DataFrame, texts: DataFrame, config: ChosenPathConfig, shingle_words: int
) -> DataFrame:
    """Cluster ``doc_id, load, signature`` rows and return the component of each non-root document."""
    paths = config.descend(signed.withColumn("nodes", config.roots()))
    leaf_paths, crowded = _split_by_node_size(paths, config.leaf_size)
    groups = _leaf_groups(leaf_paths, config.leaf_size).union(
        _assign_random_blocks(crowded, config.leaf_size)
    )
    components = connected_components(
        link_within_groups(groups, texts, shingle_words, config.threshold)
    )

    remaining_groups = list(
        _cross_component_groups(crowded, components, signed, config)
    )
    if not remaining_groups:
        return components
    edges = link_within_groups(
        reduce(DataFrame.union, remaining_groups),
        texts,
        shingle_words,
        config.threshold,
    )
    return connected_components(components.union(edges))


def _cross_component_groups(
    crowded: DataFrame,
    components: DataFrame,
    signed: DataFrame,
    config: ChosenPathConfig,
) -> Iterator[DataFrame]:
    """Yield the candidate groups needed to find the remaining cross-component edges in each crowd."""
    for depth in range(LEVELS_PER_SHUFFLE, config.max_depth + 1, LEVELS_PER_SHUFFLE):
        if crowded.isEmpty():
            return
        members = _flag_minority_members(crowded, components, config.leaf_size)
        should_split = (F.col("stray_blocks") > MINORITY_BLOCK_THRESHOLD) & F.lit(
            depth < config.max_depth
        )
        n_to_split, n_to_compare = members.agg(
            F.count_if(should_split), F.count_if(~should_split)
        ).first()
        if n_to_compare:
            yield _minority_block_pairs(members.filter(~should_split), depth)
        if not n_to_split:
            return
        members_to_split = members.filter(should_split).select("doc_id", "nodes")
        frontier, _ = checkpoint_and_count(signed.join(members_to_split, "doc_id"))
        leaf_paths, crowded = _split_by_node_size(
            config.descend(frontier), config.leaf_size
        )
        yield _leaf_groups(leaf_paths, config.leaf_size)


def _split_by_node_size(
    paths: DataFrame, leaf_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the paths that end in small nodes, and the rest as ``crowd, doc_id, load, nodes``.

    Different trees mostly produce the same oversized nodes, so nodes with the same minimum
    ``doc_id`` are merged into one crowd, keyed by that id.
    """
    node_stats = paths.groupBy("node").agg(
        F.min("doc_id").alias("crowd"),
        F.sum("load").alias("load"),
        F.count("*").alias("n"),
    )
    is_large = (F.col("load") > leaf_size) & (F.col("n") > 1)
    large_nodes, n_large = checkpoint_and_count(
        node_stats.filter(is_large).select("node", "crowd")
    )
    joined = skew_safe_left_join(paths, large_nodes, "node", "doc_id", n_large)
    crowd_paths = joined.filter(F.isnotnull("crowd") & F.lit(n_large > 0))
    members = crowd_paths.groupBy("crowd", "doc_id", "load").agg(
        F.collect_set("node").alias("nodes")
    )
    return joined.filter(F.isnull("crowd")), checkpoint_and_count(members)[0]


def _leaf_groups(leaf_paths: DataFrame, leaf_size: int) -> DataFrame:
    """Return ``group, doc_id`` rows such that all documents in a leaf share a group.

    Different trees mostly produce the same leaves. Leaves with the same minimum ``doc_id`` are
    merged, up to twice ``leaf_size``, so each text is shuffled a few times instead of once per tree.
    """
    leaves = leaf_paths.groupBy("node").agg(
        F.sort_array(F.collect_list("doc_id")).alias("members"),
        F.sum("load").alias("load"),
    )
    leaves = leaves.filter(F.size("members") > 1).withColumn(
        "first", F.col("members")[0]
    )
    # Skew is bounded at a few dozen leaves per key, and all the steps below reuse this one shuffle.
    leaves = leaves.drop("node").repartition("first").distinct()
    cumulative_load = F.sum("load").over(Window.partitionBy("first").orderBy("members"))
    batch = _blocks(cumulative_load, leaf_size).alias("batch")
    merged = leaves.select("*", batch).selectExpr(
        "first", "batch", "explode(members) AS doc_id"
    )
    return merged.distinct().select(
        F.xxhash64("first", "batch").alias("group"), "doc_id"
    )


def _assign_random_blocks(crowded: DataFrame, leaf_size: int) -> DataFrame:
    """Return ``group, doc_id``, hashing each crowd into blocks in multiple rounds so they overlap."""
    n_blocks = _blocks(F.sum("load"), leaf_size).alias("blocks")
    block_counts, n_crowds = checkpoint_and_count(
        crowded.groupBy("crowd").agg(n_blocks)
    )
    joined = skew_safe_left_join(crowded, block_counts, "crowd", "doc_id", n_crowds)
    replicated = joined.withColumn(
        "deal", F.explode(F.lit(list(range(BLOCKING_ROUNDS))))
    )
    group = F.xxhash64("crowd", "deal", _salted_block_id("blocks", "deal"))
    return replicated.select(group.alias("group"), "doc_id")


def _flag_minority_members(
    crowded: DataFrame, components: DataFrame, leaf_size: int
) -> DataFrame:
    """Return members of multi-component crowds; ``stray`` flags those outside the largest component."""
    members, _ = checkpoint_and_count(_with_component_id(crowded, components))
    component_loads = members.groupBy("crowd", "component_id").agg(
        F.sum("load").alias("load")
    )
    crowd_stats = component_loads.groupBy("crowd").agg(
        F.max_by("component_id", F.struct("load", "component_id")).alias("largest"),
        _blocks(F.sum("load"), leaf_size).alias("blocks"),
        _blocks(F.sum("load") - F.max("load"), leaf_size).alias("stray_blocks"),
    )
    mixed_crowds, n_mixed = checkpoint_and_count(crowd_stats.filter("stray_blocks > 0"))
    joined = skew_safe_left_join(
        members, mixed_crowds, "crowd", "doc_id", n_mixed
    ).filter("stray_blocks > 0")
    return joined.withColumn("stray", F.col("component_id") != F.col("largest"))


def _minority_block_pairs(members: DataFrame, depth: int) -> DataFrame:
    """Return ``group, doc_id``, with one group per (minority block, member block) pair in a crowd."""

    def explode_block_ids(block_count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))

    minority = members.filter("stray")
    minority_side = minority.select(
        "crowd", "doc_id", _salted_block_id("stray_blocks"), explode_block_ids("blocks")
    )
    member_side = members.select(
        "crowd", "doc_id", explode_block_ids("stray_blocks"), _salted_block_id("blocks")
    )
    block_pairs = minority_side.union(member_side).toDF(
        "crowd", "doc_id", "stray_block", "block"
    )
    group = F.xxhash64("crowd", "stray_block", "block", F.lit(depth))
    return block_pairs.select(group.alias("group"), "doc_id").distinct()


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _blocks(amount: Column | str, block_size: int) -> Column:
    return F.ceil(F.try_divide(amount, F.lit(block_size)))


def _salted_block_id(block_count_col: str, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("crowd", "doc_id", *salt_cols), block_count_col)
