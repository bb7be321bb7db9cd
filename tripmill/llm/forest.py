"""Partition ordered token sets into bounded-size prefix trees and select the tree pairs to join.

Each set has an ``id``, a ``size``, a duplicate count (``copies``), and the ``tokens``,
``remaining`` and ``home`` (group key) columns from `shingles`. Each group is hash-partitioned into
as many trees as it needs. Grouping only affects performance and never causes a missed match.

Results have one row per tree pair and matched set, with its ``id``, the minimum id reachable within
that pair (``least``), and the total copies of the sets it matches there (``partners``).
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tripmill.functions.exact import trunc_div
from tripmill.llm.batches import map_slices
from tripmill.llm.components import find_component_roots
from tripmill.llm.frames import get_shuffle_partitions, stored
from tripmill.llm.prefix_tree import read_token_sets, summarize_links
from tripmill.operators.joins import join_lookup

TREE_SETS = 512
# Groups with more trees than this are worth connecting in a pre-pass before the main join.
LARGE_GROUP_TREES = 8

_SMALL_TREE_SETS = 64
# A set with more tokens than this uses proportionally more of a tree's capacity.
_TOKENS_PER_SET = 256
_SET_COLUMNS = ("id", "size", "copies", "tokens", "remaining")


def join_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Find every match between the sets exactly once."""
    return _join_candidate_groups(sets.withColumn("connected", lit(False)), percent)


def connect_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Find enough matches to produce the same connected components as the full join.

    A pre-pass joins each tree of a large group with the group's first tree, connecting most of its
    sets. Each large component then becomes its own group, within which comparisons are skipped.
    """
    large_groups_df = _assign_trees(sets).filter(col("trees") > LARGE_GROUP_TREES)
    if large_groups_df.isEmpty():
        return join_sets(sets, percent)
    prepass_pairs_df = large_groups_df.select(
        "tree", _tree_key("home", lit(0)).alias("other")
    ).distinct()
    prepass_matches_df = _join_trees(large_groups_df, prepass_pairs_df, percent)
    roots_df = resolve_roots(prepass_matches_df)
    large_components_df = (
        roots_df.groupBy("root")
        .count()
        .filter(col("count") >= TREE_SETS)
        .select("root")
    )
    with_roots_df = sets.join(
        join_lookup(roots_df, large_components_df, ["root"]).hint("merge"), "id", "left"
    )
    is_connected = col("root").isNotNull()
    home = struct(is_connected.alias("is_root"), coalesce("root", "home").alias("id"))
    regrouped_df = with_roots_df.withColumns(
        {"home": home, "connected": is_connected}
    ).drop("root")
    return prepass_matches_df.union(
        _join_candidate_groups(stored(regrouped_df), percent)
    )


def resolve_roots(matches_df: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the minimum id in its component."""
    edges_df = matches_df.filter("least < id").selectExpr(
        "id AS node", "least AS parent"
    )
    return find_component_roots(edges_df).toDF("id", "root")


def _tree_key(home: str, bucket: Column) -> Column:
    return struct(col(home).alias("home"), bucket.cast("bigint").alias("part"))


def _assign_trees(sets: DataFrame) -> DataFrame:
    """Add each set's ``tree`` key and the number of ``trees`` in its group.

    Larger trees reduce shuffling, but one that exceeds a task's share of the sets leaves tasks idle.
    """
    sets_per_partition = sets.count() // get_shuffle_partitions(sets)
    capacity = min(max(sets_per_partition, _SMALL_TREE_SETS), TREE_SETS)
    set_cost = greatest(size("tokens"), lit(_TOKENS_PER_SET))
    tree_counts_df = sets.groupBy("home").agg(
        ceil(F.sum(set_cost) / (capacity * _TOKENS_PER_SET)).alias("trees")
    )
    with_counts_df = join_lookup(
        sets, tree_counts_df.filter("trees > 1"), ["home"], "left"
    ).fillna({"trees": 1})
    return with_counts_df.withColumn(
        "tree", _tree_key("home", pmod(xxhash64("id"), col("trees")))
    )


def _join_candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Join trees across candidate group pairs, and within each group that isn't ``connected``.

    The overlap of two sets is at most the remaining weight at their first shared token. This bounds
    that token's position (prefix filter) and the size of any set matched through it (size filter).
    """
    assigned_df = _assign_trees(sets)
    entries = arrays_zip(col("tokens").alias("token"), "remaining")
    prefix = F.filter(
        entries, lambda entry: 100 * entry["remaining"] >= percent * col("size")
    )
    max_match_size = trunc_div((100 + percent) * col("remaining"), percent) - col(
        "size"
    )
    prefix_index_df = (
        assigned_df.select("home", "trees", "connected", "size", inline(prefix))
        .groupBy("token", "home", "trees", "connected")
        .agg(
            F.min("size").alias("least"),
            F.max(max_match_size).alias("reach"),
            count("*").alias("sets"),
        )
    )
    other_cols = (
        col(name).alias(f"other_{name}") for name in ("home", "trees", "least", "reach")
    )
    group_pairs_df = (
        prefix_index_df.join(
            prefix_index_df.select("token", *other_cols).hint("merge"), "token"
        )
        .filter("home < other_home OR home = other_home AND sets > 1 AND NOT connected")
        .filter("least <= other_reach AND other_least <= reach")
        .select("home", "trees", "other_home", "other_trees")
        .distinct()
    )
    tree_pairs_df = (
        group_pairs_df.withColumn("part", explode(sequence(lit(0), col("trees") - 1)))
        .withColumn("tree", _tree_key("home", col("part")))
        .repartition("tree")
        .withColumn("part", explode(sequence(lit(0), col("other_trees") - 1)))
        .select("tree", _tree_key("other_home", col("part")).alias("other"))
    )
    return _join_trees(assigned_df, tree_pairs_df.filter("tree <= other"), percent)


def _join_trees(
    assigned_df: DataFrame, tree_pairs_df: DataFrame, percent: int
) -> DataFrame:
    """Co-locate the sets of each (``tree``, ``other``) pair in one task and join them locally."""
    exploded_tree = explode(array_distinct(array("tree", "other"))).alias("tree")
    pairs_by_tree_df = tree_pairs_df.select(
        struct("tree", "other").alias("pair"), exploded_tree
    )
    is_build_side = col("tree") == col("pair.tree")
    set_struct = struct(*_SET_COLUMNS)
    join_inputs_df = (
        assigned_df.join(pairs_by_tree_df.hint("merge"), "tree")
        .repartition(get_shuffle_partitions(assigned_df), "pair")
        .groupBy("pair")
        .agg(
            collect_list(when(is_build_side, set_struct)).alias("members"),
            collect_list(when(~is_build_side, set_struct)).alias("visitors"),
        )
        .filter("size(members) > 0 AND (size(visitors) > 0 OR pair.tree = pair.other)")
    )

    def summarize_matches(build_sets: pa.Array, probe_sets: pa.Array) -> list:
        return [
            summarize_links(
                read_token_sets(build.values), read_token_sets(probe.values), percent
            )
            for build, probe in zip(build_sets, probe_sets, strict=True)
        ]

    return_type = "array<struct<id: bigint, least: bigint, partners: bigint>>"
    summary = map_slices(
        summarize_matches, return_type, col("members"), col("visitors")
    )
    return stored(
        join_inputs_df.select(summary.alias("summary")).select(inline("summary"))
    )
