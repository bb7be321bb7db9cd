"""Exact order statistics that never sort a whole group in one task.

Rows are first counted per bucket (``band``), a coarse, bounded value that increases with the sort
order. Only those counts are sorted per group; individual rows are sorted within one bucket at most.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    get,
    lit,
    posexplode,
    when,
)

from tripmill.functions.exact import trunc_div
from tripmill.operators.joins import join_lookup
from tripmill.sources.workspace import checkpoint


def count_values(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Count each distinct ``value`` as ``size``, per group and measure (named in ``label_col``)."""
    unpivoted_df = df.select(
        *keys, posexplode(array(*measures.values())).alias(label_col, "value")
    )
    counts = unpivoted_df.groupBy(*keys, label_col, "value").agg(
        count("*").alias("size")
    )
    return counts.withColumn(label_col, get(lit(list(measures)), label_col))


def add_rank_offsets(
    counts: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the rank offset of each run of ``size`` rows within its group.

    Adds ``before``, the number of rows in earlier runs, and ``group_size``. A run covers the ranks
    from ``before + 1`` to ``before + size``. The sort key must be unique within a group.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "before": F.sum("size").over(running_window) - col("size"),
            "group_size": F.sum("size").over(group_window),
        }
    )


def expand_buckets(
    df: DataFrame, buckets: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Expand selected buckets from `add_rank_offsets` into runs of equal rows with rank offsets.

    ``df`` must have ``band`` and ``size`` columns. Rows in other buckets are filtered out before
    any grouping.
    """
    bucket_offsets = buckets.select(
        *keys,
        "band",
        col("before").alias("band_offset"),
        col("group_size").alias("all_rows"),
    )
    runs = (
        join_lookup(df, bucket_offsets, [*keys, "band"])
        .groupBy(*bucket_offsets.columns, *order_by)
        .agg(F.sum("size").alias("size"))
    )
    return add_rank_offsets(runs, [*keys, "band"], order_by).select(
        *keys,
        *order_by,
        "size",
        (col("band_offset") + col("before")).alias("before"),
        col("all_rows").alias("group_size"),
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Mapping[str, int],
    band: Column | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Return each group's ``group_size`` and one column per named percentile of ``value``.

    The p-th percentile of n values is the one at rank ``ceil(n * p / 100)``. Keys and values must
    not be null. Low-cardinality values, such as a clean trip's seconds, need no ``band``. With one,
    the input is rescanned only if a percentile falls in a bucket with multiple distinct values.
    """
    size = (lit(1) if weight is None else weight).alias("size")
    conditions = {
        name: _contains_percentile(percentile)
        for name, percentile in percentiles.items()
    }
    contains_any = array_contains(array(*conditions.values()), True)
    if band is None:
        values_df = df.select(*keys, value.alias("value"), size)
        counts = values_df.groupBy(*keys, "value").agg(F.sum("size").alias("size"))
        runs = add_rank_offsets(counts, keys, ["value"])
    else:
        values_df = df.select(*keys, value.alias("value"), band.alias("band"), size)
        runs = _expand_percentile_buckets(values_df, keys, contains_any)
    aggs = [
        F.min(when(condition, col("value"))).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        runs.filter(contains_any)
        .groupBy(*keys)
        .agg(F.max("group_size").alias("group_size"), *aggs)
    )


def _contains_percentile(percentile: int) -> Column:
    rank = trunc_div(col("group_size") * percentile + 99, 100)
    return rank.between(col("before") + 1, col("before") + col("size"))


def _expand_percentile_buckets(
    values_df: DataFrame, keys: Sequence[str], bucket_filter: Column
) -> DataFrame:
    counts = values_df.groupBy(*keys, "band").agg(
        F.sum("size").alias("size"),
        F.min("value").alias("value"),
        (F.min("value") < F.max("value")).alias("mixed"),
    )
    buckets = checkpoint(add_rank_offsets(counts, keys, ["band"]).filter(bucket_filter))
    runs = buckets.filter(~col("mixed")).drop("band", "mixed")
    mixed_buckets = buckets.filter("mixed")
    if mixed_buckets.isEmpty():
        return runs
    return runs.unionByName(expand_buckets(values_df, mixed_buckets, keys, ["value"]))
