"""Count the rows within a time window around each row, without a self-join.

A row's count is the difference of two running totals over its group's timeline. The timeline is
partitioned into *slices*, and rows near a boundary are replicated to the adjacent slice. A skewed
slice is sub-partitioned into *lanes* by time modulo the window radius (``reach``). Both bounds of a
row's window then fall in its own lane, so each contiguous segment of another lane lies entirely
inside or outside the window and can be pre-aggregated to a single total.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from tripmill.functions.clock import MICROS_PER_SECOND, slot_number
from tripmill.functions.exact import floor_div, trunc_div
from tripmill.operators.joins import join_lookup, prefilter_by_keys
from tripmill.sources.workspace import checkpoint

LANE_ROWS_SETTING = "spark.tripmill.laneRows"

_DEFAULT_LANE_ROWS = 250_000
_WINDOWS_PER_SLICE = 12


@dataclass(frozen=True)
class TimelinePartitioner:
    """A plan for splitting each group's timeline (the ``micros`` column) into small partitions.

    ``totals`` has one row per slice, across all groups. ``crowded`` holds the number of ``lanes``
    for each group's skewed slices, those that need more than one lane.
    """

    keys: Sequence[str]
    reach: int
    totals: DataFrame
    crowded: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        reach_seconds: int,
        also_total: Sequence[Column] = (),
    ) -> TimelinePartitioner:
        """Count rows per slice to detect skew. Aggregates in ``also_total`` share the scan.

        Sparse groups have about as many slices as rows, so per-group counts are computed only if
        a slice exceeds the row limit across all groups. Every lane receives totals from all the
        others, so the lane count of a very large slice grows only with the cube root of its size.
        """
        if reach_seconds < 1:
            raise ValueError("the reach must be at least one second")
        max_rows = int(
            df.sparkSession.conf.get(LANE_ROWS_SETTING, str(_DEFAULT_LANE_ROWS))
        )
        reach = reach_seconds * MICROS_PER_SECOND
        is_skewed = col("count") > max_rows
        sliced_df = df.withColumn(
            "slice", slot_number(time_col, reach_seconds * _WINDOWS_PER_SLICE)
        )
        totals = checkpoint(
            sliced_df.groupBy("slice").agg(count("*").alias("count"), *also_total)
        )
        hot_slices = totals.filter(is_skewed).select("slice")
        if hot_slices.isEmpty():
            return cls(keys, reach, totals)
        counts = (
            prefilter_by_keys(sliced_df, hot_slices)
            .groupBy(*keys, "slice")
            .count()
            .filter(is_skewed)
        )
        num_lanes = ceil(least(col("count") / max_rows, cbrt("count")))
        skewed_slices = checkpoint(
            counts.select(*keys, "slice", num_lanes.alias("lanes"))
        )
        return cls(
            keys, reach, totals, None if skewed_slices.isEmpty() else skewed_slices
        )

    def sum_nearby(
        self, df: DataFrame, weights: Mapping[str, Column], also_by: Sequence[str] = ()
    ) -> DataFrame:
        """Add each named weight's sum over the rows within ``reach``, including the current row.

        Two expanding frames take one pass, whereas a sliding frame is recomputed for every row.
        """
        micros = col("micros")
        partition_keys = [*self.keys, *also_by, "slice"]
        overlapping_slices = sequence(
            self._slice(micros - self.reach), self._slice(micros + self.reach)
        )
        sliced_df = df.withColumns(
            {**weights, "slice": explode(overlapping_slices)}
        ).withColumn("at_home", col("slice") == self._slice(micros))
        if self.crowded is not None:
            sliced_df = self._split_into_lanes(sliced_df, partition_keys, list(weights))
            partition_keys.append("lane")
        window = Window.partitionBy(*partition_keys).orderBy("micros")
        through_end = window.rangeBetween(Window.unboundedPreceding, self.reach)
        before_start = window.rangeBetween(Window.unboundedPreceding, -self.reach - 1)
        sums = {
            name: F.sum(name).over(through_end)
            - zeroifnull(F.sum(name).over(before_start))
            for name in weights
        }
        return (
            sliced_df.withColumns(sums).filter("at_home").select(*df.columns, *weights)
        )

    def _slice(self, micros: Column) -> Column:
        return floor_div(micros, self.reach * _WINDOWS_PER_SLICE)

    def _split_into_lanes(
        self,
        sliced_df: DataFrame,
        partition_keys: Sequence[str],
        weight_cols: Sequence[str],
    ) -> DataFrame:
        num_lanes = coalesce("lanes", lit(1))
        lanes_df = join_lookup(
            sliced_df, self.crowded, [*self.keys, "slice"], "left"
        ).withColumn(
            "lane", trunc_div(pmod("micros", self.reach) * num_lanes, self.reach)
        )
        segment_totals = (
            lanes_df.filter("lanes > 1")
            .groupBy(
                *partition_keys, "lanes", "lane", floor_div(col("micros"), self.reach)
            )
            .agg(
                F.min("micros").alias("micros"),
                *(F.sum(name).alias(name) for name in weight_cols),
            )
            .withColumn("other", explode(sequence(lit(0), num_lanes - 1)))
            .filter("other != lane")
            .select(*partition_keys, col("other").alias("lane"), "micros", *weight_cols)
        )
        return lanes_df.unionByName(segment_totals, allowMissingColumns=True)
