"""Compute the peak number of concurrent taxi trips.

Uses a sweep line over start and end events, without a global sort. Each time *interval* is
summarized by its net ``change``, its number of ``starts``, its peak ``level`` relative to its
beginning, and the first ``instant`` of that peak. Consecutive intervals merge into a longer one.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    when,
)

from tripmill.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    hour_start,
)
from tripmill.functions.exact import floor_div
from tripmill.schemas import DROPOFF, PICKUP
from tripmill.sources.tables import read_clean_trips

_MICROS_PER_HOUR = HOUR * MICROS_PER_SECOND


def sweep_concurrency(trips: DataFrame) -> DataFrame:
    """Return the active trip count, peak concurrency and time of the peak for each clock hour.

    Events between two whole seconds are merged first. Regardless of skew, a window partition then
    has at most one row per microsecond of a second, or 7,200 intervals for an hour.
    """
    change = col("change")
    events_df = (
        _build_start_end_events(trips)
        .groupBy("instant")
        .agg(
            F.sum(change).alias("change"),
            count_if(change > 0).alias("starts"),
            # Using an aggregate prevents predicate pushdown, so both branches reuse one shuffle.
            bool_and(col("instant") % MICROS_PER_SECOND == 0).alias("is_whole"),
        )
        .withColumn("level", change)
    )
    # A busy minute is so small in bytes that AQE would coalesce it into a single task.
    num_partitions = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    subsecond_df = _assign_time_slots(
        events_df.filter("NOT is_whole"), MICROS_PER_SECOND
    )
    merged_df = _merge_intervals_by_slot(
        subsecond_df.repartition(num_partitions, "slot")
    ).drop("slot")
    intervals_df = events_df.filter("is_whole").drop("is_whole").unionByName(merged_df)
    return _merge_intervals_by_slot(
        _assign_time_slots(intervals_df, _MICROS_PER_HOUR)
    ).select(
        hour_start("slot").alias("hour_start"),
        col("starts").alias("active_trips"),
        col("level").alias("peak_trips"),
        from_epoch_micros("instant").alias("peak_at"),
    )


def _build_start_end_events(trips: DataFrame) -> DataFrame:
    """Emit a +1 event for each hour a trip overlaps, and a -1 event if it ends inside the last one.

    A trip that crosses an hour boundary gets a new start event there, which makes hours independent.
    Clean trips last at most three hours, so each yields only a few rows.
    """
    start = col("start")
    end = col("end")
    boundary = col("mark")
    first_boundary = start - pmod(start, _MICROS_PER_HOUR)
    boundaries = sequence(
        first_boundary, end + (_MICROS_PER_HOUR - 1), lit(_MICROS_PER_HOUR)
    )
    return (
        trips.select(
            epoch_micros(PICKUP).alias("start"), epoch_micros(DROPOFF).alias("end")
        )
        .withColumn("mark", explode(boundaries))
        .filter(boundary != end)
        .select(
            least(greatest(boundary, start), end).alias("instant"),
            when(boundary < end, 1).otherwise(-1).alias("change"),
        )
    )


def _assign_time_slots(intervals_df: DataFrame, slot_micros: int) -> DataFrame:
    return intervals_df.withColumn("slot", floor_div(col("instant"), slot_micros))


def _merge_intervals_by_slot(intervals_df: DataFrame) -> DataFrame:
    """Merge the intervals in each time ``slot`` into one. No interval may span two slots."""
    window = (
        Window.partitionBy("slot")
        .orderBy("instant")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    starting_level = F.sum("change").over(window) - col("change")
    highest_then_earliest = col("level") * MICROS_PER_SECOND - col("position")
    cumulative_df = intervals_df.withColumns(
        {"level": starting_level + col("level"), "position": row_number().over(window)}
    )
    return cumulative_df.groupBy("slot").agg(
        F.sum("change").alias("change"),
        F.sum("starts").alias("starts"),
        F.max("level").alias("level"),
        max_by("instant", highest_then_earliest).alias("instant"),
    )


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly peak concurrency of the clean trips in ``raw_trips``."""
    return sweep_concurrency(read_clean_trips(spark, data_dir))
