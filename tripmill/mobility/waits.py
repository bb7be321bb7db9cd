"""Lower bounds on a cab's wait between a dropoff and its next pickup in the same zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    try_divide,
    when,
    zeroifnull,
)

from tripmill.functions.clock import HOUR, hour_of_day, slot_number
from tripmill.functions.columns import sum_where
from tripmill.functions.exact import floor_div
from tripmill.operators.routes import unpivot_trip_endpoints
from tripmill.sources.tables import read_clean_trips


def measure_waits(trips: DataFrame, patience_hours: int = 0) -> DataFrame:
    """Aggregate the wait from each dropoff to the zone's next pickup, by zone and hour of day.

    Every dropoff is counted, and waits are measured in whole seconds. Dropoffs with no later pickup
    are reported as ``unmatched_dropoffs`` and excluded from the wait statistics. If
    ``patience_hours`` is set, so are dropoffs followed by that many full clock hours without a
    pickup, which prevents bad timestamps from adding years-long waits.

    Dropoffs are first matched within each clock hour. Those still waiting at the end of the hour
    are carried forward only as aggregates and matched to the first pickup of a later hour.
    """
    later_hours_window = (
        Window.partitionBy("zone_id")
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = col("overtime")
    pending_dropoffs = col("waiting")
    hourly_stats = _match_within_hours(trips).withColumn(
        "overtime",
        F.min("first_pickup").over(later_hours_window) - (col("hour") + 1) * HOUR,
    )
    if patience_hours:
        hourly_stats = hourly_stats.withColumn(
            "overtime", when(gap_seconds < patience_hours * HOUR, gap_seconds)
        )
    unmatched_count = sum_where(gap_seconds.isNull(), pending_dropoffs)
    carryover_seconds = col("waiting_seconds") + pending_dropoffs * gap_seconds.cast(
        "double"
    )
    total_wait = F.sum(col("served_seconds") + zeroifnull(carryover_seconds))
    longest_wait = greatest("longest_served", col("longest_waiting") + gap_seconds)
    waits = hourly_stats.groupBy(
        "zone_id", hour_of_day("hour").alias("hour_of_day")
    ).agg(
        F.sum("dropoffs").alias("dropoffs"),
        unmatched_count.alias("unmatched_dropoffs"),
        try_divide(total_wait, F.sum("dropoffs") - unmatched_count).alias(
            "mean_wait_seconds"
        ),
        F.max(longest_wait).alias("longest_wait_seconds"),
    )
    return waits.filter("dropoffs > 0")


def _match_within_hours(trips: DataFrame) -> DataFrame:
    """Aggregate waits per zone and hour for dropoffs *served* in that hour or still *waiting*.

    Trips are pre-aggregated by second, so a window partition has at most 3,600 rows.
    """
    second = col("second")
    dropoffs = col("dropoffs")
    is_pickup = col("is_pickup")
    events_by_second = (
        unpivot_trip_endpoints(trips)
        .groupBy("zone_id", slot_number("time", 1).alias("second"))
        .agg(
            count_if(~is_pickup).alias("dropoffs"),
            bool_or(is_pickup).alias("is_pickup"),
        )
        .withColumn("hour", floor_div(second, HOUR))
    )
    lookahead_window = Window.partitionBy("zone_id", "hour").orderBy(second.desc())
    matched = events_by_second.withColumn(
        "next_pickup", F.min(when(is_pickup, second)).over(lookahead_window)
    )
    wait = coalesce("next_pickup", (col("hour") + 1) * HOUR) - second
    status_conditions = {
        "served": isnotnull("next_pickup"),
        "waiting": isnull("next_pickup"),
    }
    aggregations = [
        F.min("next_pickup").alias("first_pickup"),
        F.sum(dropoffs).alias("dropoffs"),
        sum_where(status_conditions["waiting"], dropoffs).alias("waiting"),
    ]
    for status, condition in status_conditions.items():
        aggregations += [
            sum_where(condition, dropoffs * wait).alias(f"{status}_seconds"),
            F.max(when(condition & (dropoffs > 0), wait)).alias(f"longest_{status}"),
        ]
    return matched.groupBy("zone_id", "hour").agg(*aggregations)


def next_pickup_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the waits from dropoffs in ``raw_trips`` to the next pickup in the same zone."""
    return measure_waits(read_clean_trips(spark, data_dir))
