"""Hourly metrics per pickup zone, the grain of the warehouse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, rint

from tripmill.functions.clock import hour_number, hour_start
from tripmill.functions.columns import strict_cast
from tripmill.functions.exact import (
    exact_sum_parts,
    divide_half_up,
    mean_from_sum_parts,
)
from tripmill.schemas import PICKUP, PICKUP_ZONE, WAREHOUSE_HOURS, WAREHOUSE_KEY

_FARE_SUMS = ("fare_hundredths", "fare_upper_digits", "fare_lower_digits")
_DISTANCE_SUMS = (
    "distance_hundredths",
    "distance_upper_digits",
    "distance_lower_digits",
)
HOURLY_SUMS = ("trips", "duration_hundredths", *_FARE_SUMS, *_DISTANCE_SUMS)


def zone_and_hour() -> tuple[Column, Column]:
    """Return a trip's pickup ``zone_id`` and pickup ``hour`` index."""
    return col(PICKUP_ZONE).alias("zone_id"), hour_number(PICKUP).alias("hour")


def hourly_sums() -> dict[str, Column]:
    """Return the `HOURLY_SUMS` aggregates over clean trips. Unlike means, they are additive."""
    duration = F.sum(rint(col("trip_duration_minutes") * 100).cast("bigint"))
    sums = (
        count("*"),
        duration,
        *exact_sum_parts("fare_amount"),
        *exact_sum_parts("trip_distance"),
    )
    return dict(zip(HOURLY_SUMS, sums, strict=True))


def hourly_metrics(sums: Mapping[str, Column] | None = None) -> list[Column]:
    """Return the count and three exact means, rounded half up, from ``sums`` or `hourly_sums`."""
    sums = sums or hourly_sums()
    trip_count = sums["trips"]
    fare, distance = (
        mean_from_sum_parts(*map(sums.get, names), trip_count)
        for names in (_FARE_SUMS, _DISTANCE_SUMS)
    )
    return [
        trip_count.alias("trip_count"),
        (fare / 100).alias("avg_fare_amount"),
        (distance / 100).alias("avg_trip_distance"),
        (divide_half_up(sums["duration_hundredths"], trip_count) / 100).alias(
            "avg_trip_duration"
        ),
    ]


def zone_hours(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate clean trips to one row of metrics per zone, clock hour and any extra keys.

    Partial aggregation runs before the shuffle, so a skewed zone-hour shuffles only one row per
    task. Also works on streaming DataFrames.
    """
    metrics_df = trips.groupBy(*extra_keys, *zone_and_hour()).agg(*hourly_metrics())
    timestamped_df = metrics_df.withColumn("pickup_datetime", hour_start("hour"))
    return timestamped_df.select(*extra_keys, *WAREHOUSE_HOURS)


def hourly_pickups(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``trips`` per ``zone_id``, ``hour`` index and any extra keys."""
    return trips.groupBy(*extra_keys, *zone_and_hour()).agg(count("*").alias("trips"))


def to_warehouse_types(metrics_df: DataFrame) -> DataFrame:
    """Cast hourly metrics to the warehouse column types; a value that doesn't fit fails the job.

    The mean duration is rounded half to even, to whole minutes.
    """
    values = {name: col(name) for name in WAREHOUSE_HOURS if name not in WAREHOUSE_KEY}
    values["avg_trip_duration"] = rint("avg_trip_duration")
    return metrics_df.withColumns(
        {
            name: strict_cast(value, WAREHOUSE_HOURS[name], name)
            for name, value in values.items()
        }
    )


def is_valid_zone_hour() -> Column:
    """Return whether a warehouse row has a zone, a timestamp and at least one trip; never null."""
    return expr(
        "zone_id IS NOT NULL AND pickup_datetime IS NOT NULL"
        " AND trip_count IS NOT NULL AND trip_count > 0"
    )


def sum_warehouse_trips(warehouse_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``trips`` per key over the valid warehouse rows, including duplicates."""
    return (
        warehouse_df.filter(is_valid_zone_hour())
        .groupBy(*keys)
        .agg(F.sum("trip_count").alias("trips"))
    )
