"""Demand time series per zone.

Trips are pre-aggregated by zone and day or hour, so each window partition holds one row per day or
hour regardless of the zone's trip volume.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
)

from tripmill.functions import clock
from tripmill.functions.months import DEFAULT_YEAR
from tripmill.operators.routes import unpivot_trip_endpoints
from tripmill.operators.zone_hours import hourly_pickups
from tripmill.schemas import PICKUP, PICKUP_ZONE
from tripmill.sources.tables import read_clean_trips, read_table


def fill_daily_series(
    trips: DataFrame, zones: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return a year of zero-filled daily counts per known zone, with a 7-day mean and YTD total."""
    daily_counts = (
        trips.filter(clock.in_months(PICKUP, f"{year}-01", 12))
        .groupBy(
            col(PICKUP_ZONE).alias("zone_id"),
            col(PICKUP).cast("date").alias("pickup_date"),
        )
        .agg(count("*").alias("trips"))
    )
    days = sequence(lit(date(year, 1, 1)), lit(date(year, 12, 31)))
    date_spine = zones.select("zone_id", explode(days).alias("pickup_date"))
    series = date_spine.join(daily_counts, ["zone_id", "pickup_date"], "left").fillna(
        {"trips": 0}
    )
    zone_window = Window.partitionBy("zone_id").orderBy("pickup_date")
    return series.withColumns(
        {
            "mean_7d": avg("trips").over(zone_window.rowsBetween(-6, 0)),
            "year_to_date": F.sum("trips").over(zone_window),
        }
    )


def add_hourly_context(trips: DataFrame) -> DataFrame:
    """Count trips per zone and hour, with a rolling 24-hour total and a one-week lag."""
    zone_window = Window.partitionBy("zone_id").orderBy("hour")
    trailing_24h_window = zone_window.rangeBetween(1 - clock.HOURS_PER_DAY, 0)
    week_ago_window = zone_window.rangeBetween(
        -clock.HOURS_PER_WEEK, -clock.HOURS_PER_WEEK
    )
    return hourly_pickups(trips).select(
        "zone_id",
        clock.hour_start("hour").alias("pickup_hour"),
        "trips",
        F.sum("trips").over(trailing_24h_window).alias("trips_24h"),
        coalesce(F.sum("trips").over(week_ago_window), lit(0)).alias("week_ago_trips"),
    )


def balance_flows(trips: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per zone and hour, with cumulative net arrivals since midnight."""
    is_pickup = col("is_pickup")
    flows = (
        unpivot_trip_endpoints(trips)
        .groupBy("zone_id", clock.hour_number("time").alias("hour"))
        .agg(
            count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("dropoffs")
        )
    )
    net_arrivals = col("dropoffs") - col("pickups")
    day = floor(col("hour") / clock.HOURS_PER_DAY)
    return flows.select(
        "zone_id",
        clock.hour_start("hour").alias("hour_start"),
        "pickups",
        "dropoffs",
        net_arrivals.alias("net_arrivals"),
        F.sum(net_arrivals)
        .over(Window.partitionBy("zone_id", day).orderBy("hour"))
        .alias("day_balance"),
    )


def daily_zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-free daily counts of clean trips in ``raw_trips`` for each zone in ``zones``."""
    zones = read_table(spark, data_dir, "zones")
    return fill_daily_series(read_clean_trips(spark, data_dir), zones)


def rolling_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly pickups per zone in ``raw_trips``, with rolling and lagged counts."""
    return add_hourly_context(read_clean_trips(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly net flow of cabs into each zone in ``raw_trips``."""
    return balance_flows(read_clean_trips(spark, data_dir))
