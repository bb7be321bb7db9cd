"""Forecast one week of hourly pickups per zone from the preceding weeks."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    floor,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    when,
)

from tripmill.functions import clock
from tripmill.models.features import day_slot
from tripmill.operators.zone_hours import hourly_pickups
from tripmill.schemas import PICKUP
from tripmill.sources.tables import read_clean_trips
from tripmill.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Additive smoothing that keeps each observed-to-expected ratio near 1 when data is sparse.
_PRIOR_TRIPS = 20


def forecast_week(
    trips: DataFrame,
    since: date = date(2016, 1, 1),
    week: date = date(2016, 12, 25),
    crowd_factor: float = 4.0,
) -> DataFrame:
    """Forecast the seven days from ``week`` for zones with pickups between ``since`` and ``week``.

    The forecast is the zone's mean of capped hourly trips multiplied by two seasonal factors: a
    citywide one for the hour of week, and a per-zone one for the weekday or weekend hour.
    ``baseline_trips`` is the zone's uncapped mean and ``actual_trips`` is the observed count.
    The model and baseline errors are logged.

    Each training hour is capped at ``crowd_factor`` times the typical count for its zone and hour
    of week. Pass infinity to disable the cap.
    """
    training_hours = (week - since) // timedelta(hours=1)
    if training_hours < clock.HOURS_PER_WEEK:
        raise ValueError("a forecast needs at least a week to train on")
    start_hour = clock.hour_number(clock.timestamp_ntz_lit(week))
    sample_count = floor((training_hours + col("step")) / clock.HOURS_PER_WEEK)
    hourly_counts = hourly_pickups(
        trips.filter(clock.in_range(PICKUP, since, week + timedelta(weeks=1)))
    )
    observed = checkpoint(
        _aggregate_by_hour_of_week(
            hourly_counts, start_hour, sample_count, crowd_factor
        )
    )
    grid = (
        observed.groupBy("zone_id")
        .agg(
            (F.sum("seen") / training_hours).alias("baseline_trips"),
            (F.sum("regular") / training_hours).alias("forecast_trips"),
        )
        .filter("baseline_trips > 0")
        .withColumn("step", explode(sequence(lit(0), lit(clock.HOURS_PER_WEEK - 1))))
        .join(observed, ["zone_id", "step"], "left")
        .fillna(0)
        .withColumn("hour", start_hour + col("step"))
    )
    for window in (
        Window.partitionBy("step"),
        Window.partitionBy("zone_id", day_slot("hour")),
    ):
        expected = F.sum(col("forecast_trips") * sample_count).over(window)
        seasonal_factor = (F.sum("regular").over(window) + _PRIOR_TRIPS) / (
            expected + _PRIOR_TRIPS
        )
        grid = grid.withColumn(
            "forecast_trips", col("forecast_trips") * seasonal_factor
        )
    pickup_hour = clock.hour_start("hour").alias("pickup_hour")
    forecast = checkpoint(
        grid.select(
            "zone_id", pickup_hour, "actual_trips", "forecast_trips", "baseline_trips"
        )
    )
    log.info("sum of squared errors: %s", sum_squared_errors(forecast))
    return forecast


def _aggregate_by_hour_of_week(
    hourly_counts: DataFrame,
    start_hour: Column,
    sample_count: Column,
    crowd_factor: float,
) -> DataFrame:
    """Sum training (``seen``) and forecast-week trips per zone and hour of week (``step``).

    ``regular`` is ``seen`` with one-off spikes capped, as they would otherwise be forecast for
    every week. The cap is a multiple of the geometric mean across weeks, which is robust to spikes.
    """
    is_training = col("hour") < start_hour
    trips = col("trips")
    training_trips = when(is_training, trips).otherwise(0)
    geometric_mean = exp(
        F.sum(log1p(training_trips)).over(Window.partitionBy("zone_id", "step"))
        / sample_count
    )
    return (
        hourly_counts.withColumn(
            "step", pmod(col("hour") - start_hour, clock.HOURS_PER_WEEK)
        )
        .withColumn("regular", least(training_trips, crowd_factor * geometric_mean))
        .groupBy("zone_id", "step")
        .agg(
            F.sum(training_trips).alias("seen"),
            F.sum("regular").alias("regular"),
            F.sum(trips - training_trips).alias("actual_trips"),
        )
    )


def sum_squared_errors(forecast: DataFrame) -> dict[str, float | None]:
    """Return the sum of squared errors of the ``model`` and the ``baseline``."""
    actual = col("actual_trips")
    errors = forecast.agg(
        F.sum((actual - col("forecast_trips")) ** 2).alias("model"),
        F.sum((actual - col("baseline_trips")) ** 2).alias("baseline"),
    )
    return errors.first().asDict()


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual pickups for the last week of the year in ``raw_trips``."""
    return forecast_week(read_clean_trips(spark, data_dir)).drop("baseline_trips")
