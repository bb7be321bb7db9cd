"""Aggregate the cleaned layer to hourly metrics per pickup zone."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripmill.functions.months import validate_months
from tripmill.operators.cleaning import CLEAN_TRIPS
from tripmill.operators.zone_hours import zone_hours
from tripmill.plans.counts import MonthCounts, report_counts
from tripmill.plans.transform import transform_months
from tripmill.schemas import SOURCE_MONTH, ZONE_HOURS
from tripmill.sources.lake import Lake
from tripmill.sources.tables import read_delivery

log = logging.getLogger(__name__)


def aggregate_months(lake: Lake, months: Iterable[str]) -> MonthCounts:
    """Aggregate the months' cleaned partitions and overwrite their aggregated partitions."""
    months = validate_months(months)
    write_zone_hours(lake, lake.cleaned.read(months, CLEAN_TRIPS), months)
    clean_rows, aggregate_rows = aggregated_counts(lake, months)
    return report_counts(log, clean_rows=clean_rows, aggregate_rows=aggregate_rows)


def aggregated_counts(
    lake: Lake, months: list[str]
) -> tuple[dict[str, int], dict[str, int]]:
    """Return the trip counts and row counts of the aggregated layer, each keyed by month."""
    trip_counts = dict.fromkeys(months, 0)
    row_counts = dict.fromkeys(months, 0)
    by_month = lake.aggregated.read(months, ZONE_HOURS).groupBy(SOURCE_MONTH)
    for month, trip_count, row_count in by_month.agg(
        F.sum("trip_count"), count("*")
    ).collect():
        trip_counts[month], row_counts[month] = trip_count, row_count
    return trip_counts, row_counts


def write_zone_hours(lake: Lake, trips: DataFrame, months: Iterable[str]) -> None:
    """Write the clean trips' hourly metrics as one file per month, sorted by time and then zone.

    One task writes each month, but only after aggregation: regardless of trip volume, a month has
    at most 744 hours per zone, plus a few out-of-month rows.
    """
    metrics_df = zone_hours(trips, SOURCE_MONTH).repartition(SOURCE_MONTH)
    sorted_df = metrics_df.sortWithinPartitions(
        SOURCE_MONTH, "pickup_datetime", "zone_id"
    )
    lake.aggregated.replace(sorted_df, months)


def build_layers(
    lake: Lake, raw_df: DataFrame, months: Iterable[str] | None = None
) -> MonthCounts:
    """Transform and then aggregate the given months, by default all months in ``raw_df``."""
    transformed = transform_months(lake, raw_df, months, count_clean=False)
    aggregated = aggregate_months(lake, transformed)
    return {month: counts | aggregated[month] for month, counts in transformed.items()}


def aggregate_zone_hours(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build both layers from ``raw_trips`` and read back the aggregated layer."""
    lake = Lake(spark, lake_dir)
    build_layers(lake, read_delivery(spark, data_dir, "raw_trips"))
    return lake.aggregated.read(columns=ZONE_HOURS)
