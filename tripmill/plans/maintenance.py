"""Upsert, refresh and compaction jobs for an existing warehouse."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tripmill.functions.clock import hour_number, hour_start, in_months
from tripmill.functions.exact import divide_half_even, divide_half_up, cents_to_decimal
from tripmill.functions.months import validate_months
from tripmill.operators.zone_hours import (
    is_valid_zone_hour,
    to_warehouse_types,
    zone_hours,
)
from tripmill.plans.load import bootstrap_warehouse
from tripmill.schemas import COMPACTED_HOURS, PICKUP, WAREHOUSE_KEY
from tripmill.sources.lake import Lake
from tripmill.sources.tables import read_clean_trips, read_table
from tripmill.sources.versioned import VersionedTable

# Below this limit, a total can be doubled and added to without overflowing a long.
_SAFE_LONG_LIMIT = 2**60


def upsert_trips(warehouse: VersionedTable, trips: DataFrame) -> None:
    """Aggregate clean trips into zone-hours and upsert them, leaving other rows unchanged."""
    warehouse.upsert(to_warehouse_types(zone_hours(trips)), WAREHOUSE_KEY)


def refresh_months(
    warehouse: VersionedTable, trips: DataFrame, months: Iterable[str]
) -> None:
    """Rebuild the given pickup months from their trips, regardless of source file.

    Any file may contain out-of-month trips, so all months share one scan. They are overwritten
    atomically.
    """
    months = validate_months(months)
    month_filter = reduce(
        or_, (in_months(PICKUP, month) for month in months), lit(False)
    )
    warehouse.write(
        to_warehouse_types(zone_hours(trips.filter(month_filter))), replace=months
    )


def compact_hours(warehouse_df: DataFrame) -> DataFrame:
    """Merge valid rows into one per zone and hour, with exact weighted means.

    Identical rows are duplicate inserts and are deduplicated. Rows that differ are partial
    aggregates of the same hour from different source files, and ``merged_rows`` counts them.
    """
    deduped_df = warehouse_df.filter(is_valid_zone_hour()).distinct()
    fare, distance = (
        cents_to_decimal(
            _weighted_mean(col(name) * 100, divide_half_up), precision=10
        ).alias(name)
        for name in ("avg_fare_amount", "avg_trip_distance")
    )
    duration = _weighted_mean(col("avg_trip_duration"), divide_half_even)
    merged_df = deduped_df.groupBy(
        "zone_id", hour_number("pickup_datetime").alias("hour")
    ).agg(
        F.sum("trip_count").alias("trip_count"),
        fare,
        distance,
        duration.cast("int").alias("avg_trip_duration"),
        F.count("*").alias("merged_rows"),
    )
    return merged_df.withColumn("pickup_datetime", hour_start("hour")).select(
        *COMPACTED_HOURS
    )


def _weighted_mean(value: Column, divide: Callable[[Column, Column], Column]) -> Column:
    """Build an aggregate for the mean of integer values, weighted by trip count and ignoring nulls.

    The total is a decimal because it can overflow a long. That is rare, and dividing longs is much
    faster, so the total is cast to a long whenever it is safe.
    """
    count = col("trip_count")
    total = F.sum(count.cast("decimal(10,0)") * value.cast("bigint"))
    weight = F.sum(when(value.isNotNull(), count))
    long_mean = divide(total.cast("bigint"), weight)
    return when(F.abs(total) < _SAFE_LONG_LIMIT, long_mean).otherwise(
        divide(total, weight)
    )


def write_compacted(lake: Lake, warehouse_df: DataFrame) -> None:
    """Overwrite the lake's compacted table, writing invalid rows to a separate table."""
    lake.unusable.overwrite(warehouse_df.filter(~is_valid_zone_hour()))
    lake.compacted.overwrite(compact_hours(warehouse_df))


def upsert_zone_hours(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the zone-hours of ``raw_trips`` into ``warehouse_hours``; return the warehouse."""
    warehouse = bootstrap_warehouse(spark, data_dir, lake_dir).warehouse
    upsert_trips(warehouse, read_clean_trips(spark, data_dir))
    return warehouse.read()


def refresh_pickup_month(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    month: str = "2016-03",
) -> DataFrame:
    """Rebuild one month of ``warehouse_hours`` from ``raw_trips``; return the warehouse."""
    warehouse = bootstrap_warehouse(spark, data_dir, lake_dir).warehouse
    refresh_months(warehouse, read_clean_trips(spark, data_dir), [month])
    return warehouse.read()


def compact_warehouse(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compact ``warehouse_hours`` and return the stored result."""
    lake = Lake(spark, lake_dir)
    write_compacted(lake, read_table(spark, data_dir, "warehouse_hours"))
    return lake.compacted.read()
