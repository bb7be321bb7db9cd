"""Reconciliation of clean trips against the warehouse and zone reference data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tripmill.functions.clock import hour_number, hour_start, month_label, month_start
from tripmill.functions.columns import sum_or_zero
from tripmill.functions.exact import cents, cents_to_decimal
from tripmill.operators.cleaning import clean_trips
from tripmill.operators.deliveries import source_months, union_by_name
from tripmill.operators.routes import route_trips, zone_traffic
from tripmill.operators.zone_hours import (
    hourly_metrics,
    hourly_pickups,
    to_warehouse_types,
    zone_and_hour,
)
from tripmill.schemas import SOURCE_MONTH
from tripmill.sources.tables import read_clean_trips, read_table

_WAREHOUSE_AVG_COLUMNS = {
    "fare_amount": "avg_fare_amount",
    "trip_distance": "avg_trip_distance",
    "trip_duration_minutes": "avg_trip_duration",
}


def reconcile_months(trips: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Reconcile warehouse zone-hours with clean trips for each pickup month.

    A zone-hour is ``matching`` or ``differing`` based on its trip count, ``missing`` if absent from
    the warehouse, ``surplus`` if only in the warehouse, and ``repeated`` if its key is duplicated.
    Both sides are unioned and aggregated once to avoid a full outer join.
    """
    expected_rows = trips.select(*zone_and_hour(), lit(False).alias("is_stored"))
    stored_rows = warehouse.filter(col("pickup_datetime").isNotNull()).select(
        "zone_id",
        hour_number("pickup_datetime").alias("hour"),
        lit(True).alias("is_stored"),
        "trip_count",
    )
    zone_hours = (
        union_by_name([expected_rows, stored_rows])
        .groupBy("zone_id", "hour")
        .agg(
            count_if(~col("is_stored")).alias("expected"),
            sum_or_zero("trip_count").alias("stored"),
            count_if("is_stored").alias("rows"),
        )
    )
    is_expected = col("expected") > 0
    counts_match = col("expected") == col("stored")
    is_stored = col("zone_id").isNotNull() & (col("rows") > 0)
    monthly_counts = zone_hours.groupBy(
        month_start(hour_start("hour")).alias("pickup_month")
    ).agg(
        F.sum("rows").alias("stored_rows"),
        count_if(is_expected & is_stored & counts_match).alias("matching"),
        count_if(is_expected & is_stored & ~counts_match).alias("differing"),
        count_if(is_expected & ~is_stored).alias("missing"),
        count_if(is_stored & ~is_expected).alias("surplus"),
        count_if(is_stored & (col("rows") > 1)).alias("repeated"),
    )
    return monthly_counts.withColumn("pickup_month", month_label("pickup_month"))


def measure_rounding_error(trips: DataFrame) -> DataFrame:
    """Compute the error in totals derived as trip count times stored mean, per file and measure.

    The warehouse stores two decimal places, and durations in whole minutes. ``net_error`` is the
    signed error of the file's total; ``gross_error`` sums the absolute errors of its zone-hours.
    """
    metrics = trips.groupBy(SOURCE_MONTH, *zone_and_hour()).agg(
        *hourly_metrics(),
        *(F.sum(cents(name)).alias(name) for name in _WAREHOUSE_AVG_COLUMNS)
    )
    error_structs = []
    for name, avg_column in _WAREHOUSE_AVG_COLUMNS.items():
        error = col("trip_count") * (col(avg_column) * 100).cast("bigint") - col(name)
        fields = (
            lit(name).alias("measure"),
            col(name).alias("total"),
            error.alias("error"),
        )
        error_structs.append(struct(*fields))
    return (
        to_warehouse_types(metrics)
        .select(SOURCE_MONTH, inline(array(*error_structs)))
        .groupBy(SOURCE_MONTH, "measure")
        .agg(
            cents_to_decimal(F.sum("total")).alias("true_total"),
            cents_to_decimal(F.sum("error")).alias("net_error"),
            cents_to_decimal(F.sum(F.abs("error"))).alias("gross_error"),
            count_if(col("error") != 0).alias("inexact_rows"),
        )
    )


def find_strays(raw: DataFrame) -> DataFrame:
    """Count clean trips that arrived ``early`` or ``late``, by source month and pickup month.

    ``shared_zone_hours`` counts zone-hours that also have trips in another file, which produces
    duplicate keys. ``lost_in_order`` flags trips that an in-order load would delete when it
    overwrites their pickup month.
    """
    zone_hours = hourly_pickups(clean_trips(raw), SOURCE_MONTH).withColumns(
        {
            "files": count("*").over(Window.partitionBy("hour", "zone_id")),
            "pickup_month": month_label(hour_start("hour")),
        }
    )
    pickup_month = col("pickup_month")
    source_month = col(SOURCE_MONTH)
    is_early = pickup_month > source_month
    return (
        zone_hours.filter(pickup_month != source_month)
        .groupBy(SOURCE_MONTH, "pickup_month")
        .agg(
            when(is_early, "early").otherwise("late").alias("direction"),
            F.sum("trips").alias("trips"),
            count("*").alias("zone_hours"),
            count_if(col("files") > 1).alias("shared_zone_hours"),
            (is_early & pickup_month.isin(source_months(raw))).alias("lost_in_order"),
        )
    )


def find_unmapped_zones(
    trips: DataFrame, zones: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Return zone IDs in clean trips that lack a lookup entry or geometry, with trip counts."""
    lookup_zones = zones.select("zone_id", lit(True).alias("in_lookup"))
    zones_with_shapes = shapes.filter(col("geojson").isNotNull()).select(
        "zone_id", lit(True).alias("has_shape")
    )
    return (
        zone_traffic(route_trips(trips))
        .join(lookup_zones, "zone_id", "left")
        .join(zones_with_shapes.distinct(), "zone_id", "left")
        .fillna(False)
        .filter("NOT (in_lookup AND has_shape)")
        .select("zone_id", "in_lookup", "has_shape", "pickups", "dropoffs")
    )


def verify_warehouse_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ``warehouse_hours`` with the clean trips in ``raw_trips`` by month."""
    warehouse = read_table(spark, data_dir, "warehouse_hours")
    return reconcile_months(read_clean_trips(spark, data_dir), warehouse)


def warehouse_rounding_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how warehouse rounding would affect the totals of each file in ``raw_trips``."""
    return measure_rounding_error(read_clean_trips(spark, data_dir))


def stray_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips in ``raw_trips`` outside their source month and how loading affects them."""
    return find_strays(read_table(spark, data_dir, "raw_trips"))


def unmapped_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zones in ``raw_trips`` that are missing from ``zones`` or ``zone_shapes``."""
    return find_unmapped_zones(
        read_clean_trips(spark, data_dir),
        read_table(spark, data_dir, "zones"),
        read_table(spark, data_dir, "zone_shapes"),
    )
