"""Revenue and payment metrics. Monetary sums are exact and returned as decimals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    rank,
    row_number,
    try_divide,
    when,
)

from tripmill.functions.clock import month_label, month_start
from tripmill.functions.exact import cents, cents_to_decimal
from tripmill.operators.cleaning import MAX_AMOUNT
from tripmill.operators.zone_hours import is_valid_zone_hour
from tripmill.schemas import PICKUP, PICKUP_ZONE
from tripmill.sources.tables import read_clean_trips, read_table

# Values of payment_type.
_PAYMENT_TYPE_CARD = 1
_PAYMENT_TYPE_CASH = 2


def _aggregate_zone_revenue(trips: DataFrame, *extra_keys: Column | str) -> DataFrame:
    return trips.groupBy(col(PICKUP_ZONE).alias("zone_id"), *extra_keys).agg(
        count("*").alias("trips"), F.sum(cents("total_amount")).alias("cents")
    )


def rank_zones_by_revenue(
    trips: DataFrame, zones: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top pickup zones by summed ``total_amount``, breaking ties by lowest zone ID."""
    sort_keys = [desc("cents"), "zone_id"]
    top_zones = _aggregate_zone_revenue(trips).orderBy(*sort_keys).limit(places)
    ranked = top_zones.withColumn(
        "place", row_number().over(Window.orderBy(*sort_keys))
    )
    return ranked.join(zones, "zone_id", "left").select(
        "place",
        "zone_id",
        "zone_name",
        "borough",
        "trips",
        cents_to_decimal("cents").alias("revenue"),
    )


def estimate_revenue(warehouse: DataFrame) -> DataFrame:
    """Estimate revenue per month and zone as trip count times mean fare, ranked within each month.

    The result is approximate: the warehouse stores only rounded means, and no tips or surcharges.
    """
    revenue = F.sum(col("trip_count") * col("avg_fare_amount")).cast("decimal(28,2)")
    zone_months = (
        warehouse.filter(is_valid_zone_hour() & col("avg_fare_amount").isNotNull())
        .groupBy(month_start("pickup_datetime").alias("pickup_month"), "zone_id")
        .agg(F.sum("trip_count").alias("trips"), revenue.alias("est_revenue"))
        .withColumn("pickup_month", month_label("pickup_month"))
    )
    rank_window = Window.partitionBy("pickup_month").orderBy(desc("est_revenue"))
    return zone_months.withColumn("month_rank", rank().over(rank_window))


def cube_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a cube of trips, active zones and revenue by borough, month and payment type.

    ``totalled`` is the grouping ID (bit values 4, 2 and 1), which distinguishes subtotals from real
    nulls. Trips are pre-aggregated to shrink the input to the join and the cube's 8x expansion.
    """
    pre_aggregated = (
        _aggregate_zone_revenue(
            trips, month_start(PICKUP).alias("month"), "payment_type"
        )
        .join(zones.select("zone_id", "borough"), "zone_id", "left")
        .withColumn("pickup_month", month_label("month"))
    )
    dimensions = ("borough", "pickup_month", "payment_type")
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("totalled"),
        F.sum("trips").alias("trips"),
        count_distinct("zone_id").alias("active_zones"),
        cents_to_decimal(F.sum("cents")).alias("revenue"),
    )
    return cube.select("totalled", *dimensions, "trips", "active_zones", "revenue")


def compare_payments(trips: DataFrame) -> DataFrame:
    """Summarize payment types and card tips per pickup zone. Cash tips aren't recorded."""
    is_card, is_cash = (
        col("payment_type").eqNullSafe(code)
        for code in (_PAYMENT_TYPE_CARD, _PAYMENT_TYPE_CASH)
    )
    tip = col("tip_amount")
    has_valid_tip = is_card & (tip >= 0) & (tip < MAX_AMOUNT)
    tip_sum, fare_sum = (
        F.sum(when(has_valid_tip, amount)) for amount in (tip, col("fare_amount"))
    )
    return trips.groupBy(col(PICKUP_ZONE).alias("zone_id")).agg(
        count_if(is_card).alias("card_trips"),
        count_if(is_cash).alias("cash_trips"),
        count_if(~is_card & ~is_cash).alias("other_trips"),
        try_divide(count_if(has_valid_tip & (tip > 0)), count_if(has_valid_tip)).alias(
            "tipped_share"
        ),
        (tip_sum / fare_sum).alias("tip_rate"),
    )


def top_revenue_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones by revenue for the clean trips in ``raw_trips``."""
    zones = read_table(spark, data_dir, "zones")
    return rank_zones_by_revenue(read_clean_trips(spark, data_dir), zones)


def estimated_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly fare revenue per zone from ``warehouse_hours``."""
    return estimate_revenue(read_table(spark, data_dir, "warehouse_hours"))


def borough_month_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for every combination of dashboard filters from ``raw_trips``."""
    return cube_revenue(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def zone_payments_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment and tip metrics per zone for the clean trips in ``raw_trips``."""
    return compare_payments(read_clean_trips(spark, data_dir))
