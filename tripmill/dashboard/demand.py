"""Taxi demand reports by time and zone, computed from the warehouse table only.

The warehouse has no unique key, so every report first sums rows with duplicate keys and excludes
rows with no zone, timestamp or trips.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    median,
    percentile,
    rank,
    sequence,
    sqrt,
    unix_date,
    weekday,
    when,
)

from tripmill.functions import clock
from tripmill.operators.zone_hours import is_valid_zone_hour, sum_warehouse_trips
from tripmill.sources.tables import read_table
from tripmill.sources.workspace import checkpoint

_PROFILE_AVG_COLUMNS = {
    "mean_fare": "avg_fare_amount",
    "mean_distance": "avg_trip_distance",
    "mean_duration": "avg_trip_duration",
}


def _pickup_hour_number() -> Column:
    return clock.hour_number("pickup_datetime").alias("hour")


def rank_hours_of_day(warehouse: DataFrame) -> DataFrame:
    """Return the trip count, share and rank for each hour of the day.

    The unpartitioned windows process at most 24 rows.
    """
    hourly_trips = sum_warehouse_trips(
        warehouse, clock.hour_of_day(_pickup_hour_number()).alias("hour_of_day")
    )
    rank_window = Window.orderBy(desc("trips"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return hourly_trips.withColumns(
        {
            "share": col("trips") / F.sum("trips").over(total_window),
            "peak_rank": rank().over(rank_window),
        }
    )


def find_outlier_hours(warehouse: DataFrame, deviations: int = 3) -> DataFrame:
    """Return zone-hours whose trip count has a z-score above ``deviations`` within its zone.

    Uses the population standard deviation. The comparison is scaled to integers and squared, so
    rounding errors cannot flag a value that is exactly at the threshold.
    """
    trips = col("trips").cast("decimal(19,0)")
    zone_window = Window.partitionBy("zone_id")
    zone_hours = sum_warehouse_trips(
        warehouse, "zone_id", _pickup_hour_number()
    ).withColumns(
        {
            "hours": F.count("*").over(zone_window),
            "total": F.sum(trips).over(zone_window),
            "squares": F.sum(trips * trips).over(zone_window),
        }
    )
    count, total = col("hours"), col("total")
    scaled_diff = count * trips - total
    scaled_variance = count * col("squares") - total * total
    return zone_hours.filter(
        (scaled_diff > 0)
        & (scaled_diff * scaled_diff > deviations**2 * scaled_variance)
    ).select(
        "zone_id",
        clock.hour_start("hour").alias("pickup_hour"),
        "trips",
        (total.cast("double") / count).alias("zone_mean"),
        (sqrt(scaled_variance) / count).alias("zone_stddev"),
        (scaled_diff / sqrt(scaled_variance)).alias("z_score"),
    )


def find_unusual_days(
    warehouse: DataFrame, weeks: int = 5, tolerated_percent: int = 40
) -> DataFrame:
    """Flag days whose citywide trip count is ``high``, ``low`` (e.g. in a storm) or ``missing``.

    Every day without trips in the active date range is ``missing``, regardless of gap length. A day
    with trips more than ``weeks`` weeks outside that range is flagged ``stray``, indicating bad
    timestamps. The baseline, ``usual_trips``, is the median over the nearest ``weeks`` non-empty
    days with the same weekday on each side, or on one side at the range boundaries. It is null if
    there are no such days.
    """
    day = col("pickup_date")
    trips = col("trips")
    baseline = col("usual_trips")
    pickup_date = col("pickup_datetime").cast("date").alias("pickup_date")
    daily_trips = checkpoint(sum_warehouse_trips(warehouse, pickup_date))
    start_date, end_date = _active_date_bounds(daily_trips, 7 * weeks)
    is_out_of_range = coalesce(
        ~day.between(start_date - 7 * weeks, end_date + 7 * weeks), lit(False)
    )
    date_spine = daily_trips.sparkSession.range(1).select(
        explode(sequence(start_date, end_date)), lit(0)
    )

    weekday_window = Window.partitionBy("weekday").orderBy(day)
    indexed_days = (
        daily_trips.filter(~is_out_of_range)
        .union(date_spine)
        .groupBy(day, weekday(day).alias("weekday"))
        .agg(F.sum(trips).alias("trips"))
        .withColumn("seen", count_if(trips > 0).over(weekday_window))
    )
    # The running count includes the current day if it has trips, so shift the lookback to skip it.
    self_offset = (trips > 0).cast("int")
    offsets = concat(
        sequence(1 - weeks - self_offset, -self_offset), sequence(lit(1), lit(weeks))
    )
    peers = indexed_days.filter(trips > 0).select(
        "weekday", "seen", trips.alias("peer_trips")
    )
    with_baseline = (
        indexed_days.withColumn("step", explode(offsets))
        .withColumn("seen", col("seen") + col("step"))
        .join(peers, ["weekday", "seen"], "left")
        .groupBy(day, trips)
        .agg(median("peer_trips").alias("usual_trips"))
    )
    exceeds_tolerance = F.abs(trips - baseline) * 100 > baseline * tolerated_percent
    finding = (
        when(trips == 0, "missing").when(trips < baseline, "low").otherwise("high")
    )
    anomalies = with_baseline.filter((trips == 0) | exceeds_tolerance).withColumn(
        "finding", finding
    )
    out_of_range_days = daily_trips.filter(is_out_of_range).withColumn(
        "finding", lit("stray")
    )
    return anomalies.unionByName(out_of_range_days, allowMissingColumns=True)


def _active_date_bounds(daily_trips: DataFrame, window_days: int) -> list[Column]:
    """Return the first and last dates with significant trip volume, ignoring outlier dates.

    Each day's trip count is capped at the maximum of the other days within ``window_days``. A day
    is active if its capped count is positive and at least 1% of the 99th percentile of capped
    counts. The unpartitioned windows process only one row per date.
    """
    date_window = Window.orderBy(unix_date("pickup_date"))
    neighbour_windows = date_window.rangeBetween(
        -window_days, -1
    ), date_window.rangeBetween(1, window_days)
    capped_trips = least(
        "trips", greatest(*(F.max("trips").over(w) for w in neighbour_windows), lit(0))
    )
    p99_trips = percentile("level", 0.99).over(Window.partitionBy())
    daily_stats = daily_trips.withColumn("level", capped_trips).withColumn(
        "busy", p99_trips
    )
    active_days = daily_stats.filter("level > 0 AND 100 * level >= busy")
    bounds = active_days.agg(F.min("pickup_date"), F.max("pickup_date")).first()
    return [lit(bound).cast("date") for bound in bounds]


def profile_weeks(warehouse: DataFrame) -> DataFrame:
    """Compute trip counts, distinct date counts and trip-weighted means per zone, weekday and hour.

    Each hour of the day occurs once per date, so counting hourly rows counts the distinct dates.
    """
    trip_count = col("trip_count")
    sum_exprs = []
    for name, source_col in _PROFILE_AVG_COLUMNS.items():
        sum_exprs.append(
            F.sum(trip_count * col(source_col).cast("double")).alias(f"{name}_total")
        )
        sum_exprs.append(
            F.sum(when(col(source_col).isNotNull(), trip_count)).alias(f"{name}_trips")
        )
    zone_hours = (
        warehouse.filter(is_valid_zone_hour())
        .groupBy("zone_id", _pickup_hour_number())
        .agg(F.sum(trip_count).alias("trips"), *sum_exprs)
    )
    return zone_hours.groupBy(
        "zone_id",
        clock.weekday("hour").alias("weekday"),
        clock.hour_of_day("hour").alias("hour_of_day"),
    ).agg(
        F.sum("trips").alias("trips"),
        F.count("*").alias("days_seen"),
        *(
            (F.sum(f"{name}_total") / F.sum(f"{name}_trips")).alias(name)
            for name in _PROFILE_AVG_COLUMNS
        ),
    )


def compare_months(warehouse: DataFrame) -> DataFrame:
    """Compare each zone's monthly trips with those exactly 1 and 12 calendar months earlier."""
    monthly_trips = sum_warehouse_trips(
        warehouse, "zone_id", clock.month_start("pickup_datetime").alias("month")
    )
    month_window = Window.partitionBy("zone_id").orderBy("month_number")
    prior_month = F.max("trips").over(month_window.rangeBetween(-1, -1))
    prior_year = F.max("trips").over(month_window.rangeBetween(-12, -12))
    return monthly_trips.withColumn("month_number", clock.month_number("month")).select(
        "zone_id",
        clock.month_label("month").alias("pickup_month"),
        "trips",
        prior_month.alias("prior_month_trips"),
        prior_year.alias("prior_year_trips"),
        (col("trips") / prior_month).alias("month_ratio"),
        (col("trips") / prior_year).alias("year_ratio"),
    )


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by trip count in ``warehouse_hours``."""
    return rank_hours_of_day(read_table(spark, data_dir, "warehouse_hours"))


def outlier_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone-hours in ``warehouse_hours`` with unusually high trip counts."""
    return find_outlier_hours(read_table(spark, data_dir, "warehouse_hours"))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with anomalous or missing trip counts in ``warehouse_hours``."""
    return find_unusual_days(read_table(spark, data_dir, "warehouse_hours"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand profile by weekday and hour for each zone in ``warehouse_hours``."""
    return profile_weeks(read_table(spark, data_dir, "warehouse_hours"))


def zone_month_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year trends for each zone in ``warehouse_hours``."""
    return compare_months(read_table(spark, data_dir, "warehouse_hours"))
