"""Route metrics: top destinations, travel times, speeds and fare outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    posexplode,
    rint,
    row_number,
    try_divide,
    when,
)

from tripmill.functions.clock import HOUR, hour_number, hour_of_day
from tripmill.functions.exact import cents, cents_to_decimal
from tripmill.operators.cleaning import is_speeding, trip_seconds
from tripmill.operators.joins import join_lookup
from tripmill.operators.ranking import exact_percentiles
from tripmill.operators.routes import route_trips
from tripmill.schemas import (
    DROPOFF_ZONE,
    PICKUP,
    PICKUP_ZONE,
    ROUTE,
    SOURCE_MONTH,
    TRIP_KEY,
)
from tripmill.sources.tables import read_clean_trips, read_table


def rank_destinations(trips: DataFrame, zones: DataFrame, places: int = 5) -> DataFrame:
    """Return each pickup zone's top destinations and their share of the zone's trips."""
    rank_window = Window.partitionBy(PICKUP_ZONE).orderBy(desc("trips"), DROPOFF_ZONE)
    zone_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = route_trips(trips).withColumns(
        {
            "place": row_number().over(rank_window),
            "share": col("trips") / F.sum("trips").over(zone_window),
        }
    )
    destination_names = zones.select(
        col("zone_id").alias(DROPOFF_ZONE), col("zone_name").alias("destination_name")
    )
    return (
        ranked.filter(col("place") <= places)
        .join(destination_names, DROPOFF_ZONE, "left")
        .select(
            PICKUP_ZONE, "place", DROPOFF_ZONE, "destination_name", "trips", "share"
        )
    )


def time_routes(trips: DataFrame) -> DataFrame:
    """Compute each route's exact median duration, 90th percentile duration and median fare.

    Duration and fare are unpivoted so that both are computed in a single scan.
    """
    measures = array(trip_seconds().cast("double"), "fare_amount")
    unpivoted = trips.select(*ROUTE, posexplode(measures).alias("measure", "amount"))
    amount = col("amount")
    percentiles = exact_percentiles(
        unpivoted,
        [*ROUTE, "measure"],
        amount,
        {"p50": 50, "p90": 90},
        band=rint(amount * 100),
    )
    is_duration = col("measure") == 0
    return percentiles.groupBy(*ROUTE).agg(
        F.max("group_size").alias("trips"),
        F.max(when(is_duration, col("p50"))).cast("bigint").alias("median_seconds"),
        F.max(when(is_duration, col("p90"))).cast("bigint").alias("p90_seconds"),
        F.max(when(~is_duration, col("p50"))).alias("median_fare"),
    )


def measure_speeds(trips: DataFrame) -> DataFrame:
    """Compute average mph per pickup zone and hour of day, and its ratio to the zone's all-day mph.

    Trips with implausible speeds are counted separately and excluded from the averages.
    """
    is_plausible = col("plausible")
    hourly_totals = (
        trips.withColumn("plausible", ~is_speeding())
        .groupBy(
            col(PICKUP_ZONE).alias("zone_id"),
            hour_of_day(hour_number(PICKUP)).alias("hour_of_day"),
        )
        .agg(
            count_if(is_plausible).alias("trips"),
            count_if(~is_plausible).alias("implausible_trips"),
            F.sum(when(is_plausible, col("trip_distance"))).alias("miles"),
            (F.sum(when(is_plausible, trip_seconds())) / HOUR).alias("hours"),
        )
    )
    zone_window = Window.partitionBy("zone_id")
    mph = col("miles") / col("hours")
    all_day_mph = F.sum("miles").over(zone_window) / F.sum("hours").over(zone_window)
    speeds = hourly_totals.withColumns(
        {"mph": mph, "relative_speed": try_divide(mph, all_day_mph)}
    )
    return speeds.drop("miles", "hours")


def find_fare_outliers(trips: DataFrame, min_route_trips: int = 10) -> DataFrame:
    """Return trips whose fare exceeds their route's upper fence of Q3 + 3 * IQR."""
    fare_cents = cents("fare_amount")
    quartiles = exact_percentiles(trips, ROUTE, fare_cents, {"q1": 25, "q3": 75})
    fences = quartiles.filter(col("group_size") >= min_route_trips).select(
        *ROUTE,
        (col("q3") + 3 * (col("q3") - col("q1"))).alias("fence"),
        col("group_size").alias("route_trips"),
    )
    outliers = join_lookup(trips, fences, ROUTE).filter(fare_cents > col("fence"))
    return outliers.select(
        SOURCE_MONTH,
        *TRIP_KEY,
        "trip_distance",
        cents_to_decimal(fare_cents, precision=10).alias("fare"),
        cents_to_decimal("fence", precision=10).alias("upper_fence"),
        "route_trips",
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common destinations for each pickup zone in ``raw_trips``."""
    zones = read_table(spark, data_dir, "zones")
    return rank_destinations(read_clean_trips(spark, data_dir), zones)


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and p90 travel time and median fare for each route in ``raw_trips``."""
    return time_routes(read_clean_trips(spark, data_dir))


def zone_hourly_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average speeds by zone and hour of day for the clean trips in ``raw_trips``."""
    return measure_speeds(read_clean_trips(spark, data_dir))


def fare_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trips in ``raw_trips`` whose fare is a high outlier for their route."""
    return find_fare_outliers(read_clean_trips(spark, data_dir))
