"""Aggregate trips by route, an ordered pair of pickup and dropoff zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, posexplode, when

from tripmill.functions.columns import sum_where
from tripmill.schemas import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE, ROUTE


def route_trips(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per route."""
    return trips.groupBy(*ROUTE).agg(count("*").alias("trips"))


def unpivot_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Unpivot trips into pickup and dropoff rows with ``is_pickup``, ``zone_id`` and ``time``."""
    is_pickup = col("is_pickup")
    return trips.withColumn("is_pickup", explode(lit([True, False]))).select(
        is_pickup,
        when(is_pickup, col(PICKUP_ZONE)).otherwise(col(DROPOFF_ZONE)).alias("zone_id"),
        when(is_pickup, col(PICKUP)).otherwise(col(DROPOFF)).alias("time"),
    )


def zone_traffic(routes: DataFrame) -> DataFrame:
    """Sum route trip counts into ``pickups`` and ``dropoffs`` per ``zone_id`` at either end."""
    endpoints = routes.select(
        "trips", posexplode(array(*ROUTE)).alias("end", "zone_id")
    )
    return endpoints.groupBy("zone_id").agg(
        sum_where(col("end") == 0, "trips").alias("pickups"),
        sum_where(col("end") == 1, "trips").alias("dropoffs"),
    )
