"""Trip counts for external release, with small cells suppressed to protect rider privacy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripmill.functions.clock import hour_start, month_start
from tripmill.operators.deliveries import union_by_name
from tripmill.operators.zone_hours import hourly_pickups
from tripmill.sources.tables import read_clean_trips, read_table
from tripmill.sources.workspace import checkpoint

_CELL_KEY = ("zone_id", "borough", "period_start")


def _generalization_levels() -> dict[str, dict[str, Column]]:
    """Map each level above zone-hour to the column overrides that generalize the previous level."""
    return {
        "borough_hour": {"zone_id": lit(None).cast("bigint")},
        "borough_day": {
            "period_start": col("period_start").cast("date").cast("timestamp_ntz")
        },
        "city_month": {
            "borough": lit(None).cast("string"),
            "period_start": month_start("period_start").cast("timestamp_ntz"),
        },
    }


def roll_up_small_cells(
    trips: DataFrame, zones: DataFrame, min_trips: int = 5
) -> DataFrame:
    """Count each clean trip once, at the finest ``level`` where its cell reaches ``min_trips``.

    Cells below the threshold are rolled up from zone-hour to borough-hour, then borough-day, then
    city-month. Any remaining trips are reported as ``withheld``, with no location or period.
    This suppresses small cells within a release but does not prevent differencing across releases.
    """
    boroughs = zones.select("zone_id", "borough")
    hourly_counts = hourly_pickups(trips).withColumn("period_start", hour_start("hour"))
    cells = checkpoint(
        hourly_counts.join(boroughs, "zone_id", "left").select(*_CELL_KEY, "trips")
    )
    meets_threshold = col("trips") >= min_trips
    total = F.sum("trips").alias("trips")
    released = [cells.filter(meets_threshold).withColumn("level", lit("zone_hour"))]
    for level, overrides in _generalization_levels().items():
        cells = checkpoint(
            cells.filter(~meets_threshold)
            .withColumns(overrides)
            .groupBy(*_CELL_KEY)
            .agg(total)
        )
        released.append(cells.filter(meets_threshold).withColumn("level", lit(level)))
    withheld = (
        cells.filter(~meets_threshold)
        .groupBy(lit("withheld").alias("level"))
        .agg(total)
    )
    return union_by_name([*released, withheld]).select("level", *_CELL_KEY, "trips")


def publishable_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean trips in ``raw_trips`` with a minimum cell size of five."""
    zones = read_table(spark, data_dir, "zones")
    return roll_up_small_cells(read_clean_trips(spark, data_dir), zones)
