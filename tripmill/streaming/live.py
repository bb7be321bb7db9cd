"""Live demand metrics that are updated by late-arriving trips, with no lateness limit.

These jobs use no watermark, so a bad timestamp can't cause trips to be dropped. State is one row
per location and time bucket, so it grows with the time range rather than with trip volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, window

from tripmill.functions import clock
from tripmill.functions.exact import cents, cents_to_decimal
from tripmill.functions.months import shift_month
from tripmill.operators.cleaning import clean_trips
from tripmill.operators.zone_hours import hourly_pickups, to_warehouse_types, zone_hours
from tripmill.schemas import PICKUP, PICKUP_ZONE, WAREHOUSE_KEY
from tripmill.sources.lake import warehouse_table
from tripmill.sources.tables import read_table
from tripmill.sources.versioned import VersionedTable
from tripmill.sources.workspace import checkpoint
from tripmill.streaming.feed import (
    BATCH_METADATA_KEY,
    TableJob,
    add_to_totals,
    is_batch_committed,
    stream_raw_trips,
)

_WINDOWS_SCHEMA = {
    "borough": "string",
    "window_start": "timestamp_ntz",
    "trips": "bigint",
    "fare_total": "decimal(28,2)",
}
_COUNTS_SCHEMA = {
    "zone_id": "bigint",
    "pickup_hour": "timestamp_ntz",
    "trips": "bigint",
}
_ALERTS_SCHEMA = {**_COUNTS_SCHEMA, "prior_trips": "bigint"}


class ZoneHourStream(TableJob):
    """Incrementally maintains a warehouse table of zone-hour metrics.

    The state holds exact sums, so rounding errors don't accumulate. Each batch contains the updated
    metrics for the affected zone-hours, so upserting it is idempotent.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(spark, path)
        self.warehouse = warehouse_table(spark, f"{self.path}/warehouse")

    def plan(self, raw_df: DataFrame) -> DataFrame:
        return to_warehouse_types(zone_hours(clean_trips(raw_df)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.upsert(batch_df, WAREHOUSE_KEY)

    def result(self) -> DataFrame:
        return self.warehouse.read()


class SlidingDemandStream(TableJob):
    """Maintains trip and fare totals per borough in 60-minute windows sliding every 15 minutes.

    Zones that have no borough or are missing from the lookup are grouped under a null borough.
    """

    def __init__(self, spark: SparkSession, zones: DataFrame, path: str | None = None):
        super().__init__(spark, path)
        self._boroughs = zones.select(col("zone_id").alias(PICKUP_ZONE), "borough")
        month = clock.month_label("window_start")
        self.windows = VersionedTable(
            spark, f"{self.path}/windows", _WINDOWS_SCHEMA, month
        )

    def plan(self, raw_df: DataFrame) -> DataFrame:
        return clean_trips(raw_df).select(
            PICKUP_ZONE, PICKUP, cents("fare_amount").alias("cents")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch to the window totals.

        Trips are pre-aggregated into 15-minute buckets, so only the aggregates are joined to the
        lookup and expanded into four overlapping windows.
        """
        current = self.windows.latest()
        if is_batch_committed(current, batch_id):
            return
        buckets_df = checkpoint(
            batch_df.groupBy(
                PICKUP_ZONE, window(PICKUP, "15 minutes").start.alias("quarter")
            )
            .agg(count("*").alias("trips"), F.sum("cents").alias("cents"))
            .join(self._boroughs, PICKUP_ZONE, "left")
            .groupBy("borough", "quarter")
            .agg(F.sum("trips").alias("trips"), F.sum("cents").alias("cents"))
        )
        increments_df = buckets_df.select(
            "borough",
            window("quarter", "60 minutes", "15 minutes").start.alias("window_start"),
            "trips",
            cents_to_decimal("cents").alias("fare_total"),
        )
        add_to_totals(
            current,
            increments_df,
            ["borough", "window_start"],
            {BATCH_METADATA_KEY: batch_id},
        )

    def result(self) -> DataFrame:
        return self.windows.read()


def find_surges(counts_df: DataFrame, min_trips: int = 5, factor: int = 4) -> DataFrame:
    """Return zone-hours whose trips exceed ``factor`` times the trailing hourly mean.

    The mean covers the previous 24 clock hours. Zone-hours below ``min_trips`` are excluded.
    """
    trailing_window = (
        Window.partitionBy("zone_id")
        .orderBy(clock.hour_number("pickup_hour"))
        .rangeBetween(-clock.HOURS_PER_DAY, -1)
    )
    with_prior_df = counts_df.withColumn(
        "prior_trips", coalesce(F.sum("trips").over(trailing_window), lit(0))
    )
    trips = col("trips")
    prior = col("prior_trips")
    return with_prior_df.filter(
        (trips >= min_trips) & (trips * clock.HOURS_PER_DAY > factor * prior)
    )


class SurgeAlertStream(TableJob):
    """Maintains surge alerts. A late trip can raise an alert or retract one in the next 24 hours."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(spark, path)
        month = clock.month_label("pickup_hour")
        self.counts = VersionedTable(
            spark, f"{self.path}/counts", _COUNTS_SCHEMA, month
        )
        self.alerts = VersionedTable(
            spark, f"{self.path}/alerts", _ALERTS_SCHEMA, month
        )

    def plan(self, raw_df: DataFrame) -> DataFrame:
        counts_df = hourly_pickups(clean_trips(raw_df))
        return counts_df.withColumn("pickup_hour", clock.hour_start("hour")).select(
            *_COUNTS_SCHEMA
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed counts, then recompute alerts for each updated month and the next."""
        updated_months = self.counts.upsert(batch_df, ["zone_id", "pickup_hour"])
        alert_months = {
            *updated_months,
            *(shift_month(month, 1) for month in updated_months),
        }
        counts_df = self.counts.read(
            {*alert_months, *(shift_month(month, -1) for month in updated_months)}
        )
        surges_df = find_surges(counts_df).filter(self.alerts.month.isin(alert_months))
        self.alerts.write(surges_df, replace=alert_months)

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_zone_hours(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream ``raw_trips`` into a warehouse table and return it."""
    return ZoneHourStream(spark, job_dir).run(stream_raw_trips(spark, data_dir))


def stream_sliding_demand(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream ``raw_trips`` and return sliding-window demand per borough."""
    job = SlidingDemandStream(spark, read_table(spark, data_dir, "zones"), job_dir)
    return job.run(stream_raw_trips(spark, data_dir))


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream ``raw_trips`` and return the surge alerts as of the last batch."""
    return SurgeAlertStream(spark, job_dir).run(stream_raw_trips(spark, data_dir))
