"""Streaming jobs that clean and deduplicate individual trip records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from tripmill.functions.clock import hour_number, hour_start, month_label
from tripmill.functions.columns import isin_integers
from tripmill.operators.cleaning import (
    CLEAN_TRIPS,
    RULES,
    clean_trips,
    passes_all_rules,
)
from tripmill.schemas import (
    PICKUP,
    RAW_TRIPS,
    SOURCE_MONTH,
    TRIP_FILE_OPTIONS,
    TRIP_KEY,
    to_ddl,
)
from tripmill.sources.versioned import Version, VersionedTable
from tripmill.sources.workspace import checkpoint
from tripmill.streaming.feed import StreamJob, TableJob, append_rows, stream_raw_trips

# Maximum number of distinct hours (two years) to push down to the Parquet reader as an IN filter.
MAX_LISTED_HOURS = 17_544

_DISTINCT_TRIPS_SCHEMA = {
    name: RAW_TRIPS[name]
    for name in (*TRIP_KEY, SOURCE_MONTH, "fare_amount", "total_amount")
}


class CleanTripStream(StreamJob):
    """Appends clean trips partitioned by source month, and counts raw and clean rows per batch.

    Spark's file sink logs the files of each committed batch, giving readers exactly-once output.
    """

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        # observe() breaks whole-stage code generation, so collect both counts in a single call.
        observed_df = raw_df.withColumn("is_clean", passes_all_rules(*RULES)).observe(
            "rows",
            count("*").alias("raw_rows"),
            count_if("is_clean").alias("clean_rows"),
        )
        trips_df = clean_trips(observed_df).drop("is_clean")
        writer = trips_df.writeStream.format("parquet").partitionBy(SOURCE_MONTH)
        return writer.options(path=f"{self.path}/cleaned", **TRIP_FILE_OPTIONS)

    def result(self) -> DataFrame:
        cleaned_df = self.spark.read.schema(to_ddl(CLEAN_TRIPS)).parquet(
            f"{self.path}/cleaned"
        )
        return cleaned_df.select(*CLEAN_TRIPS)


class DistinctTripStream(TableJob):
    """Deduplicates clean trips, keeping the first occurrence however late a duplicate arrives.

    Without a watermark, the state store would have to hold every trip ever seen. Instead, each
    batch is anti-joined against the keys already in the table for its pickup hours. The table is
    sorted by the integer ``hour`` column, because Spark can skip Parquet row groups on an integer
    but not on a ``timestamp_ntz``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(spark, path)
        schema = {**_DISTINCT_TRIPS_SCHEMA, "hour": "bigint"}
        self.trips = VersionedTable(
            spark, f"{self.path}/trips", schema, month_label(PICKUP), ["hour"]
        )

    def plan(self, raw_df: DataFrame) -> DataFrame:
        return clean_trips(raw_df).select(*_DISTINCT_TRIPS_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch and append only new trips, so a replayed batch adds no rows.

        The source month is temporarily cast to a date, since a string would force a sort-based
        aggregation instead of a hash aggregation.
        """
        current = self.trips.latest()
        new_df = (
            batch_df.withColumn(SOURCE_MONTH, col(SOURCE_MONTH).cast("date"))
            .dropDuplicates(list(TRIP_KEY))
            .withColumns(
                {SOURCE_MONTH: month_label(SOURCE_MONTH), "hour": hour_number(PICKUP)}
            )
        )
        if current.months:
            new_df = checkpoint(new_df)
            existing_df = _read_candidate_keys(current, new_df).hint("merge")
            join_condition = [
                new_df[name].eqNullSafe(existing_df[name]) for name in TRIP_KEY
            ]
            new_df = new_df.join(existing_df, join_condition, "anti")
        append_rows(current, new_df)

    def result(self) -> DataFrame:
        return self.trips.read().drop("hour")


def _read_candidate_keys(version: Version, trips_df: DataFrame) -> DataFrame:
    """Read existing keys for the trips' pickup hours, or whole months above `MAX_LISTED_HOURS`."""
    hours_df = checkpoint(trips_df.select(hour_number(PICKUP).alias("hour")).distinct())
    candidates_df = version.read(
        version.table.months_of(hours_df.select(hour_start("hour").alias(PICKUP)))
    )
    hours = [hour for (hour,) in hours_df.take(MAX_LISTED_HOURS + 1)]
    if len(hours) <= MAX_LISTED_HOURS:
        candidates_df = candidates_df.filter(isin_integers("hour", hours))
    return candidates_df.select(*TRIP_KEY)


def stream_clean_trips(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream ``raw_trips`` through cleaning and return the cleaned table."""
    return CleanTripStream(spark, job_dir).run(stream_raw_trips(spark, data_dir))


def stream_distinct_trips(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream ``raw_trips`` and return the deduplicated trips table."""
    return DistinctTripStream(spark, job_dir).run(stream_raw_trips(spark, data_dir))
