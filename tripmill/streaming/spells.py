"""Sessionize each zone's pickups into periods of continuous activity (the ``spells`` table).

Spark's session windows either drop late trips or emit all sessions in every batch, and they sort
all of a zone's trips in one task. Instead, each batch is pre-aggregated into one partial session
per zone and 15-minute bucket, then merged with the stored sessions within the session gap.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode

from tripmill.functions.clock import month_label, slot_number
from tripmill.operators.cleaning import clean_trips
from tripmill.schemas import PICKUP, PICKUP_ZONE
from tripmill.sources.versioned import Version, VersionedTable
from tripmill.sources.workspace import checkpoint
from tripmill.streaming.feed import (
    BATCH_METADATA_KEY,
    TableJob,
    is_batch_committed,
    stream_raw_trips,
)

MAX_GAP = timedelta(minutes=15)

# Maps each month partition to the latest month in which one of its sessions ends.
_END_MONTHS_METADATA_KEY = "last_months"

_SESSIONS_SCHEMA = {
    "zone_id": "bigint",
    "spell_start": "timestamp_ntz",
    "spell_end": "timestamp_ntz",
    "trips": "bigint",
}


def build_partial_sessions(trips_df: DataFrame) -> DataFrame:
    """Aggregate trips into one partial session per zone and time bucket.

    Buckets are `MAX_GAP` long, so all of a zone's trips in a bucket belong to the same session.
    """
    buckets_df = trips_df.groupBy(
        col(PICKUP_ZONE).alias("zone_id"), slot_number(PICKUP, MAX_GAP.seconds)
    ).agg(
        F.min(PICKUP).alias("spell_start"),
        F.max(PICKUP).alias("spell_end"),
        count("*").alias("trips"),
    )
    return buckets_df.select(*_SESSIONS_SCHEMA)


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge sessions in the same zone that overlap or are at most `MAX_GAP` apart."""
    zone_window = Window.partitionBy("zone_id").orderBy("spell_start")
    prev_max_end = F.max("spell_end").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn("breaks", col("spell_start") > prev_max_end + MAX_GAP)
        .withColumn("spell", count_if("breaks").over(zone_window))
        .groupBy("zone_id", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("trips").alias("trips"),
        )
        .select(*_SESSIONS_SCHEMA)
    )


class BusySpellStream(TableJob):
    """Maintains the session table. A late trip can merge two existing sessions into one row."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(spark, path)
        self.spells = VersionedTable(
            spark,
            f"{self.path}/spells",
            _SESSIONS_SCHEMA,
            month_label("spell_start"),
            ["zone_id"],
        )

    def plan(self, raw_df: DataFrame) -> DataFrame:
        return clean_trips(raw_df).select(PICKUP_ZONE, PICKUP)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        current = self.spells.latest()
        if is_batch_committed(current, batch_id):
            return
        partials_df = build_partial_sessions(batch_df)
        months = []
        if current.months:
            partials_df = checkpoint(partials_df)
            months = self._months_within_reach(current, partials_df)
        merged_df = merge_sessions(current.read(months).unionByName(partials_df))
        staged = current.prepare(merged_df, replace=months)
        written_df = staged.read(staged.months_changed_since(current))
        end_months = (
            written_df.groupBy(self.spells.month)
            .agg(month_label(F.max("spell_end")))
            .collect()
        )
        metadata = {
            BATCH_METADATA_KEY: batch_id,
            _END_MONTHS_METADATA_KEY: current.notes.get(_END_MONTHS_METADATA_KEY, {})
            | dict(end_months),
        }
        self.spells.publish(replace(staged, notes=metadata))

    def _months_within_reach(
        self, current: Version, partials_df: DataFrame
    ) -> list[str]:
        """Return the month partitions whose sessions could merge with the new partial sessions."""
        start = col("spell_start")
        end = col("spell_end")
        bounds_df = partials_df.select(explode(array(start - MAX_GAP, end + MAX_GAP)))
        affected_months = self.spells.months_of(bounds_df.toDF("spell_start"))
        end_months = current.notes.get(_END_MONTHS_METADATA_KEY, {})
        month_ranges = (
            (month, end_months.get(month, max(affected_months, default=month)))
            for month in current.months
        )
        return [
            first
            for first, last in month_ranges
            if any(first <= month <= last for month in affected_months)
        ]

    def result(self) -> DataFrame:
        return self.spells.read()


def stream_zone_busy_spells(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream ``raw_trips`` and return each zone's pickup sessions."""
    return BusySpellStream(spark, job_dir).run(stream_raw_trips(spark, data_dir))
