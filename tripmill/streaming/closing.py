"""Streaming jobs that finalize aggregates, after which late trips no longer change them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    concat_ws,
    greatest,
    isnull,
    lit,
    when,
)

from tripmill.functions import clock
from tripmill.functions.columns import sum_where
from tripmill.operators.cleaning import CLEAN_TRIPS, clean_trips
from tripmill.operators.zone_hours import (
    HOURLY_SUMS,
    hourly_metrics,
    hourly_sums,
    to_warehouse_types,
    zone_and_hour,
)
from tripmill.schemas import PICKUP, PICKUP_ZONE, SOURCE_MONTH
from tripmill.sources.versioned import Version, VersionedTable
from tripmill.sources.workspace import checkpoint
from tripmill.streaming.feed import (
    BATCH_METADATA_KEY,
    TableJob,
    append_rows,
    add_to_totals,
    is_batch_committed,
)

log = logging.getLogger(__name__)

_MONTH_COUNTS_SCHEMA = {
    "pickup_month": "string",
    "zone_id": "bigint",
    "accepted_trips": "bigint",
    "late_trips": "bigint",
}
# A month accepts trips from its own file and from this many subsequent monthly files.
_GRACE_FILES = 1

_LEDGER_SCHEMA = {
    "state": "string",
    **dict.fromkeys(("zone_id", "hour", *HOURLY_SUMS), "bigint"),
}


class MonthCloseStream(TableJob):
    """Counts trips per pickup month and zone, closing each month after a one-file grace period.

    Trips for a closed month are routed to ``late_trips`` and counted separately. The latest source
    month is tracked as a high-water mark, so an out-of-order file cannot reopen a closed month.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(spark, path)
        self.figures = VersionedTable(
            spark,
            f"{self.path}/figures",
            _MONTH_COUNTS_SCHEMA,
            col("pickup_month"),
            ["zone_id"],
        )
        self.late_trips = VersionedTable(
            spark, f"{self.path}/late_trips", CLEAN_TRIPS, col(SOURCE_MONTH)
        )

    def plan(self, raw_df: DataFrame) -> DataFrame:
        return clean_trips(raw_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append late trips, then update the counts, skipping writes already committed."""
        counts_version = self.figures.latest()
        late_version = self.late_trips.latest()
        if is_batch_committed(counts_version, batch_id):
            return
        prev_max_month = counts_version.notes.get("newest_file")
        arrival_month = greatest(SOURCE_MONTH, lit(prev_max_month))
        first_open_month = add_months(arrival_month.cast("date"), -_GRACE_FILES)

        month = clock.month_start(PICKUP).alias("month")
        counts_df = checkpoint(
            batch_df.groupBy(SOURCE_MONTH, month, PICKUP_ZONE).count()
        )
        late_count = when(col("month") < first_open_month, col("count")).otherwise(0)
        pickup_month = clock.month_label("month")
        summary_df = counts_df.agg(
            F.max(arrival_month), F.sum(late_count), collect_set(pickup_month)
        )
        max_month, late_total, months = summary_df.first()
        if late_total and not is_batch_committed(late_version, batch_id):
            late_df = batch_df.filter(col(PICKUP).cast("date") < first_open_month)
            append_rows(late_version, late_df, notes={BATCH_METADATA_KEY: batch_id})

        increments_df = counts_df.select(
            pickup_month, PICKUP_ZONE, col("count") - late_count, late_count
        ).toDF(*_MONTH_COUNTS_SCHEMA)
        metadata = {
            BATCH_METADATA_KEY: batch_id,
            "newest_file": max_month or prev_max_month,
        }
        add_to_totals(
            counts_version, increments_df, ["pickup_month", "zone_id"], metadata, months
        )

    def result(self) -> DataFrame:
        return self.figures.read()


class FinalHourStream(TableJob):
    """Emits each zone-hour once, when pickup event time has advanced ``lateness`` past its end.

    Each batch is scanned once and aggregated by zone and hour. Every clean trip is counted in the
    ``ledger`` under one of these states:

    - ``final``: emitted and immutable.
    - ``open``: the hour still accepts trips. Only these sums are rewritten on every batch.
    - ``held``: dated after the latest source month. Buffered until that month is reached.
    - ``late``: arrived after its hour was finalized, so it is excluded from the results.
    - ``untagged``: no source month in either the row or its file name.

    Spark's built-in watermark considers every row, so one bad timestamp could finalize future
    hours. Here only pickups dated in or before their source month advance the watermark.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, lateness: str = "24 hours"
    ):
        super().__init__(spark, path)
        self._lateness = F.expr(f"INTERVAL '{lateness}'")
        month = when(
            col("state") != "open", clock.month_label(clock.hour_start("hour"))
        )
        self.ledger = VersionedTable(
            spark,
            f"{self.path}/ledger",
            _LEDGER_SCHEMA,
            concat_ws("_", "state", month),
            ["hour"],
        )

    def plan(self, raw_df: DataFrame) -> DataFrame:
        return clean_trips(raw_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch into the ledger and finalize hours behind the watermark in one commit."""
        current = self.ledger.latest()
        if is_batch_committed(current, batch_id):
            return
        sum_exprs = (expr.alias(name) for name, expr in hourly_sums().items())
        grouped = batch_df.groupBy(SOURCE_MONTH, *zone_and_hour())
        sums_df = checkpoint(grouped.agg(*sum_exprs, F.max(PICKUP).alias("newest")))

        hour = col("hour")
        prev_watermark = lit(current.notes.get("first_open_hour")).cast("bigint")
        valid_event_time = when(
            clock.month_label("newest") <= col(SOURCE_MONTH), col("newest")
        )
        rejected_state = when(isnull(SOURCE_MONTH), "untagged").when(
            hour < prev_watermark, "late"
        )
        max_source_month, watermark, *rejected_counts = sums_df.agg(
            greatest(F.max(SOURCE_MONTH), lit(current.notes.get("newest_file", ""))),
            greatest(
                clock.hour_number(F.max(valid_event_time) - self._lateness),
                prev_watermark,
            ),
            *(
                sum_where(rejected_state == state, "trips")
                for state in ("late", "untagged")
            ),
        ).first()
        if any(rejected_counts):
            log.warning(
                "batch %d: %d late and %d untagged trips are set aside",
                batch_id,
                *rejected_counts,
            )

        ready_partitions = [
            name
            for name in _list_state_partitions(current, "held")
            if name <= f"held_{max_source_month}"
        ]
        pending_df = current.read(["open", *ready_partitions]).withColumn(
            "state", lit(None).cast("string")
        )
        merged_df = (
            pending_df.unionByName(
                sums_df.withColumn("state", rejected_state).select(*_LEDGER_SCHEMA)
            )
            .groupBy("state", "zone_id", "hour")
            .agg(*(F.sum(name).alias(name) for name in HOURLY_SUMS))
        )
        is_future = clock.month_label(clock.hour_start(hour)) > max_source_month
        state = (
            when(hour < lit(watermark), "final")
            .when(is_future, "held")
            .otherwise("open")
        )
        metadata = {
            BATCH_METADATA_KEY: batch_id,
            "newest_file": max_source_month,
            "first_open_hour": watermark,
        }
        updated_df = merged_df.withColumn("state", coalesce("state", state))
        append_rows(current, updated_df, ["open", *ready_partitions], metadata)

    def result(self) -> DataFrame:
        current = self.ledger.latest()
        metrics_df = current.read(_list_state_partitions(current, "final")).select(
            "zone_id",
            clock.hour_start("hour").alias("pickup_datetime"),
            *hourly_metrics({name: col(name) for name in HOURLY_SUMS}),
        )
        return to_warehouse_types(metrics_df)

    def trips_by_state(self) -> dict[str, int]:
        """Return the number of clean trips in each ledger state."""
        return dict(self.ledger.read().groupBy("state").sum("trips").collect())


def _list_state_partitions(ledger: Version, state: str) -> list[str]:
    return [name for name in ledger.months if name.startswith(state)]
