"""Crash recovery test: interrupt a backfill between write and commit, then resume it.

Run this to validate a new storage backend before using it for the warehouse.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tripmill.functions.clock import month_label, month_start
from tripmill.functions.columns import sum_or_zero
from tripmill.functions.months import months_of_year
from tripmill.plans.backfill import Backfill
from tripmill.plans.load import bootstrap_warehouse
from tripmill.sources.lake import Lake
from tripmill.sources.tables import read_delivery
from tripmill.sources.versioned import Version, VersionedTable


class _SimulatedCrash(BaseException):
    """Simulates a process crash. Extends BaseException so that retry handlers don't catch it."""


class _CrashingWarehouse(VersionedTable):
    """Simulates a crash after a month's new rows are written but before they are published."""

    def __init__(self, table: VersionedTable, receipt: str, month: str):
        super().__init__(
            table.spark, table.folder.path, table.columns, table.month, table.sort_by
        )
        self._receipt, self._stop_month = receipt, month

    def publish(self, version: Version) -> None:
        if self._stop_month in version.notes[self._receipt]:
            raise _SimulatedCrash
        super().publish(version)


def monthly_totals(warehouse_df: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``trips`` per ``pickup_month`` (null if the pickup time is null)."""
    totals = warehouse_df.groupBy(
        month_start("pickup_datetime").alias("pickup_month")
    ).agg(count("*").alias("row_count"), sum_or_zero("trip_count").alias("trips"))
    return totals.withColumn("pickup_month", month_label("pickup_month"))


def resume_backfill(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    stop_month: str = "2016-06",
) -> DataFrame:
    """Backfill a year, crash during one month's load, resume, and return monthly warehouse totals.

    Earlier months are completed first, so the resumed run has to handle both committed months,
    which it must not reload, and months with uncommitted files, which readers must not see.
    """
    lake = bootstrap_warehouse(spark, data_dir, lake_dir)
    raw_df = read_delivery(spark, data_dir, "raw_trips")
    months = months_of_year(int(stop_month[:4]))

    failing_run = Backfill(
        Lake(spark, lake.root), lambda batch: raw_df, by_source=False
    )
    failing_run.lake.warehouse = _CrashingWarehouse(
        lake.warehouse, failing_run.receipt, stop_month
    )
    failing_run.run(months[: months.index(stop_month)])
    with suppress(_SimulatedCrash):
        failing_run.run(months)

    Backfill(
        lake, lambda batch: raw_df, run_id=failing_run.run_id, by_source=False
    ).run(months)
    return monthly_totals(lake.warehouse.read())
