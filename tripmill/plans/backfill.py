"""Backfill multiple months from the landing area to the warehouse in one resumable run."""

import logging
import uuid
from collections.abc import Callable, Collection, Iterable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.months import validate_months, months_of_year
from tripmill.operators.deliveries import union_by_name
from tripmill.plans.aggregate import aggregate_months
from tripmill.plans.counts import MonthCounts
from tripmill.plans.ingest import admitted_months, ingest_month_files
from tripmill.plans.load import bootstrap_warehouse, load_months, load_months_by_source
from tripmill.plans.retry import run_with_per_month_retry
from tripmill.plans.runs import RunJournal, RunLock
from tripmill.plans.transform import transform_months
from tripmill.schemas import SOURCE_MONTH
from tripmill.sources.lake import Lake
from tripmill.sources.tables import read_delivery, read_table
from tripmill.sources.workspace import create_small_df

log = logging.getLogger(__name__)

STAGES = ("transform", "aggregate", "load")

_REPORT_SCHEMA = {
    SOURCE_MONTH: "string",
    "status": "string",
    "raw_rows": "bigint",
    "clean_rows": "bigint",
    "aggregate_rows": "bigint",
    "deleted_rows": "bigint",
    "verified_rows": "bigint",
}


class Backfill:
    """A resumable job that validates, transforms, aggregates and loads monthly data.

    ``admit`` filters the given months to those with a valid file, and ``read_raw`` returns a
    DataFrame containing their rows. Rerunning with the same ``run_id`` resumes the run. Months are
    loaded ``by_source``, which is idempotent, or else by pickup date. Loads by date into a lake
    without a warehouse start from the ``existing`` table.
    """

    def __init__(
        self,
        lake: Lake,
        read_raw: Callable[[list[str]], DataFrame],
        admit: Callable[[list[str]], Collection[str]] = set,
        run_id: str | None = None,
        by_source: bool = True,
        existing: DataFrame | None = None,
    ):
        self.lake = lake
        self._load = (
            load_months_by_source
            if by_source
            else partial(load_months, existing=existing)
        )
        self.run_id = run_id or uuid.uuid4().hex
        self._read_raw = read_raw
        self._admit = admit
        self._journal = RunJournal(lake, self.run_id)
        self.receipt = f"backfill {self.run_id}"

    def run(
        self, months: Iterable[str], months_per_job: int = 12, take_over: bool = False
    ) -> DataFrame:
        """Process the months in order and report each one's ``status`` and row counts.

        Each Spark job handles up to ``months_per_job`` months. Larger batches improve cluster
        utilization; smaller ones lose less work if interrupted. Failed months skip later stages.
        """
        months = validate_months(months)
        with RunLock(self.lake, take_over) as lock:
            log.info("backfill %s covers %d months", self.run_id, len(months))
            accepted = self._admit(months)
            for start in range(0, len(months), months_per_job):
                batch = [
                    month
                    for month in months[start:][:months_per_job]
                    if month in accepted
                ]
                for stage in STAGES:
                    lock.confirm()
                    failed = run_with_per_month_retry(
                        stage, partial(self._execute, stage), batch
                    )
                    batch = [month for month in batch if month not in failed]
        return self._report(months)

    def finished(self, stage: str) -> MonthCounts:
        """Return the row counts of the months for which this run has completed the stage.

        Repeating a load by date would duplicate its out-of-month rows, so loads aren't journalled
        afterwards. They are recorded in the metadata of the warehouse version that holds their rows.
        """
        if stage == "load":
            return self.lake.served.latest().notes.get(self.receipt, {})
        return self._journal.finished(stage)

    def _execute(self, stage: str, batch: list[str]) -> None:
        completed = self.finished(stage)
        pending = [month for month in batch if month not in completed]
        if not pending:
            return
        if stage == "transform":
            raw_df = self._read_raw(pending)
            self._journal.record(
                stage, transform_months(self.lake, raw_df, pending, count_clean=False)
            )
        elif stage == "aggregate":
            self._journal.record(stage, aggregate_months(self.lake, pending))
        else:
            self._load(self.lake, pending, self.receipt)

    def _report(self, months: list[str]) -> DataFrame:
        transformed, aggregated, loaded = map(self.finished, STAGES)
        rows = {month: {SOURCE_MONTH: month, "status": "failed"} for month in months}
        for month in rows.keys() & loaded.keys():
            rows[month] |= {
                "status": "loaded",
                **transformed[month],
                **aggregated[month],
            }
            rows[month] |= loaded[month]
        if failed := sorted(rows.keys() - loaded.keys()):
            log.warning("backfill %s did not load %s", self.run_id, ", ".join(failed))
        return create_small_df(self.lake.spark, rows.values(), _REPORT_SCHEMA)


def _build_backfill_from_data_dir(
    lake: Lake, data_dir: str, **options: Any
) -> Backfill:
    raw_df = read_delivery(lake.spark, data_dir, "raw_trips")
    return Backfill(
        lake,
        read_raw=lambda months: raw_df,
        admit=lambda months: admitted_months(
            ingest_month_files(lake.spark, data_dir, months)
        ),
        **options,
    )


def backfill_year(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the year in ``data_dir`` by date onto ``warehouse_hours``; return the run report."""
    lake = Lake(spark, lake_dir)
    existing = read_table(spark, data_dir, "warehouse_hours")
    backfill = _build_backfill_from_data_dir(
        lake, data_dir, by_source=False, existing=existing
    )
    report = backfill.run(months_of_year())
    # If no month reached the load stage, the lake has no warehouse yet.
    bootstrap_warehouse(spark, data_dir, lake.root)
    return report


def rerun_backfill(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Backfill by source onto ``warehouse_hours``, rerun in reverse order; return the warehouse."""
    lake = bootstrap_warehouse(spark, data_dir, lake_dir)
    months = months_of_year() if months is None else list(months)
    for ordered_months in (months, months[::-1]):
        _build_backfill_from_data_dir(lake, data_dir).run(ordered_months)
    return union_by_name([lake.warehouse_by_source.read([]), lake.served.read()])
