"""Reprocess months that the publisher has reissued."""

from collections.abc import Callable, Iterable
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, when

from tripmill.audits.reissues import compare_columns
from tripmill.functions.months import validate_months, is_month
from tripmill.operators.cleaning import validate_required_columns
from tripmill.operators.deliveries import (
    source_months,
    unify_deliveries,
    union_by_name,
    add_missing_columns,
)
from tripmill.operators.joins import join_materialized
from tripmill.plans.aggregate import build_layers
from tripmill.plans.backfill import Backfill
from tripmill.plans.counts import MonthCounts
from tripmill.plans.load import load_months_by_source, get_pending_months
from tripmill.schemas import DELIVERED_TRIPS, SOURCE_MONTH, TRIP_KEY, ZONE_HOURS
from tripmill.sources.files import Folder
from tripmill.sources.lake import Lake
from tripmill.sources.layers import MonthLayer
from tripmill.sources.tables import read_delivery
from tripmill.sources.workspace import checkpoint, create_small_df

_TRIP_JOIN_KEY = (SOURCE_MONTH, *TRIP_KEY)
_RESTORABLE_COLUMNS = [name for name in DELIVERED_TRIPS if name not in _TRIP_JOIN_KEY]

_PHASE_REPORT_SCHEMA = {
    "phase": "int",
    SOURCE_MONTH: "string",
    "clean_rows": "bigint",
    "warehouse_rows": "bigint",
    "warehouse_trips": "bigint",
    "warehouse_fares": "decimal(28,2)",
    "load_due": "boolean",
}

MonthReader = Callable[[list[str]], DataFrame]


def restore_missing_columns(original: DataFrame, reissue: DataFrame) -> DataFrame:
    """Fill in known columns that are missing from a reissued month, using its original delivery.

    Without passenger counts, for example, all of a month's trips would fail validation. A value is
    restored only if the original records for that trip don't conflict. Months with no missing
    columns skip the join.
    """
    diff = compare_columns(original, reissue).filter(
        col("column_name").isin(_RESTORABLE_COLUMNS)
    )
    lost_columns = diff.filter(col("change") == "lost").groupBy("column_name")
    months_by_column = dict(lost_columns.agg(collect_list(SOURCE_MONTH)).collect())
    reissue = add_missing_columns(reissue)
    month = col(SOURCE_MONTH)
    if not months_by_column:
        return reissue
    is_affected = month.isin(set().union(*months_by_column.values()))
    agg_exprs = (
        when(month.isin(months) & (F.min(name) == F.max(name)), F.min(name)).alias(
            f"old_{name}"
        )
        for name, months in months_by_column.items()
    )
    old_values = checkpoint(
        original.filter(is_affected).groupBy(*_TRIP_JOIN_KEY).agg(*agg_exprs)
    )
    restored_df = join_materialized(
        reissue.filter(is_affected), old_values, _TRIP_JOIN_KEY, "left"
    ).withColumns({name: coalesce(name, f"old_{name}") for name in months_by_column})
    restored_df = restored_df.drop(*(f"old_{name}" for name in months_by_column))
    return reissue.filter(~is_affected).unionByName(restored_df)


class DeliveryRegistry:
    """Tracks each month's current delivery, the source of truth for all jobs that read raw rows.

    The original delivery is current until a reissue is accepted. Acceptance records are persisted
    in the lake, so later runs never revert to the original. Deliveries are read from the lake
    unless the ``first`` (original) or ``second`` (reissue) reader is given.
    """

    def __init__(
        self,
        lake: Lake,
        first: MonthReader | None = None,
        second: MonthReader | None = None,
    ):
        self.lake = lake
        self._first = first or lake.landing.read
        self._second = second or partial(lake.reissued.read, cleanable=False)
        self._record = Folder(lake.spark, lake.path("accepted"))

    def accepted(self) -> dict[str, dict[str, Any]]:
        """Return the latest acceptance record for each month that has one."""
        entries = {
            m: self._record.json_names(m)
            for m in filter(is_month, self._record.names())
        }
        latest = {
            month: f"{month}/{names[-1]}.json"
            for month, names in entries.items()
            if names
        }
        return {month: self._record.read_json(path) for month, path in latest.items()}

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the current raw rows for the given months (default: all delivered months)."""
        accepted = self.accepted()
        months = sorted(
            {*self.lake.landing.months(), *accepted} if months is None else months
        )
        original_months = [month for month in months if month not in accepted]
        reissue_dfs = [
            self._reissue(m, accepted[m]["refill"]) for m in months if m in accepted
        ]
        if reissue_dfs and not original_months:
            return union_by_name(reissue_dfs)
        return union_by_name([self._first(original_months), *reissue_dfs])

    def reissue(self, months: Iterable[str], refill: bool = False) -> MonthCounts:
        """Accept the months' reissues and rebuild the cleaned and aggregated layers.

        With ``refill``, missing columns are restored from the original delivery. A file that lacks
        a required column is rejected before any acceptance is recorded. The rebuilt months still
        need to be loaded into the warehouse.
        """
        dfs = {month: self._reissue(month, refill) for month in validate_months(months)}
        for month in dfs:
            stamps = {
                stage: layer.stamp(month) for stage, layer in self._layers().items()
            }
            seq_num = len(self._record.json_names(month)) + 1
            self._record.create_json(
                f"{month}/{seq_num:06d}.json", {"refill": refill, **stamps}
            )
        return build_layers(self.lake, union_by_name(dfs.values()), dfs) if dfs else {}

    def unfinished(self) -> dict[str, str]:
        """Return the first stage with stale data for each month whose reissue was interrupted."""
        return {
            month: stage
            for month, stamps in self.accepted().items()
            for stage, layer in reversed(self._layers().items())
            if not layer.replaced_since(month, stamps[stage])
        }

    def _layers(self) -> dict[str, MonthLayer]:
        return {"transform": self.lake.cleaned, "aggregate": self.lake.aggregated}

    def _reissue(self, month: str, refill: bool) -> DataFrame:
        df = self._second([month])
        if refill:
            return restore_missing_columns(self._first([month]), df)
        validate_required_columns(df, f"the reissue of {month}")
        return df


def _build_phase_report(lake: Lake, phase: int) -> list[dict[str, Any]]:
    """Return a per-month snapshot of cleaned layer and warehouse metrics."""
    trips = col("trip_count")
    grouped = lake.warehouse_by_source.read().groupBy(SOURCE_MONTH)
    totals = grouped.agg(
        count("*"), F.sum(trips), F.sum(trips * col("avg_fare_amount"))
    )
    metrics = {month: rest for month, *rest in totals.collect()}
    pending = get_pending_months(lake)
    rows = (
        (
            phase,
            month,
            clean_rows,
            *metrics.get(month, (0, 0, Decimal(0))),
            month in pending,
        )
        for month, clean_rows in lake.cleaned.row_counts(lake.cleaned.months()).items()
    )
    return [dict(zip(_PHASE_REPORT_SCHEMA, row, strict=True)) for row in rows]


def _make_month_reader(delivery: DataFrame) -> MonthReader:
    return lambda months: delivery.filter(col(SOURCE_MONTH).isin(months))


def reissue_to_warehouse(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report monthly state after each phase: backfill, reissue, pending loads, second backfill."""
    lake = Lake(spark, lake_dir)
    first, second = (
        read_delivery(spark, data_dir, n) for n in ("raw_trips", "reissued_trips")
    )
    registry = DeliveryRegistry(
        lake, _make_month_reader(first), _make_month_reader(second)
    )
    Backfill(lake, registry.read).run(source_months(first))
    report = _build_phase_report(lake, 1)
    registry.reissue(source_months(second))
    report += _build_phase_report(lake, 2)
    load_months_by_source(lake, get_pending_months(lake))
    report += _build_phase_report(lake, 3)
    Backfill(lake, registry.read).run(lake.cleaned.months())
    return create_small_df(
        spark, report + _build_phase_report(lake, 4), _PHASE_REPORT_SCHEMA
    )


def replace_reissued_months(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build both layers from ``raw_trips``, apply ``reissued_trips`` and return the aggregate.

    A reissue is an ordinary rerun of its months: their partitions are fully overwritten, even if
    the new data is empty, and no other month is read or written.
    """
    lake = Lake(spark, lake_dir)
    for delivery in ("raw_trips", "reissued_trips"):
        build_layers(lake, read_delivery(spark, data_dir, delivery))
    return lake.aggregated.read(columns=ZONE_HOURS)


def unify_drifted_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ``raw_trips`` and ``reissued_trips`` under a common schema."""
    return unify_deliveries(
        read_delivery(spark, data_dir, "raw_trips"),
        read_delivery(spark, data_dir, "reissued_trips"),
    )


def refill_reissued_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``reissued_trips`` with each month's missing columns restored from ``raw_trips``."""
    deliveries = (
        read_delivery(spark, data_dir, name) for name in ("raw_trips", "reissued_trips")
    )
    return restore_missing_columns(*deliveries).select(
        *_TRIP_JOIN_KEY, *_RESTORABLE_COLUMNS
    )
