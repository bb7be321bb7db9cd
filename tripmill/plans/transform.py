"""Split monthly raw files into the cleaned layer and the quarantine."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmill.functions.months import validate_months
from tripmill.operators.cleaning import (
    CHECKED_COLUMNS,
    clean_trips,
    rejected_trips,
    validate_required_columns,
)
from tripmill.operators.deliveries import count_rows_per_month, source_months
from tripmill.plans.counts import MonthCounts, report_counts
from tripmill.schemas import RAW_TRIPS, SOURCE_MONTH
from tripmill.sources.lake import Lake
from tripmill.sources.tables import read_delivery

log = logging.getLogger(__name__)

_QUARANTINE_SUMMARY_SCHEMA = {
    **{name: RAW_TRIPS[name] for name in (SOURCE_MONTH, "vendorid", *CHECKED_COLUMNS)},
    "failed_rules": "array<int>",
}


def transform_months(
    lake: Lake,
    raw_df: DataFrame,
    months: Iterable[str] | None = None,
    count_clean: bool = True,
) -> MonthCounts:
    """Clean the given months (default: all in ``raw_df``) and overwrite their cleaned partitions.

    All months run in one job with no shuffle. The raw and clean row counts read no measure columns,
    and a caller that aggregates next can skip the latter with ``count_clean=False``. Existing
    quarantine partitions are also rebuilt, so each raw row stays in exactly one of the two layers.
    """
    validate_required_columns(raw_df)
    if months is None:
        raw_counts = count_rows_per_month(raw_df)
    else:
        raw_counts = dict.fromkeys(validate_months(months), 0)
        raw_counts |= count_rows_per_month(
            raw_df.filter(col(SOURCE_MONTH).isin(list(raw_counts)))
        )
    lake.cleaned.replace(clean_trips(raw_df), raw_counts)
    if months_with_quarantine := sorted(raw_counts.keys() & lake.quarantine.months()):
        quarantine_months(lake, raw_df, months_with_quarantine)
    clean_counts = lake.cleaned.row_counts(raw_counts) if count_clean else {}
    return report_counts(log, raw_rows=raw_counts, clean_rows=clean_counts)


def quarantine_months(
    lake: Lake, raw_df: DataFrame, months: Iterable[str] | None = None
) -> None:
    """Overwrite the months' quarantine with rejected rows: all raw columns plus failed rules."""
    validate_required_columns(raw_df)
    lake.quarantine.replace(
        rejected_trips(raw_df), source_months(raw_df) if months is None else months
    )


def transform_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the cleaned layer from ``raw_trips`` and return the stored result."""
    lake = Lake(spark, lake_dir)
    raw_df = read_delivery(spark, data_dir, "raw_trips")
    transform_months(lake, raw_df)
    return lake.cleaned.read(columns=dict(clean_trips(raw_df).dtypes))


def quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the quarantine from ``raw_trips`` and return the columns that explain rejections."""
    lake = Lake(spark, lake_dir)
    quarantine_months(lake, read_delivery(spark, data_dir, "raw_trips"))
    return lake.quarantine.read(columns=_QUARANTINE_SUMMARY_SCHEMA)
