"""Diff reports for reviewing a reissued delivery before it overwrites the original."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    nullif,
    when,
)

from tripmill.functions.columns import quoted, sum_where
from tripmill.functions.exact import cents, cents_to_decimal
from tripmill.operators.cleaning import CHECKED_COLUMNS, RULES, passes_all_rules
from tripmill.operators.deliveries import source_months, union_by_name
from tripmill.schemas import SOURCE_MONTH
from tripmill.sources.tables import read_delivery

_RECORD_COLUMNS = (SOURCE_MONTH, "vendorid", *CHECKED_COLUMNS)


def _union_deliveries(first: DataFrame, reissue: DataFrame) -> DataFrame:
    """Union both deliveries for the reissued months, flagging reissued rows with ``is_new``."""
    old = first.filter(col(SOURCE_MONTH).isin(source_months(reissue)))
    return union_by_name(
        [old.withColumn("is_new", lit(False)), reissue.withColumn("is_new", lit(True))]
    )


def _version_filters() -> dict[str, Column]:
    return {"old": ~col("is_new"), "new": col("is_new")}


def compare_records(first: DataFrame, reissue: DataFrame) -> DataFrame:
    """Return the records that were ``added``, ``removed`` or ``recounted`` in the reissued months.

    Rows have no primary key, so the deliveries are compared as multisets, and an updated row
    appears as one removed and one added record.
    """
    counts = (
        _union_deliveries(
            first.select(*_RECORD_COLUMNS), reissue.select(*_RECORD_COLUMNS)
        )
        .groupBy(*_RECORD_COLUMNS)
        .agg(
            *(
                count_if(in_version).alias(f"{version}_rows")
                for version, in_version in _version_filters().items()
            )
        )
    )
    old_rows = col("old_rows")
    new_rows = col("new_rows")
    change = (
        when(old_rows == 0, "added")
        .when(new_rows == 0, "removed")
        .otherwise("recounted")
    )
    return counts.filter(old_rows != new_rows).withColumn("change", change)


def judge_reissue(
    first: DataFrame, reissue: DataFrame, tolerated_percent: int = 10
) -> DataFrame:
    """Compare rows, clean trips and revenue for each reissued month and assign a ``verdict``.

    A reissue overwrites its month unconditionally, so a truncated file would cause data loss.
    The verdict is ``hold`` if no clean trips remain, or if any of the three metrics changes by more
    than ``tolerated_percent``; ``reason`` gives the cause. It is ``new`` for a month with no
    original delivery, and ``accept`` otherwise.
    """
    is_clean = passes_all_rules(*RULES)
    aggregations = []
    for version, in_version in _version_filters().items():
        aggregations += [
            count_if(in_version).alias(f"{version}_rows"),
            count_if(in_version & is_clean).alias(f"{version}_trips"),
            cents_to_decimal(
                sum_where(in_version & is_clean, cents("total_amount"))
            ).alias(f"{version}_revenue"),
        ]
    monthly_metrics = (
        _union_deliveries(first, reissue).groupBy(SOURCE_MONTH).agg(*aggregations)
    )

    def describe_violation(metric: str) -> Column:
        old = col(f"old_{metric}")
        new = col(f"new_{metric}")
        direction = when(new > old, f"{metric} up").otherwise(f"{metric} down")
        return when(F.abs(new - old) * 100 > old * tolerated_percent, direction)

    is_new_month = col("old_rows") == 0
    violations = nullif(
        concat_ws(", ", *map(describe_violation, ("rows", "trips", "revenue"))), lit("")
    )
    reason = when(col("new_trips") == 0, "no clean trips").when(
        ~is_new_month, violations
    )
    verdict = (
        when(reason.isNotNull(), "hold").when(is_new_month, "new").otherwise("accept")
    )
    return monthly_metrics.withColumns({"verdict": verdict, "reason": reason})


def compare_columns(first: DataFrame, reissue: DataFrame) -> DataFrame:
    """Compare non-null counts between deliveries for each reissued month and column.

    A previously populated column is ``lost`` if it is now missing or entirely null; the reverse is
    ``gained``. A schema comparison alone would miss all-null columns.
    """
    combined = _union_deliveries(first, reissue)
    columns = [
        name for name in combined.columns if name not in (SOURCE_MONTH, "is_new")
    ]
    non_null_counts = combined.groupBy(SOURCE_MONTH, "is_new").agg(
        map_from_arrays(lit(columns), array(*map(count, map(quoted, columns)))).alias(
            "filled"
        )
    )
    counts = (
        non_null_counts.select("*", explode("filled").alias("column_name", "size"))
        .groupBy(SOURCE_MONTH, "column_name")
        .agg(
            *(
                sum_where(in_version, "size").alias(f"{version}_values")
                for version, in_version in _version_filters().items()
            )
        )
    )
    had_values = col("old_values") > 0
    has_values = col("new_values") > 0
    change = (
        when(had_values == has_values, "none")
        .when(had_values, "lost")
        .otherwise("gained")
    )
    return counts.withColumn("change", change)


def _read_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_delivery(spark, data_dir, name) for name in ("raw_trips", "reissued_trips")
    ]


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record-level diff between ``raw_trips`` and ``reissued_trips``."""
    return compare_records(*_read_deliveries(spark, data_dir))


def reissue_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each month in ``reissued_trips`` can safely replace its original delivery."""
    return judge_reissue(*_read_deliveries(spark, data_dir))


def reissue_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns lost or gained in ``reissued_trips`` relative to ``raw_trips``, by month."""
    return compare_columns(*_read_deliveries(spark, data_dir))
