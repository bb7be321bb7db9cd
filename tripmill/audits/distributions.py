"""Column profiling and distribution drift for monthly source files."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
    when,
    zeroifnull,
)

from tripmill.functions.columns import sum_where
from tripmill.operators.cleaning import trip_measures
from tripmill.operators.ranking import count_values, exact_percentiles
from tripmill.schemas import SOURCE_MONTH
from tripmill.sources.tables import read_clean_trips, read_table
from tripmill.sources.workspace import checkpoint, create_small_df

MEASURED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

# Raw values are unbounded, so bucket them on a log scale. Typical amounts get one bucket each.
_BUCKETS_PER_LOG_UNIT = 8192

_COMPARISON_SCHEMA = {
    SOURCE_MONTH: "string",
    "later_month": "string",
    "previous_month": "string",
    "trips": "bigint",
    "previous_trips": "bigint",
}


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute null and non-finite counts, and exact stats on finite values, per file and column."""
    keys = [SOURCE_MONTH, "column_name"]
    measures = {name: col(name) for name in MEASURED_COLUMNS}
    value_counts = checkpoint(
        count_values(raw, [SOURCE_MONTH], measures, "column_name")
    )
    value = col("value")
    is_finite = F.abs(value) < float("inf")
    summary = value_counts.groupBy(*keys).agg(
        F.sum("size").alias("row_count"),
        sum_where(value.isNull(), "size").alias("null_rows"),
        sum_where(~is_finite, "size").alias("non_finite_rows"),
        sum_where(is_finite & (value < 0), "size").alias("negative_rows"),
        count_if(is_finite).alias("distinct_values"),
        F.min(when(is_finite, value)).alias("min_value"),
        F.max(when(is_finite, value)).alias("max_value"),
    )
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    medians = exact_percentiles(
        value_counts.filter(is_finite),
        keys,
        value,
        {"median_value": 50},
        bucket,
        col("size"),
    )
    return summary.join(medians.drop("group_size"), keys, "left")


def measure_drift(trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between clean trips in consecutive files.

    The difference between two CDFs is a running sum over the sorted values. It is computed within
    buckets of width 0.01, whose number is bounded by the cleaning rules. Each bucket's minimum and
    maximum are then offset by the cumulative difference of the preceding buckets.
    """
    value_counts = checkpoint(
        count_values(trips, [SOURCE_MONTH], trip_measures(), "measure")
    )
    keys = ["later_month", "measure", "previous_month", "trips", "previous_trips"]
    later_count = when(col(SOURCE_MONTH) == col("later_month"), col("size")).otherwise(
        0
    )
    paired_counts = value_counts.join(
        _build_month_pairs(value_counts), SOURCE_MONTH
    ).withColumns(
        {
            "band": floor(col("value") * 100),
            "later": later_count,
            "previous": col("size") - later_count,
        }
    )
    buckets = (
        paired_counts.withColumn(
            "gap", _share_difference(Window.partitionBy(*keys, "band").orderBy("value"))
        )
        .groupBy(*keys, "band")
        .agg(
            F.sum("later").alias("later"),
            F.sum("previous").alias("previous"),
            F.min("gap").alias("low"),
            F.max("gap").alias("high"),
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(_share_difference(preceding_window))
    max_abs_diff = greatest(F.abs(offset + col("low")), F.abs(offset + col("high")))
    return (
        buckets.withColumn("widest", max_abs_diff)
        .groupBy(*keys)
        .agg(least(F.max("widest"), lit(1.0)).alias("max_gap"))
        .withColumnRenamed("later_month", SOURCE_MONTH)
    )


def _share_difference(window: WindowSpec) -> Column:
    """Return the later file's share of trips in the window minus the previous file's share."""
    later_count = F.sum("later").over(window)
    previous_count = F.sum("previous").over(window)
    return later_count / col("trips") - previous_count / col("previous_trips")


def _build_month_pairs(value_counts: DataFrame) -> DataFrame:
    """Build pairs of consecutive source months with trip counts, one row per month in each pair."""
    duration_counts = value_counts.filter(col("measure") == "duration")
    monthly_counts = sorted(
        duration_counts.groupBy(SOURCE_MONTH).agg(F.sum("size")).collect()
    )
    pair_rows = [
        dict(
            zip(
                _COMPARISON_SCHEMA,
                (month, later, previous, trips, previous_trips),
                strict=True,
            )
        )
        for (previous, previous_trips), (later, trips) in pairwise(monthly_counts)
        for month in (previous, later)
    ]
    return create_small_df(value_counts.sparkSession, pair_rows, _COMPARISON_SCHEMA)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measure columns of each file in ``raw_trips`` before cleaning."""
    return profile_columns(read_table(spark, data_dir, "raw_trips"))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fare, distance and duration drift between consecutive files in ``raw_trips``."""
    return measure_drift(read_clean_trips(spark, data_dir))
