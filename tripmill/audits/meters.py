"""Data quality checks for meter vendors: mismatched totals, undocumented codes and feed gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    trim,
    upper,
    when,
)

from tripmill.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    from_epoch_micros,
    in_months,
    slot_number,
)
from tripmill.functions.columns import sum_or_zero
from tripmill.functions.exact import cents, cents_to_decimal
from tripmill.functions.months import DEFAULT_YEAR
from tripmill.operators.joins import join_lookup
from tripmill.operators.ranking import expand_buckets, add_rank_offsets
from tripmill.schemas import CODES, PICKUP, SOURCE_MONTH
from tripmill.sources.tables import read_table
from tripmill.sources.workspace import checkpoint

CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

_MAX_CHECKABLE_AMOUNT = 1e9
# Time buckets are shorter than any reportable gap, and there are only about 35,000 per year.
_SLOT_SECONDS = 15 * MINUTE


def check_totals(raw: DataFrame) -> DataFrame:
    """Count rows whose total is over or under the sum of their charges, per file and vendor.

    Null charges count as 0. Rows with a null total or an out-of-range amount are left unchecked.
    """
    total = col("total_amount")
    charges = [coalesce(name, lit(0.0)) for name in CHARGE_COLUMNS]
    is_in_range = greatest(*map(F.abs, [total, *charges])) < _MAX_CHECKABLE_AMOUNT
    with_diff = raw.withColumn(
        "gap", when(is_in_range, cents(total) - sum(map(cents, charges)))
    )
    diff = col("gap")
    return with_diff.groupBy(SOURCE_MONTH, "vendorid").agg(
        count("*").alias("row_count"),
        count_if(diff.isNull()).alias("unchecked_rows"),
        count_if(diff > 0).alias("over_rows"),
        count_if(diff < 0).alias("under_rows"),
        cents_to_decimal(sum_or_zero(diff.cast("decimal(18,0)"))).alias("net_gap"),
    )


def count_codes(raw: DataFrame) -> DataFrame:
    """Compute the row count and share of each ``meaning`` per file, vendor and coded column.

    Nulls are labeled ``missing`` and unknown codes ``undocumented``. Flags are trimmed and matched
    case-insensitively. A sudden change in share between files suggests a meter update.
    """
    combinations = raw.groupBy(SOURCE_MONTH, "vendorid", *CODES).count()
    decoded = combinations.withColumns({name: _code_label(name) for name in CODES})
    counts = (
        decoded.unpivot(
            [SOURCE_MONTH, "vendorid", "count"], list(CODES), "column_name", "meaning"
        )
        .groupBy(SOURCE_MONTH, "vendorid", "column_name", "meaning")
        .agg(F.sum("count").alias("row_count"))
    )
    column_window = Window.partitionBy(SOURCE_MONTH, "vendorid", "column_name")
    return counts.withColumn(
        "share", col("row_count") / F.sum("row_count").over(column_window)
    )


def _code_label(column_name: str) -> Column:
    label_expr = when(col(column_name).isNull(), "missing")
    for code, label in CODES[column_name].items():
        value = upper(trim(column_name)) if isinstance(code, str) else col(column_name)
        label_expr = label_expr.when(value == code, label)
    return label_expr.otherwise("undocumented")


def find_feed_gaps(
    raw: DataFrame, year: int = DEFAULT_YEAR, quiet_hours: int = 6
) -> DataFrame:
    """Find gaps longer than ``quiet_hours`` between a vendor's consecutive pickups.

    ``other_vendor_rows`` counts pickups during the gap: a high count indicates a vendor outage, a
    low count low citywide demand. Gaps are detected from each vendor's first and last pickup per
    15-minute bucket. The count is derived from the ranks of the gap's endpoints among all pickups.
    """
    pickups = raw.filter(
        col("vendorid").isNotNull() & in_months(PICKUP, f"{year}-01", 12)
    ).select(
        "vendorid",
        col(PICKUP).alias("time"),
        slot_number(PICKUP, _SLOT_SECONDS).alias("band"),
        lit(1).alias("size"),
    )
    activity = checkpoint(
        pickups.groupBy("vendorid", "band").agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            count("*").alias("size"),
        )
    )
    previous_pickup = lag("last").over(Window.partitionBy("vendorid").orderBy("band"))
    gap_duration = col("gap_end") - col("gap_start")
    gaps = activity.select(
        "vendorid", previous_pickup.alias("gap_start"), col("first").alias("gap_end")
    )
    endpoints = checkpoint(
        gaps.filter(gap_duration > timedelta(hours=quiet_hours)).withColumn(
            "time", explode(array("gap_start", "gap_end"))
        )
    )

    bucket_offsets = add_rank_offsets(
        activity.groupBy("band").agg(F.sum("size").alias("size")), [], ["band"]
    )
    ranks = _rank_among_pickups(endpoints.select("time"), pickups, bucket_offsets)
    rank_offset = col("before")
    is_end = col("time") == col("gap_end")
    rows_in_gap = F.sum(when(is_end, rank_offset).otherwise(-rank_offset - col("size")))
    return (
        endpoints.join(ranks, "time")
        .groupBy("vendorid", "gap_start", "gap_end")
        .agg(
            gap_duration.cast("bigint").alias("gap_seconds"),
            rows_in_gap.alias("other_vendor_rows"),
        )
    )


def _rank_among_pickups(
    times: DataFrame, pickups: DataFrame, bucket_offsets: DataFrame
) -> DataFrame:
    """Rank the given timestamps among all pickups, using precomputed bucket offsets.

    Only buckets containing a target timestamp are expanded, and only its second keeps full
    precision. Other pickups are truncated to the second to keep the sort small in dense buckets.
    """
    bucket = slot_number("time", _SLOT_SECONDS)
    second = slot_number("time", 1)
    target_buckets = bucket_offsets.join(
        times.select(bucket.alias("band")), "band", "semi"
    )
    target_seconds = times.select(
        second.alias("second"), lit(True).alias("wanted")
    ).distinct()
    flagged = join_lookup(
        pickups.withColumn("second", second), target_seconds, ["second"], "left"
    )
    truncated_time = from_epoch_micros(col("second") * MICROS_PER_SECOND)
    time = when(col("wanted"), col("time")).otherwise(truncated_time)
    return expand_buckets(
        flagged.withColumn("time", time), target_buckets, [], ["time"]
    )


def total_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the totals in ``raw_trips`` against the sums of their charges."""
    return check_totals(read_table(spark, data_dir, "raw_trips"))


def vendor_code_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of each coded column in ``raw_trips`` per file and vendor."""
    return count_codes(read_table(spark, data_dir, "raw_trips"))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods of the year in which a vendor has no pickups in ``raw_trips``."""
    return find_feed_gaps(read_table(spark, data_dir, "raw_trips"))
