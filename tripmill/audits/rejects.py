"""Audits of rejected rows and the thresholds used by the cleaning rules."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from tripmill.functions.clock import MINUTE, hour_number
from tripmill.functions.columns import sum_where
from tripmill.functions.exact import trunc_div
from tripmill.operators.cleaning import (
    MAX_TRIP_SECONDS,
    RULES,
    VALIDITY_RULES,
    fails_any_rule,
    passes_all_rules,
    trip_seconds,
)
from tripmill.operators.ranking import add_rank_offsets
from tripmill.schemas import DROPOFF, PICKUP, PICKUP_ZONE, SOURCE_MONTH
from tripmill.sources.tables import read_table
from tripmill.sources.workspace import checkpoint


def _count_failure_masks(raw: DataFrame) -> DataFrame:
    """Count rows per file and ``mask``, a bitmask of the rules each row fails.

    There are few distinct masks, so they are cheap to explode per rule, unlike the raw rows.
    """
    mask = sum(
        when(fails_any_rule(rule), 1 << rule.number).otherwise(0) for rule in RULES
    )
    return raw.groupBy(SOURCE_MONTH, mask.alias("mask")).count()


def count_rule_failures(raw: DataFrame) -> DataFrame:
    """Count failing rows per file and rule, and those for which it is the first failed rule."""
    rule_numbers = lit([rule.number for rule in RULES])
    per_rule = _count_failure_masks(raw).withColumn("rule_no", explode(rule_numbers))
    rule_bit = expr("shiftleft(1, rule_no)")
    fails_rule = col("mask").bitwiseAND(rule_bit) != 0
    passes_earlier_rules = col("mask").bitwiseAND(rule_bit - 1) == 0
    return per_rule.groupBy(SOURCE_MONTH, "rule_no").agg(
        sum_where(fails_rule, "count").alias("failed_rows"),
        sum_where(fails_rule & passes_earlier_rules, "count").alias(
            "first_failed_rows"
        ),
    )


def count_repairable_rows(raw: DataFrame) -> DataFrame:
    """Count the rows that fail only one subject's rules, per file and rule ``subject``.

    Fixing that subject at the meters would recover these rows. ``gain`` is their ratio to the
    file's clean trips, or null if the file has none.
    """
    mask_by_subject = defaultdict(int)
    for rule in RULES:
        mask_by_subject[rule.subject] |= 1 << rule.number
    subject_map = map_from_arrays(
        lit(list(mask_by_subject)), lit(list(mask_by_subject.values()))
    )
    mask = col("mask")
    subject_failures = col("mask").bitwiseAND(col("bits"))
    repairable_count = sum_where((mask != 0) & (mask == subject_failures), "count")
    return (
        _count_failure_masks(raw)
        .select("*", explode(subject_map).alias("subject", "bits"))
        .groupBy(SOURCE_MONTH, "subject")
        .agg(
            sum_where(subject_failures != 0, "count").alias("faulty_rows"),
            repairable_count.alias("repairable_rows"),
            try_divide(repairable_count, sum_where(mask == 0, "count")).alias("gain"),
        )
    )


def measure_zone_losses(raw: DataFrame) -> DataFrame:
    """Compute each pickup zone's rejection rate and its ratio to the citywide rate.

    The map understates demand in zones with a high ``relative_loss``. ``main_rule`` is the most
    common first failed rule among the zone's rejected rows.
    """
    first_failed_rule = coalesce(
        *(when(fails_any_rule(rule), rule.number) for rule in RULES)
    ).alias("rule")
    rule_counts = raw.groupBy(
        col(PICKUP_ZONE).alias("zone_id"), first_failed_rule
    ).count()
    is_rejected = col("rule").isNotNull()
    zone_stats = checkpoint(
        rule_counts.filter(col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(
            F.sum("count").alias("raw_rows"),
            sum_where(is_rejected, "count").alias("rejected_rows"),
            F.min(when(is_rejected, struct(-col("count"), "rule")))["rule"].alias(
                "main_rule"
            ),
        )
    )
    reject_rate = col("rejected_rows") / col("raw_rows")
    city_reject_rate = zone_stats.agg(
        F.sum("rejected_rows") / F.sum("raw_rows")
    ).scalar()
    return zone_stats.withColumns(
        {
            "rejected_share": reject_rate,
            "relative_loss": try_divide(reject_rate, city_reject_rate),
        }
    )


def count_stage_rows(raw: DataFrame) -> DataFrame:
    """Count raw, valid, clean and aggregated rows per file in a single scan."""
    is_clean = col("clean")
    zone_hours = (
        raw.withColumns(
            {
                "valid": passes_all_rules(*VALIDITY_RULES),
                "clean": passes_all_rules(*RULES),
            }
        )
        .groupBy(
            SOURCE_MONTH,
            when(is_clean, col(PICKUP_ZONE)).alias("zone_id"),
            when(is_clean, hour_number(PICKUP)).alias("hour"),
        )
        .agg(count("*").alias("rows"), count_if("valid").alias("valid_rows"))
    )
    is_zone_hour = col("zone_id").isNotNull()
    monthly_counts = zone_hours.groupBy(SOURCE_MONTH).agg(
        F.sum("rows").alias("raw_rows"),
        F.sum("valid_rows").alias("valid_rows"),
        sum_where(is_zone_hour, "rows").alias("clean_rows"),
        count_if(is_zone_hour).alias("aggregate_rows"),
    )
    return monthly_counts.withColumn(
        "reduction_ratio", try_divide("clean_rows", "aggregate_rows")
    )


def bucket_durations(raw: DataFrame) -> DataFrame:
    """Count rows per file and duration in minutes, using -1 if negative and 181 if too long."""
    seconds = trip_seconds()
    bucket = (
        when(seconds < 0, -1)
        .when(seconds > MAX_TRIP_SECONDS, MAX_TRIP_SECONDS // MINUTE + 1)
        .otherwise(trunc_div(seconds, MINUTE))
    )
    counts = (
        raw.filter(col(PICKUP).isNotNull() & col(DROPOFF).isNotNull())
        .groupBy(SOURCE_MONTH, bucket.cast("int").alias("bucket"))
        .agg(count("*").alias("size"))
    )
    return add_rank_offsets(counts, [SOURCE_MONTH], ["bucket"]).select(
        SOURCE_MONTH,
        "bucket",
        col("size").alias("row_count"),
        ((col("before") + col("size")) / col("group_size")).alias("cumulative_share"),
    )


def reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each cleaning rule rejects per file in ``raw_trips``."""
    return count_rule_failures(read_table(spark, data_dir, "raw_trips"))


def repairable_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rejected rows in ``raw_trips`` each individual fix would recover."""
    return count_repairable_rows(read_table(spark, data_dir, "raw_trips"))


def cleaning_loss_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rejection rates across the pickup zones in ``raw_trips``."""
    return measure_zone_losses(read_table(spark, data_dir, "raw_trips"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts at each pipeline stage per file in ``raw_trips``."""
    return count_stage_rows(read_table(spark, data_dir, "raw_trips"))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trip duration histogram for each file in ``raw_trips`` before cleaning."""
    return bucket_durations(read_table(spark, data_dir, "raw_trips"))
