"""Audits for duplicate and voided trip records, and the revenue they overstate."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    dense_rank,
    least,
    when,
    xxhash64,
)

from tripmill.functions.clock import month_label, month_start
from tripmill.functions.columns import sum_or_zero, sum_where
from tripmill.functions.exact import cents, cents_to_decimal
from tripmill.operators.cleaning import MAX_AMOUNT, RULES, passes_all_rules
from tripmill.operators.joins import prefilter_by_keys
from tripmill.schemas import DROPOFF, PICKUP, PICKUP_ZONE, ROUTE, SOURCE_MONTH, TRIP_KEY
from tripmill.sources.tables import read_clean_trips, read_table
from tripmill.sources.workspace import checkpoint


def _with_fingerprint(df: DataFrame) -> DataFrame:
    return df.withColumn("fingerprint", xxhash64(*TRIP_KEY))


def find_duplicates(trips: DataFrame) -> DataFrame:
    """Return duplicated clean trips with their counts of ``copies``, ``files`` and ``versions``.

    ``versions`` is the number of distinct total amounts.

    Nearly all trips are unique. If the duplicate key hashes are few enough to broadcast, unique
    trips are filtered out by shuffling only hashes; otherwise all trips are aggregated. Both paths
    use map-side partial aggregation. Source months are cast to dates because ``min`` on strings
    would force a sort-based aggregation.
    """
    hashed = _with_fingerprint(trips)
    duplicate_hashes = (
        hashed.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    return (
        prefilter_by_keys(hashed, checkpoint(duplicate_hashes))
        .groupBy(
            *TRIP_KEY, col(SOURCE_MONTH).cast("date").alias("file"), "total_amount"
        )
        .count()
        .withColumn(
            "file_no", dense_rank().over(Window.partitionBy(*TRIP_KEY).orderBy("file"))
        )
        .groupBy(*TRIP_KEY)
        .agg(
            F.sum("count").alias("copies"),
            F.max("file_no").cast("bigint").alias("files"),
            month_label(F.min("file")).alias("first_source_month"),
            count_distinct("total_amount").alias("versions"),
        )
        .filter("copies > 1")
    )


def _is_void() -> Column:
    return (col("total_amount") < 0) & (col("total_amount") > -MAX_AMOUNT)


def match_voids(raw: DataFrame) -> DataFrame:
    """Match voids (negative totals) one-to-one with charges on trip key and absolute amount.

    Cleaning drops a void but keeps its charge, so every ``cancelled`` charge overstates revenue.
    Charges and voids are counted in a single aggregation over the few trips that have a void,
    which avoids pairing them row by row.
    """
    total = col("total_amount")
    is_charge = (total > 0) & (total < MAX_AMOUNT)
    records = _with_fingerprint(raw.dropna(subset=[PICKUP, DROPOFF, *ROUTE]))
    voided_hashes = checkpoint(
        records.filter(_is_void()).select("fingerprint").distinct()
    )
    counts = (
        prefilter_by_keys(records.filter(is_charge | _is_void()), voided_hashes)
        .groupBy(*TRIP_KEY, F.abs(total).alias("amount"))
        .agg(count_if(is_charge).alias("charges"), count_if(_is_void()).alias("voids"))
    )
    cancelled = least("charges", "voids")
    return counts.filter("voids > 0").withColumns(
        {"cancelled": cancelled, "unmatched_voids": col("voids") - cancelled}
    )


def correct_revenue(raw: DataFrame) -> DataFrame:
    """Compute gross and net revenue of clean trips per pickup month and zone.

    A trip's net revenue is its highest clean total without a matching void, or zero if there is
    none. Each distinct voided total counts once toward ``voided_revenue``, and the rest of the
    gross revenue is reported as ``repeated_revenue``.
    """
    total = col("total_amount")
    amount = col("amount")
    group_keys = month_start(PICKUP).alias("month"), col(PICKUP_ZONE).alias("zone_id")
    versions = (
        raw.filter(passes_all_rules(*RULES) | _is_void())
        .groupBy(*TRIP_KEY, cents(F.abs(total)).alias("amount"))
        .agg(
            count_if(total > 0).alias("charges"), bool_or(total < 0).alias("is_voided")
        )
        .filter("charges > 0")
    )
    trip_revenue = versions.groupBy(*TRIP_KEY).agg(
        F.sum(amount * col("charges")).alias("gross"),
        sum_where(col("is_voided"), amount).alias("voided"),
        F.max(when(~col("is_voided"), amount)).alias("worth"),
    )
    gross, voided, net = map(sum_or_zero, ("gross", "voided", "worth"))
    revenue = trip_revenue.groupBy(*group_keys).agg(
        cents_to_decimal(gross).alias("gross_revenue"),
        cents_to_decimal(gross - voided - net).alias("repeated_revenue"),
        cents_to_decimal(voided).alias("voided_revenue"),
        cents_to_decimal(net).alias("net_revenue"),
    )
    return revenue.select(
        month_label("month").alias("pickup_month"), *revenue.columns[1:]
    )


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trips that appear more than once in ``raw_trips``."""
    return find_duplicates(read_clean_trips(spark, data_dir))


def voided_fare_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the voids in ``raw_trips`` with the charges they cancel."""
    return match_voids(read_table(spark, data_dir, "raw_trips"))


def net_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue in ``raw_trips`` before and after removing duplicates and voided charges."""
    return correct_revenue(read_table(spark, data_dir, "raw_trips"))
