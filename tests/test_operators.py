"""Tests for joins and order statistics against brute-force results, with and without broadcasts."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import array, col, floor, lit, spark_partition_id, when

from tests.builders import at, make_df, rows
from tests.plans import get_final_plan
from tripmill.functions.clock import epoch_micros
from tripmill.operators.joins import (
    BROADCAST_SETTING,
    filter_by_keys,
    fits_broadcast,
    join_lookup,
    prefilter_by_keys,
)
from tripmill.operators.proximity import LANE_ROWS_SETTING, TimelinePartitioner
from tripmill.operators.ranking import exact_percentiles


@pytest.fixture(params=["BroadcastHashJoin", "SortMergeJoin"])
def strategy(request, setting):
    if request.param == "SortMergeJoin":
        setting(BROADCAST_SETTING, "0")
    return request.param


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_lookup_matches_plain_join(spark, strategy, how):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 10 > 0, col("id") % 10)
    fact_df = spark.range(300, numPartitions=6).select(join_key.alias("key"), "id")
    lookup_df = spark.range(5).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    joined_df = join_lookup(fact_df, lookup_df, ["key"], how)
    assert rows(joined_df) == rows(fact_df.join(lookup_df, "key", how))
    assert strategy in get_final_plan(joined_df)


def test_salting_spreads_duplicate_rows_across_partitions(spark, setting):
    setting(BROADCAST_SETTING, "0")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(3200, numPartitions=32).select(lit(1).alias("key"))
    joined_df = join_lookup(skewed_df, spark.range(3).toDF("key"), ["key"])
    assert (
        max(size for _, size in rows(joined_df.groupBy(spark_partition_id()).count()))
        < 1600
    )


def test_filter_by_keys_treats_nulls_as_equal(spark, strategy):
    schema = {"key": "string"}
    df = make_df(spark, [{"key": key} for key in ("a", "a", "b", None)], schema)
    keys_df = make_df(spark, [{"key": "a"}, {"key": None}, {"key": None}], schema)
    assert rows(filter_by_keys(df, keys_df, "semi")) == [("a",), ("a",), (None,)]
    assert rows(filter_by_keys(df, keys_df, "anti")) == [("b",)]


def test_prefilter_keeps_matching_rows_without_shuffling(spark, strategy):
    filtered_df = prefilter_by_keys(spark.range(10), spark.range(3))
    assert rows(filtered_df) == rows(
        spark.range(3 if strategy == "BroadcastHashJoin" else 10)
    )
    assert "hashpartitioning" not in get_final_plan(filtered_df)


def test_fits_broadcast_checks_size_in_bytes(spark, setting):
    setting(BROADCAST_SETTING, "1000")
    assert fits_broadcast(spark.range(2).select(lit("x").alias("text")))
    assert not fits_broadcast(spark.range(2).select(lit("x" * 600).alias("text")))
    assert not fits_broadcast(spark.range(2).select(array("id").alias("unmeasured")))


@pytest.mark.parametrize("band_width", [None, 0.001, 5, 1000])
def test_exact_percentiles_match_nearest_rank_reference(spark, strategy, band_width):
    rng = random.Random(3)
    groups = {
        key: sorted(rng.choice([7.0, rng.uniform(-20, 20)]) for _ in range(size))
        for key, size in enumerate([1, 2, 3, 10, 100, 401])
    }
    records = [{"key": key, "x": x} for key, group in groups.items() for x in group]
    percentiles = {"low": 1, "median": 50, "tail": 90, "top": 100}
    bucket = floor(col("x") / band_width) if band_width else None
    df = make_df(spark, records, {"key": "int", "x": "double"}).repartition(3)
    assert rows(exact_percentiles(df, ["key"], col("x"), percentiles, bucket)) == [
        (
            key,
            len(group),
            *(group[math.ceil(len(group) * p / 100) - 1] for p in percentiles.values()),
        )
        for key, group in groups.items()
    ]


@pytest.mark.parametrize("lane_rows", ["5", "100000"])
def test_sum_nearby_matches_brute_force(spark, setting, lane_rows):
    setting(LANE_ROWS_SETTING, lane_rows)
    rng = random.Random(4)
    events = [
        (
            rng.randrange(2),
            250_000 * rng.randrange(-150, 150) + rng.choice([-1, 0, 0, 1]),
        )
        for _ in range(900)
    ]
    records = [
        {"key": k, "time": at("1970-01-01") + timedelta(microseconds=t)}
        for k, t in events
    ]
    events_df = make_df(spark, records, {"key": "int", "time": "timestamp_ntz"})
    partitioner = TimelinePartitioner.of(events_df, ["key"], "time", reach_seconds=2)
    assert (partitioner.crowded is None) == (lane_rows == "100000")
    with_micros_df = events_df.withColumn("micros", epoch_micros("time"))
    counts_df = partitioner.sum_nearby(with_micros_df, {"n": lit(1)})
    assert rows(counts_df, "key", "micros", "n") == sorted(
        (key, time, sum(k == key and abs(t - time) <= 2_000_000 for k, t in events))
        for key, time in events
    )
