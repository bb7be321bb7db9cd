"""Tests for physical plan regressions that would go unnoticed on small datasets."""

import re

import pytest

from tests.comparison import assert_same_table, run_sql
from tests.plans import get_final_plan
from tests.test_definitions import find_job
from tripmill.definitions import load_sql_definition
from tripmill.mobility.fleet import sweep_concurrency
from tripmill.operators.joins import BROADCAST_SETTING
from tripmill.operators.proximity import LANE_ROWS_SETTING
from tripmill.operators.zone_hours import zone_hours
from tripmill.sources.tables import read_clean_trips
from tripmill.sources.workspace import materialize


def test_cleaning_pushes_down_filters_without_shuffling(spark, awkward_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "5000")
    plan = get_final_plan(read_clean_trips(spark, awkward_dir))
    assert "LessThan(fare_amount,500.0)" in plan and "IsNotNull(dolocationid)" in plan
    assert "Exchange" not in plan and "store_and_fwd_flag" not in plan


def test_zone_hours_uses_integer_partial_aggregation_and_single_shuffle(
    spark, awkward_dir
):
    plan = get_final_plan(zone_hours(read_clean_trips(spark, awkward_dir)))
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert len(re.findall(r"\*\(\d+\) HashAggregate", plan)) == 2
    assert "isEmpty" not in plan and "tip_amount" not in plan


def test_concurrency_sweep_uses_single_scan_and_no_sort_aggregate(spark, awkward_dir):
    plan = get_final_plan(sweep_concurrency(read_clean_trips(spark, awkward_dir)))
    assert plan.count("FileScan") == 1 and "SortAggregate" not in plan


@pytest.mark.parametrize(
    ("package", "name"),
    [
        ("plans", "upsert_zone_hours"),
        ("plans", "refill_reissued_columns"),
        ("audits", "duplicate_trips"),
        ("audits", "voided_fare_pairs"),
        ("audits", "net_zone_revenue"),
        ("audits", "raw_column_profile"),
        ("audits", "vendor_feed_gaps"),
        ("dashboard", "timelapse_frames"),
        ("mobility", "fare_outlier_trips"),
        ("mobility", "poolable_trips"),
        ("mobility", "route_travel_times"),
    ],
)
def test_large_scale_code_paths_match_sql_definitions(
    spark, awkward_dir, setting, package, name
):
    setting(BROADCAST_SETTING, "0")
    setting(LANE_ROWS_SETTING, "10")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = run_sql(awkward_dir, load_sql_definition(package, name))
    assert_same_table(find_job(package, name)(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    ("package", "name", "scans"),
    [
        ("audits", "duplicate_trips", 1),
        ("audits", "net_zone_revenue", 1),
        ("estimates", "approx_busiest_routes", 0),
    ],
)
def test_jobs_aggregate_without_joins_when_broadcast_is_disabled(
    spark, awkward_dir, setting, package, name, scans
):
    setting(BROADCAST_SETTING, "0")
    plan = get_final_plan(find_job(package, name)(spark, awkward_dir))
    assert plan.count("FileScan") == scans and not re.search("Join|Expand", plan)


def test_size_estimates_stay_small_across_iterative_self_joins(spark):
    df = spark.range(10)
    for _ in range(5):
        df = materialize(df.join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**5
