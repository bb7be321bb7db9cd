"""Tests that sketch and sample estimates stay within their error bounds of the exact values."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import cleaned, rows, trip, values
from tests.comparison import clean_trips_by_sql
from tripmill.estimates.sampling import sample_zones, zone_trip_sample
from tripmill.estimates.sketches import (
    approx_distinct_routes,
    approx_zone_quantiles,
    estimate_distinct,
    store_distinct_summaries,
)
from tripmill.schemas import ROUTE, TRIP_KEY
from tripmill.sources.layers import MonthLayer
from tripmill.sources.tables import read_clean_trips


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    trips_by_zone = dict(list(clean_trips_by_sql(data_dir).groupby("pulocationid")))
    result = rows(approx_zone_quantiles(spark, data_dir))
    assert len(result) == 3 * len(trips_by_zone)
    for zone, measure, count, *estimates in result:
        sorted_values = sorted(
            trips_by_zone[zone]["seconds" if measure == "duration" else measure]
        )
        assert count == len(sorted_values) and estimates == sorted(estimates)
        for percentile, estimate in zip((50, 90, 99), estimates, strict=True):
            min_rank = count * (percentile - 1) // 100
            max_rank = math.ceil(count * (percentile + 1) / 100)
            assert (
                sorted_values[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_values[max_rank - 1]
            )


def test_distinct_counts_are_within_three_percent(spark, data_dir):
    trips = clean_trips_by_sql(data_dir)
    trips_by_period = {**dict(list(trips.groupby("source_month"))), "all": trips}
    result = rows(approx_distinct_routes(spark, data_dir))
    assert [row[0] for row in result] == list(trips_by_period)
    for period, count, *estimates in result:
        exact_counts = [
            len(trips_by_period[period].drop_duplicates(list(key)))
            for key in (ROUTE, TRIP_KEY)
        ]
        assert count == len(trips_by_period[period])
        assert estimates == pytest.approx(exact_counts, rel=0.03, abs=2)


def test_summaries_from_separate_runs_are_merged(spark, tmp_path):
    summaries = MonthLayer(spark, tmp_path)
    for month, routes in (
        ("2016-01", [(1, 2), (2, 1)]),
        ("2016-02", [(1, 2), (1, 2), (3, 3)]),
    ):
        trips = cleaned(spark, [trip(route=route, file=month) for route in routes])
        store_distinct_summaries(summaries, trips)
    assert rows(estimate_distinct(summaries)) == [
        ("2016-01", 2, 2, 2),
        ("2016-02", 3, 2, 2),
        ("all", 5, 3, 3),
    ]


def test_weighted_sample_covers_every_zone_and_approximates_total_fare(spark, data_dir):
    trips = read_clean_trips(spark, data_dir)
    sample = zone_trip_sample(spark, data_dir)
    columns = sample.columns[:-1]
    assert Counter(rows(sample, *columns)) <= Counter(rows(trips, *columns))
    sample_stats = rows(
        sample.groupBy("pulocationid").agg(F.count("*"), F.round(F.sum("weight"), 6))
    )
    zone_counts = rows(trips.groupBy("pulocationid").count())
    assert sample_stats == [
        (zone, min(count, 200), count) for zone, count in zone_counts
    ]
    estimate = sample.agg(F.sum(col("weight") * col("fare_amount"))).first()[0]
    assert estimate == pytest.approx(
        trips.agg(F.sum("fare_amount")).first()[0], rel=0.05
    )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    trips = read_clean_trips(spark, awkward_dir)
    sample = rows(sample_zones(trips, 20))
    assert sample == rows(
        sample_zones(trips.repartition(7).sortWithinPartitions("tip_amount"), 20)
    )
    assert sample != rows(sample_zones(trips, 20, seed=1))


def test_splitting_large_bands_does_not_change_sample(spark, awkward_dir):
    trips = read_clean_trips(spark, awkward_dir)
    assert rows(sample_zones(trips, 20, max_band_rows=0)) == rows(
        sample_zones(trips, 20)
    )


def test_sampling_probability_is_uniform_including_duplicates(spark):
    fares = [3.0, 9.0, 9.0, 9.0, 9.5, 20.0, 400.0]
    raw = [
        trip(route=(zone, 1), fare_amount=fare)
        for zone in range(1400)
        for fare in fares
    ]
    sampled_counts = Counter(
        values(sample_zones(cleaned(spark, raw), 2), "fare_amount")
    )
    expected = {fare: 400 * count for fare, count in Counter(fares).items()}
    assert sampled_counts == pytest.approx(expected, abs=60)


@pytest.mark.parametrize(
    "job", [approx_zone_quantiles, approx_distinct_routes, zone_trip_sample]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []
