"""Tests for file coverage, DST transitions and trip concurrency, using handcrafted data."""

import random
from datetime import timedelta

from tests.builders import at, cleaned, make_df, rows, trip
from tripmill.audits.timekeeping import (
    find_dst_transitions,
    find_clock_change_trips,
    measure_file_coverage,
)
from tripmill.mobility.fleet import sweep_concurrency
from tripmill.schemas import DROPOFF, PICKUP


def test_coverage_finds_gaps_at_start_middle_and_end_of_month(spark):
    def make_hourly_trips(month, hours):
        return [trip(at(f"{month}-01") + timedelta(hours=hour)) for hour in hours]

    trips = [
        *make_hourly_trips("2016-01", range(100)),
        *make_hourly_trips("2016-02", range(696)),
        *make_hourly_trips("2016-03", set(range(744)) - {10, 11, 50, 51}),
        *make_hourly_trips("2016-04", [700, 700]),
        trip("2016-04-30 23:59:59", file="2016-05"),
        trip(file="2016-05", **{PICKUP: None}),
    ]
    assert rows(measure_file_coverage(make_df(spark, trips))) == [
        ("2016-01", 100, 100, 744, 100, 644, at("2016-01-05 04:00")),
        ("2016-02", 696, 696, 696, 696, 0, None),
        ("2016-03", 740, 740, 744, 740, 2, at("2016-03-01 10:00")),
        ("2016-04", 2, 2, 720, 1, 700, at("2016-04-01 00:00")),
        ("2016-05", 2, 0, 744, 0, 744, at("2016-05-01 00:00")),
    ]


def test_dst_transitions_use_given_time_zone():
    assert find_dst_transitions("Australia/Lord_Howe", 2016) == {
        at("2016-04-03 02:00"): at("2016-04-03 01:30"),
        at("2016-10-02 02:00"): at("2016-10-02 02:30"),
    }


def test_corrects_duration_of_trips_spanning_dst_transition(spark):
    raw = make_df(
        spark,
        [
            trip("2016-03-13 01:55:00", 4200, vendorid=1),
            trip("2016-03-13 01:00:00", 12_000, vendorid=2),
            trip("2016-03-13 01:55:00", 300, vendorid=3),
            trip("2016-11-06 01:55:00", -3000, vendorid=4),
            trip("2016-11-06 00:30:00", 9000, vendorid=5),
            trip("2016-11-06 01:10:00", 600, vendorid=6),
            trip("2016-11-06 01:55:00", -3000, vendorid=7, fare_amount=None),
            trip("2016-11-06 01:55:00", vendorid=8, **{DROPOFF: None}),
            trip("2016-03-13 03:00:00", vendorid=9),
        ],
    )
    columns = ("vendorid", "finding", "true_seconds", "is_clean", "clean_if_corrected")
    assert rows(find_clock_change_trips(raw), *columns) == [
        (1, "overstated", 600, True, True),
        (2, "overstated", 8400, False, True),
        (3, "impossible", None, True, None),
        (4, "understated", 600, False, True),
        (5, "understated", 12_600, True, False),
        (6, "ambiguous", None, True, None),
        (7, "understated", 600, False, False),
    ]
    assert rows(find_clock_change_trips(raw, time_zone="UTC")) == []


def test_finds_dst_transitions_for_every_year_in_data(spark):
    trips = [
        trip("2015-11-01 01:55", -3000),
        trip("2017-03-12 01:55", 4200),
        trip("9999-03-12"),
    ]
    assert rows(
        find_clock_change_trips(make_df(spark, trips)), "changed_at", "true_seconds"
    ) == [
        (at("2015-11-01 02:00"), 600),
        (at("2017-03-12 02:00"), 600),
    ]


def test_concurrency_sweep_matches_brute_force_on_overlapping_trips(spark):
    rng = random.Random(5)
    trips = [
        trip(
            at("1969-12-31 23:59:00") + timedelta(seconds=rng.randrange(500) / 4),
            seconds=61 + rng.randrange(20) / 4,
        )
        for _ in range(400)
    ]
    intervals = [(row[PICKUP], row[DROPOFF]) for row in trips]
    expected = []
    for hour in (at("1969-12-31 23:00"), at("1970-01-01 00:00")):
        active = [
            (max(a, hour), b)
            for a, b in intervals
            if a < hour + timedelta(hours=1) and b > hour
        ]
        concurrency = {
            time: sum(a <= time < b for a, b in active) for time, _ in sorted(active)
        }
        peak_at = max(concurrency, key=concurrency.get)
        expected.append((hour, len(active), concurrency[peak_at], peak_at))
    assert rows(sweep_concurrency(cleaned(spark, trips))) == expected
