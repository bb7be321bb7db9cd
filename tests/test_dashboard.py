"""Tests for dashboard reports against hand-computed results."""

import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    at,
    cleaned,
    rows,
    make_zone_shapes,
    make_square_ring,
    stored,
    trip,
    warehouse,
    make_zone_lookup,
)
from tripmill.dashboard import demand, maps, release, revenue


def test_z_score_of_exactly_three_is_not_an_outlier(spark):
    def make_zone_rows(zone_id, num_hours):
        return [
            stored(zone_id, f"2016-01-05 {h:02d}:00", 1 if h else 12)
            for h in range(num_hours)
        ]

    # A single high value among n otherwise equal values has a z-score of sqrt(n - 1).
    outliers = demand.find_outlier_hours(
        warehouse(spark, make_zone_rows(1, 10) + make_zone_rows(2, 11))
    )
    sqrt_10 = pytest.approx(math.sqrt(10))
    assert rows(outliers) == [(2, at("2016-01-05 00:00"), 12, 2.0, sqrt_10, sqrt_10)]


def make_year_of_rows(get_trip_count):
    days = (at("2016-01-01") + timedelta(days=offset) for offset in range(366))
    return [stored(time=day, trips=get_trip_count(day)) for day in days]


@pytest.mark.parametrize(("lost", "days"), [((6,), 30), ((6, 7), 61), ((6, 7, 8), 92)])
def test_missing_days_are_flagged_and_outlier_dates_do_not_extend_range(
    spark, lost, days
):
    out_of_range_rows = [
        stored(time=time) for time in ("1969-12-31", "2071-06-03", "2071-06-04")
    ]
    daily_rows = make_year_of_rows(lambda day: 0 if day.month in lost else 1000)
    findings = rows(
        demand.find_unusual_days(warehouse(spark, daily_rows + out_of_range_rows)),
        "finding",
        "usual_trips",
    )
    assert Counter(findings) == {("missing", 1000): days, ("stray", None): 3}


def test_anomalies_are_flagged_through_last_day_with_exclusive_thresholds(spark):
    overrides = {"01-01": 1401, "05-04": 600, "05-05": 1400, "12-28": 10, "12-31": 1}
    daily_rows = make_year_of_rows(
        lambda day: overrides.get(f"{day:%m-%d}", 300 if day.weekday() == 6 else 1000)
    )
    assert rows(demand.find_unusual_days(warehouse(spark, daily_rows))) == [
        (date(2016, 1, 1), 1401, 1000, "high"),
        (date(2016, 12, 28), 10, 1000, "low"),
        (date(2016, 12, 31), 1, 1000, "low"),
    ]


def test_weekly_profile_weights_non_null_means_by_trip_count(spark):
    sundays = [
        stored(1, "2016-01-03 23:00", 1, "10", "1", None),
        stored(1, "2016-01-03 23:30", 2, None, "4", None),
        stored(1, "2016-01-10 23:00", 3, "20", "3", None),
        stored(1, "2016-01-17 23:00", 0),
    ]
    profile = demand.profile_weeks(warehouse(spark, sundays))
    assert rows(profile) == [(1, 7, 23, 6, 2, 17.5, 3, None)]


def test_mom_and_yoy_trends_use_exact_calendar_offsets(spark):
    trip_counts = {"2015-01": 8, "2015-12": 2, "2016-01": 4, "2016-03": 5}
    hourly_df = warehouse(
        spark, [stored(1, f"{month}-09", count) for month, count in trip_counts.items()]
    )
    assert rows(demand.compare_months(hourly_df))[2:] == [
        (1, "2016-01", 4, 2, 8, 2.0, 0.5),
        (1, "2016-03", 5, None, None, None, None),
    ]


def test_top_ten_ranking_breaks_ties_by_lowest_zone_id(spark):
    trips = [trip(route=(zone, 1), total_amount=max(zone, 2)) for zone in range(1, 12)]
    ranked = revenue.rank_zones_by_revenue(
        cleaned(spark, trips), make_zone_lookup(spark, {1: "North"})
    )
    assert rows(ranked)[-1] == (10, 1, "Zone 1", "North", 1, 2)


def test_equal_estimated_revenues_share_a_rank(spark):
    hourly_rows = [
        stored(1, trips=3, fare="10.01"),
        stored(2, fare="30.03"),
        stored(3, fare="30.02"),
    ]
    estimates = revenue.estimate_revenue(
        warehouse(spark, [*hourly_rows, stored(3, fare=None)])
    )
    assert rows(estimates, "trips", "est_revenue", "month_rank") == [
        (1, Decimal("30.02"), 3),
        (1, Decimal("30.03"), 1),
        (3, Decimal("30.03"), 1),
    ]


def test_cube_distinguishes_null_borough_from_grand_total(spark):
    trips = cleaned(spark, [trip(total_amount=1.005), trip(), trip(route=(9, 1))])
    cube = rows(revenue.cube_revenue(trips, make_zone_lookup(spark, {1: "North"})))
    assert len(cube) == 4 * 2 + 4
    assert [row for row in cube if row[0] in (3, 7)] == [
        (3, "North", None, None, 2, 1, Decimal("13.01")),
        (3, None, None, None, 1, 1, 12),
        (7, None, None, None, 3, 2, Decimal("25.01")),
    ]


def test_tip_metrics_include_only_valid_card_tips(spark):
    trips = [trip(tip_amount=tip) for tip in (0, 3, 500, -1, None)]
    trips += [
        trip(payment_type=2),
        trip(payment_type=None),
        trip(route=(2, 1), payment_type=2),
    ]
    assert rows(revenue.compare_payments(cleaned(spark, trips))) == [
        (1, 5, 1, 1, 0.5, 0.15),
        (2, 0, 1, 0, None, None),
    ]


def test_smoothing_finds_neighbours_by_shared_vertex_and_skips_malformed_rings(spark):
    # The last four geometries are intentionally malformed.
    malformed_rings = [
        [[1, 1]],
        make_square_ring(1, 0)[:-1],
        [["1", 1], *make_square_ring(1, 1)[1:]],
        [[True, 1]] * 4,
    ]
    valid_rings = [
        make_square_ring(0, 0),
        make_square_ring(1, 1),
        make_square_ring(0.5, 0.5, 9),
    ]
    shapes = make_zone_shapes(
        spark,
        *((zone, [[ring]]) for zone, ring in enumerate(valid_rings + malformed_rings)),
    )
    hourly_df = warehouse(
        spark, [stored(0, trips=5), stored(2, trips=7), stored(3, trips=100)]
    )
    expected = [(0, 5, 1, 2.5), (1, 0, 1, 2.5), (2, 7, 0, 7.0)]
    assert rows(maps.smooth_over_neighbours(hourly_df, shapes)) == expected


def test_density_deduplicates_polygons(spark):
    polygon = [make_square_ring(0, 0, 0.01)]
    degenerate_polygon = [[[0, 0], [1, 0], [2, 0], [0, 0]]]
    shapes = make_zone_shapes(
        spark,
        (1, [polygon, [make_square_ring(5, 0, 0.01)]]),
        (1, [polygon]),
        (2, [degenerate_polygon]),
    )
    area = 2 * 0.691**2
    assert rows(maps.measure_density(warehouse(spark, [stored(trips=10)]), shapes)) == [
        (1, pytest.approx(area, rel=1e-3), 10, pytest.approx(10 / area, rel=1e-3)),
        (2, 0, 0, None),
    ]


def test_frames_are_numbered_without_gaps_across_weeks(spark):
    hourly_rows = [
        stored(1, "1969-12-31"),
        stored(1, "2016-01-05", 4),
        stored(2, "2016-01-05"),
    ]
    frames = maps.build_frames(
        warehouse(spark, [*hourly_rows, stored(1, "2016-01-06 07:00")])
    )
    assert rows(frames, "frame_no", "intensity") == [(1, 1), (2, 0.25), (2, 1), (3, 1)]


def test_cells_with_five_trips_are_released_and_smaller_cells_are_rolled_up(spark):
    def make_trips(time, zone, count):
        return [trip(f"2016-{time}", route=(zone, 1))] * count

    trips = (
        make_trips("01-05 10:00", 1, 5)
        + make_trips("01-05 11:00", 1, 4)
        + make_trips("01-05 11:00", 2, 1)
    )
    trips += make_trips("01-06 01:00", 1, 3) + make_trips("01-06 02:00", 2, 2)
    trips += (
        make_trips("01-07 01:00", 1, 3)
        + make_trips("01-08 01:00", 9, 2)
        + make_trips("02-01 00:00", 1, 4)
    )
    zones = make_zone_lookup(spark, {1: "North", 2: "North"})
    assert rows(release.roll_up_small_cells(cleaned(spark, trips), zones)) == [
        ("borough_day", None, "North", at("2016-01-06"), 5),
        ("borough_hour", None, "North", at("2016-01-05 11:00"), 5),
        ("city_month", None, None, at("2016-01-01"), 5),
        ("withheld", None, None, None, 4),
        ("zone_hour", 1, "North", at("2016-01-05 10:00"), 5),
    ]
