"""Tests for the mobility reports, using hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import at, cleaned, rows, trip, make_zone_lookup
from tripmill.estimates.sketches import find_busiest_routes
from tripmill.mobility import pooling, routes, series, waits


def test_daily_series_fills_missing_dates_and_computes_7_day_average(spark):
    trips = [trip("2016-01-01")] * 7 + [trip("2015-12-31 23:59:59"), trip(route=(9, 1))]
    days = rows(
        series.fill_daily_series(
            cleaned(spark, trips), make_zone_lookup(spark, {1: None})
        )
    )
    assert len(days) == 366
    assert [days[index][1:] for index in (0, 6, 7)] == [
        (date(2016, 1, 1), 7, 7.0, 7),
        (date(2016, 1, 7), 0, 1.0, 7),
        (date(2016, 1, 8), 0, 0.0, 7),
    ]


def test_hourly_context_uses_24_hour_window_and_168_hour_lag(spark):
    times = ("05 10:00", "05 10:59", "06 09:00", "06 10:00", "12 10:00", "12 11:00")
    context_df = series.add_hourly_context(
        cleaned(spark, [trip(f"2016-01-{t}") for t in times])
    )
    expected = [(2, 2, 0), (1, 3, 0), (1, 2, 0), (1, 1, 2), (1, 2, 0)]
    assert [row[2:] for row in rows(context_df)] == expected


def test_running_flow_balance_resets_at_midnight(spark):
    trips = [trip("2016-01-05 22:00")] * 2
    trips += [trip(f"2016-01-05 23:{minute}", route=(2, 1)) for minute in (49, 50)]
    assert rows(series.balance_flows(cleaned(spark, trips)).filter("zone_id = 1")) == [
        (1, at("2016-01-05 22:00"), 2, 0, -2, -2),
        (1, at("2016-01-05 23:00"), 0, 1, 1, -1),
        (1, at("2016-01-06 00:00"), 0, 1, 1, 1),
    ]


def test_destination_ranking_breaks_ties_by_lowest_zone_id(spark):
    trips_df = cleaned(
        spark, [trip(route=(1, zone)) for zone in (9, 9, 9, 5, 4, 3, 2, 1)]
    )
    ranked = rows(
        routes.rank_destinations(trips_df, make_zone_lookup(spark, {4: None}))
    )
    assert [ranked[0], *ranked[4:]] == [
        (1, 1, 9, None, 3, 3 / 8),
        (1, 5, 4, "Zone 4", 1, 1 / 8),
    ]


def test_route_percentiles_are_not_interpolated(spark):
    trips = [
        trip(seconds=100 * n, fare_amount=10 + (11 - n) / 10_000) for n in range(1, 11)
    ]
    assert rows(routes.time_routes(cleaned(spark, trips))) == [
        (1, 2, 10, 500, 900, 10.0005)
    ]


def test_plausible_speed_threshold_includes_80_mph(spark):
    trips = [trip(seconds=900, trip_distance=miles) for miles in (20, 20.01)]
    trips.append(trip("2016-01-06 11:00", 2700, trip_distance=20))
    assert rows(routes.measure_speeds(cleaned(spark, trips))) == [
        (1, 10, 1, 1, 80, 2),
        (1, 11, 1, 0, pytest.approx(80 / 3), pytest.approx(2 / 3)),
    ]


def test_fare_outliers_exclude_upper_fence_value_and_low_volume_routes(spark):
    fares = [10, 10, 10, 11, 11, 12, 12, 12, 18, 18.01]
    trips = [trip(fare_amount=fare) for fare in fares]
    trips += [trip(route=(2, 1), fare_amount=fare) for fare in [10] * 8 + [400]]
    outliers_df = routes.find_fare_outliers(cleaned(spark, trips))
    assert rows(outliers_df, "fare", "upper_fence", "route_trips") == [
        (Decimal("18.01"), 18, 10)
    ]


def test_pooling_limits_of_300_seconds_and_six_passengers_are_inclusive(spark):
    passengers = {"10:00:00": 2, "10:05:00": 4, "10:10:00.000001": 1, "10:11:00": 6}
    trips = [
        trip(f"2016-01-05 {time}", passenger_count=n) for time, n in passengers.items()
    ]
    pairs_df = pooling.count_pooling_pairs(cleaned(spark, [*trips, trip(route=(2, 1))]))
    assert rows(pairs_df) == [(1, 2, 4, 1, 2)]


def test_wait_times_include_dropoffs_from_any_year(spark):
    arrivals = [
        trip(time)
        for time in ("2016-12-31 23:45", "2016-12-31 23:51", "2017-01-01 02:00")
    ]
    departures = [
        trip(time, route=(2, 3)) for time in ("2017-01-01 00:01", "2017-01-01 05:00")
    ]
    trips_df = cleaned(spark, arrivals + departures)
    assert rows(waits.measure_waits(trips_df)) == [
        (2, 0, 1, 0, 0, 0),
        (2, 2, 1, 0, 10_200, 10_200),
        (2, 23, 1, 0, 360, 360),
        (3, 0, 1, 1, None, None),
        (3, 5, 1, 1, None, None),
    ]
    assert rows(waits.measure_waits(trips_df, patience_hours=2))[1] == (
        2,
        2,
        1,
        1,
        None,
        None,
    )


def test_busiest_routes_threshold_includes_half_percent_share(spark):
    trips = [trip()] * 397 + [trip(route=(2, 1))] * 2 + [trip(route=(2, 2))]
    assert rows(find_busiest_routes(cleaned(spark, trips))) == [
        (1, 2, 397, 400),
        (2, 1, 2, 400),
    ]
