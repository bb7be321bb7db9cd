"""Tests for cleaning rule edge cases and schema drift in source files."""

import math
from datetime import timezone

import pyarrow as pa
import pytest

from tests.builders import at, cleaned, make_df, rows, trip, values
from tripmill.operators.cleaning import CLEAN_TRIPS, is_speeding, rejected_trips
from tripmill.operators.deliveries import conform_schema
from tripmill.operators.zone_hours import to_warehouse_types, zone_hours
from tripmill.schemas import DROPOFF, PICKUP

VALID_CASES = [
    (trip(), 10.0),
    (trip(passenger_count=6), 10.0),
    (trip(trip_distance=99.99), 10.0),
    (trip(fare_amount=0.01), 10.0),
    (trip(route=(999, -1), vendorid=None), 10.0),
    (trip(seconds=60), 1.0),
    (trip(seconds=61), 1.02),
    (trip(seconds=10_800), 180.0),
    (trip(seconds=10_800.9), 180.0),
    (trip("2016-01-05 10:00:00.900", seconds=59.2), 1.0),
    (trip("2016-03-13 01:30:00", seconds=7200), 120.0),
    (trip("2002-12-31 23:50:00", seconds=900, file="2016-01"), 15.0),
]
REJECTED_CASES = [
    (trip() | {PICKUP: None}, [1, 13, 14, 15]),
    (trip() | {DROPOFF: None}, [2, 13, 14, 15]),
    (trip(route=(None, 2)), [3]),
    (trip(route=(1, None)), [4]),
    (trip(passenger_count=None), [5, 6]),
    (trip(passenger_count=0), [5]),
    (trip(passenger_count=7), [6]),
    (trip(passenger_count=math.nan), [6]),
    (trip(trip_distance=None), [7, 8]),
    (trip(trip_distance=0), [7]),
    (trip(trip_distance=100), [8]),
    (trip(trip_distance=math.nan), [8]),
    (trip(fare_amount=-5), [9]),
    (trip(fare_amount=500), [10]),
    (trip(total_amount=0), [11]),
    (trip(total_amount=500), [12]),
    (trip(total_amount=None), [11, 12]),
    (trip(seconds=0), [13, 14]),
    (trip(seconds=-600), [13, 14]),
    (trip(seconds=59), [14]),
    (trip(seconds=59.9), [14]),
    (trip("1969-12-31 23:59:59.500", seconds=59.9), [14]),
    (trip(seconds=10_801), [15]),
]


def _with_case_ids(cases):
    return [row | {"payment_type": case_id} for case_id, (row, _) in enumerate(cases)]


def test_valid_rows_get_duration_and_rejected_rows_list_failed_rules(spark):
    raw = _with_case_ids(VALID_CASES + REJECTED_CASES)
    expected = list(enumerate(outcome for _, outcome in VALID_CASES + REJECTED_CASES))
    valid = rows(cleaned(spark, raw), "payment_type", "trip_duration_minutes")
    rejected = rows(rejected_trips(make_df(spark, raw)), "payment_type", "failed_rules")
    assert (valid, rejected) == (
        expected[: len(VALID_CASES)],
        expected[len(VALID_CASES) :],
    )


def test_cleaned_trips_match_declared_schema(spark):
    assert cleaned(spark, [trip()]).dtypes == list(CLEAN_TRIPS.items())


@pytest.mark.parametrize(
    ("miles", "seconds", "speeding"),
    [(2.2, 99, False), (2.21, 99, True), (100 / 45, 100, True), (60 / 45, 60, False)],
)
def test_is_speeding_compares_distances_as_decimals(spark, miles, seconds, speeding):
    trips = cleaned(spark, [trip(seconds=seconds, trip_distance=miles)])
    assert rows(trips.select(is_speeding())) == [(speeding,)]


def test_avg_duration_rounds_half_up_to_hundredths_then_half_even_to_minutes(spark):
    durations_by_zone = {1: [150], 2: [210], 3: [60, 63], 4: [209, 210, 210, 210, 210]}
    raw = [
        trip(seconds=s, route=(zone, 1))
        for zone, durations in durations_by_zone.items()
        for s in durations
    ]
    aggregates = zone_hours(cleaned(spark, raw))
    avg_minutes = rows(aggregates, "zone_id", "avg_trip_duration")
    assert avg_minutes == [(1, 2.5), (2, 3.5), (3, 1.03), (4, 3.5)]
    assert values(to_warehouse_types(aggregates), "avg_trip_duration") == [1, 2, 4, 4]


def test_conform_schema_normalizes_case_and_types_and_preserves_unknown_columns(spark):
    utc_pickup = at("2016-03-13 02:30:00").replace(tzinfo=timezone.utc)
    raw_df = spark.createDataFrame(
        pa.table(
            {
                "PULocationID": pa.array([7], pa.int32()),
                PICKUP: [utc_pickup],
                "Odd.Name": [1],
            }
        )
    )
    result = conform_schema(raw_df)
    assert result.dtypes == [
        ("pulocationid", "bigint"),
        (PICKUP, "timestamp_ntz"),
        ("Odd.Name", "bigint"),
    ]
    assert rows(result) == [(7, at("2016-03-13 02:30:00"), 1)]
