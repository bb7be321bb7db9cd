"""Tests for the data quality audits against hand-computed expected results."""

import math
from decimal import Decimal

from tests.builders import (
    cleaned,
    make_df,
    rows,
    make_zone_shapes,
    stored,
    trip,
    warehouse,
    make_zone_lookup,
)
from tripmill.audits import coverage, distributions, meters, reissues, rejects, repeats
from tripmill.schemas import DROPOFF, TRIP_KEY

FAULTY_TRIPS = [
    trip(passenger_count=6, seconds=60),
    trip(seconds=10_800),
    trip(passenger_count=None),
    trip(passenger_count=7, fare_amount=500, route=(2, 1)),
    trip(seconds=59, route=(2, 1)),
]


def test_counts_total_and_first_failures_per_rule(spark):
    counts = rejects.count_rule_failures(make_df(spark, FAULTY_TRIPS)).drop(
        "source_month"
    )
    failures = {5: (1, 1), 6: (2, 1), 10: (1, 0), 14: (1, 1)}
    assert rows(counts) == [
        (rule, *failures.get(rule, (0, 0))) for rule in range(1, 16)
    ]


def test_row_failing_two_rule_categories_is_not_repairable(spark):
    assert rows(
        rejects.count_repairable_rows(make_df(spark, FAULTY_TRIPS)).drop("source_month")
    ) == [
        ("amounts", 1, 0, 0.0),
        ("distance", 0, 0, 0.0),
        ("passengers", 2, 1, 0.5),
        ("times", 1, 1, 0.5),
        ("zones", 0, 0, 0.0),
    ]


def test_zone_reject_rates_are_compared_to_citywide_rate_and_ties_use_first_rule(spark):
    losses = rejects.measure_zone_losses(
        make_df(spark, [*FAULTY_TRIPS, trip(route=(None, 1))])
    )
    assert rows(losses) == [
        (1, 3, 1, 5, 1 / 3, 1 / 3 / 0.6),
        (2, 2, 2, 6, 1.0, 1 / 0.6),
    ]


def test_stage_counts_distinguish_invalid_from_too_short_trips(spark):
    raw = make_df(spark, [*FAULTY_TRIPS, trip(file="2016-02", seconds=0)])
    expected = [("2016-01", 5, 3, 2, 1, 2.0), ("2016-02", 1, 0, 0, 0, None)]
    assert rows(rejects.count_stage_rows(raw)) == expected


def test_duration_bucket_boundaries(spark):
    raw = [trip(seconds=s) for s in (-1, 0, 59, 60, 10_799, 10_800, 10_801, 86_400)]
    buckets = rejects.bucket_durations(make_df(spark, [*raw, trip(**{DROPOFF: None})]))
    expected = [(-1, 1, 1), (0, 2, 3), (1, 1, 4), (179, 1, 5), (180, 1, 6), (181, 2, 8)]
    assert rows(buckets) == [
        ("2016-01", bucket, count, n / 8) for bucket, count, n in expected
    ]


def test_profile_counts_null_and_non_finite_values_separately_and_uses_lower_median(
    spark,
):
    fares = (None, math.nan, -math.inf, -2.0, 0.0, -0.0, 3.0, 4.0, 4.0)
    profile = distributions.profile_columns(
        make_df(spark, [trip(fare_amount=f) for f in fares])
    )
    assert ("2016-01", "fare_amount", 9, 1, 2, 1, 4, -2.0, 4.0, 0.0) in rows(profile)


def test_drift_is_ks_distance_from_previous_available_month(spark):
    fares_by_month = {"2016-01": (1, 2, 3, 3.001), "2016-03": (3.001, 9)}
    trips = [
        trip(file=month, fare_amount=fare)
        for month, fares in fares_by_month.items()
        for fare in fares
    ]
    assert rows(distributions.measure_drift(cleaned(spark, trips))) == [
        ("2016-03", measure, "2016-01", 2, 4, ks_distance)
        for measure, ks_distance in (
            ("duration", 0),
            ("fare_amount", 0.75),
            ("trip_distance", 0),
        )
    ]


def test_duplicates_report_separate_file_and_version_counts(spark):
    copies = [
        ("2016-02", 12),
        ("2016-02", 12),
        ("2016-02", 13),
        ("2016-01", 14),
        ("2016-01", 12),
    ]
    trips = [
        trip(vendorid=None, file=file, total_amount=total) for file, total in copies
    ]
    trips += [trip("2016-01-05 10:00:00.000001", vendorid=None), trip()]
    duplicates = repeats.find_duplicates(cleaned(spark, trips))
    assert rows(duplicates.drop(*TRIP_KEY)) == [(5, 2, "2016-01", 3)]


def test_voids_match_charges_one_to_one_by_amount(spark):
    raw = make_df(
        spark, [trip(total_amount=t) for t in (12, 12, -12, 20, -20, -20, -7, 9, -500)]
    )
    columns = ("amount", "charges", "voids", "cancelled", "unmatched_voids")
    expected = [(7, 0, 1, 0, 1), (12, 2, 1, 1, 0), (20, 1, 2, 1, 1)]
    assert rows(repeats.match_voids(raw), *columns) == expected


def test_corrected_revenue_uses_highest_non_voided_total_per_trip(spark):
    raw = [trip(total_amount=total) for total in (12, 12, 9, 20, 20, -20, -7)]
    raw += [trip(vendorid=2, total_amount=5), trip(route=(2, 1), total_amount=-3)]
    assert rows(repeats.correct_revenue(make_df(spark, raw))) == [
        ("2016-01", 1, 78, 41, 20, 17)
    ]


def test_reissued_records_are_compared_as_multisets(spark):
    old_trips = [trip(fare_amount=fare) for fare in (1, 2, 2, None)] + [
        trip(file="2016-02")
    ]
    new_trips = [trip(fare_amount=fare, tip_amount=9) for fare in (2, 3, None)]
    changes = reissues.compare_records(
        make_df(spark, old_trips), make_df(spark, new_trips)
    )
    assert rows(changes, "fare_amount", "old_rows", "new_rows", "change") == [
        (1, 1, 0, "removed"),
        (2, 2, 1, "recounted"),
        (3, 0, 1, "added"),
    ]


def test_reissue_is_held_when_row_trip_or_revenue_change_exceeds_threshold(spark):
    valid = trip(total_amount=100)
    invalid = trip(seconds=0)
    cases = [
        ([valid] * 9, "accept", None),
        ([valid] * 8, "hold", "rows down, trips down, revenue down"),
        ([trip(total_amount=1)] * 10, "hold", "revenue down"),
        ([valid] * 10 + [invalid] * 90, "hold", "rows up"),
        ([invalid] * 10, "hold", "no clean trips"),
        ([valid], "new", None),
    ]

    def make_batch(files):
        tagged = (
            row | {"source_month": f"2016-0{n}"}
            for n, f in enumerate(files, 1)
            for row in f
        )
        return make_df(spark, tagged)

    verdicts = reissues.judge_reissue(
        make_batch([[valid] * 10] * 5), make_batch(c[0] for c in cases)
    )
    assert [row[-2:] for row in rows(verdicts)] == [case[1:] for case in cases]


def test_dropped_and_all_null_columns_are_reported_as_lost(spark):
    new_df = make_df(spark, [trip(passenger_count=None, extra=1.0)]).drop("tip_amount")
    changes = reissues.compare_columns(make_df(spark, [trip(), trip()]), new_df)
    assert rows(changes.filter("change != 'none'").drop("source_month")) == [
        ("extra", 0, 1, "gained"),
        ("passenger_count", 2, 0, "lost"),
        ("tip_amount", 2, 0, "lost"),
    ]


def test_totals_are_checked_to_the_cent(spark):
    raw = make_df(
        spark,
        [trip(total_amount=t) for t in (12.004, 12.005, 11.97, None, math.nan, 1e9)],
    )
    assert rows(meters.check_totals(raw)) == [
        ("2016-01", 1, 6, 3, 1, 1, Decimal("-0.02"))
    ]


def test_flags_are_case_insensitive_and_unknown_values_are_undocumented(spark):
    raw = make_df(
        spark, [trip(store_and_fwd_flag=flag) for flag in ("Y", " y ", "", None)]
    )
    flags = meters.count_codes(raw).filter("column_name = 'store_and_fwd_flag'")
    expected = [("missing", 1, 0.25), ("sent later", 2, 0.5), ("undocumented", 1, 0.25)]
    assert rows(flags, "meaning", "row_count", "share") == expected


def test_reconciliation_counts_matching_differing_missing_and_surplus_zone_hours(spark):
    trips = cleaned(spark, [trip(route=(zone, 1)) for zone in (1, 1, 2, 3)])
    hours = [
        stored(1),
        stored(1),
        stored(2, trips=5),
        stored(4),
        stored(None),
        stored(time=None),
    ]
    reconciliation = coverage.reconcile_months(trips, warehouse(spark, hours))
    assert rows(reconciliation) == [("2016-01", 5, 1, 1, 1, 1, 1)]


def test_rounding_errors_cancel_in_net_but_not_gross_error(spark):
    trips = [trip(seconds=150, fare_amount=fare) for fare in (10, 10.01)]
    trips += [trip(seconds=210, route=(2, 1))] * 2
    assert rows(
        coverage.measure_rounding_error(cleaned(spark, trips)).drop("source_month")
    ) == [
        ("fare_amount", Decimal("40.01"), Decimal("0.01"), Decimal("0.01"), 1),
        ("trip_distance", 10, 0, 0, 0),
        ("trip_duration_minutes", 12, 0, 2, 2),
    ]


def test_out_of_month_trips_are_lost_only_if_early_and_pickup_month_has_a_file(spark):
    raw = [trip("2016-02-01", file="2016-01")] * 2 + [trip("2016-02-01")]
    raw += [
        trip("2016-01-31 23:59:59", file="2016-02"),
        trip("2016-03-01", file="2016-02"),
    ]
    assert rows(coverage.find_strays(make_df(spark, raw))) == [
        ("2016-01", "2016-02", "early", 2, 1, 1, True),
        ("2016-02", "2016-01", "late", 1, 1, 0, False),
        ("2016-02", "2016-03", "early", 1, 1, 0, False),
    ]


def test_zone_missing_from_lookup_or_shapes_is_unmapped(spark):
    trips = cleaned(spark, [trip(route=route) for route in ((1, 2), (3, 3), (4, 3))])
    zones = make_zone_lookup(spark, {1: None, 2: None, 5: None})
    assert rows(
        coverage.find_unmapped_zones(
            trips, zones, make_zone_shapes(spark, (1, []), (3, []))
        )
    ) == [
        (2, True, False, 0, 1),
        (3, False, True, 1, 2),
        (4, False, False, 1, 0),
    ]
