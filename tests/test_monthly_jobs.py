"""Tests for the data written by the ingest, transform, aggregate, load and maintenance jobs."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    at,
    cleaned,
    list_data_files,
    make_df,
    rows,
    stored,
    trip,
    values,
    write_parquet_file,
)
from tripmill.errors import MissingInputError, VerificationError
from tripmill.plans import lookups
from tripmill.plans.aggregate import aggregate_months, build_layers
from tripmill.plans.ingest import ingest_months
from tripmill.plans.load import load_months, load_months_by_source
from tripmill.plans.maintenance import compact_hours, refresh_months, write_compacted
from tripmill.plans.status import month_status
from tripmill.plans.transform import quarantine_months, transform_months
from tripmill.schemas import RAW_TRIPS, WAREHOUSE_HOURS, ZONE_HOURS, ZONES

MONTHS = ["2016-01", "2016-02", "2016-03"]
# Each source file has a trip dated in every month, plus one with a bad timestamp (2001).
TRIPS_WITH_OUT_OF_MONTH_DATES = [
    trip(f"{pickup_month}-10 08:00:00", file=source_month, route=(zone, 1))
    for zone, source_month in enumerate(MONTHS)
    for pickup_month in [*MONTHS, "2001-01"]
]


def test_ingest_fetches_missing_or_undersized_files_and_reports_failures(
    lake, tmp_path
):
    trips = [trip(at("2016-01-01") + timedelta(seconds=n * n)) for n in range(3000)]
    write_parquet_file(lake.landing.month_path("2016-01"), trips)
    write_parquet_file(lake.landing.month_path("2016-02"), [trip()])
    for month, records in (
        ("2016-02", trips),
        ("2016-03", [trip()]),
        ("2016-05", trips),
    ):
        write_parquet_file(tmp_path / f"published_{month}.parquet", records)
    months = [*MONTHS, "2016-04", "2016-05"]
    report_df = ingest_months(
        lake.landing, months, f"{tmp_path}/published_{{month}}.parquet", 20_000
    )
    assert rows(report_df.drop("stored_bytes")) == [
        ("2016-01", "valid", "skipped", 0),
        ("2016-02", "undersized", "fetched", 1),
        ("2016-03", "missing", "failed", 2),
        ("2016-04", "missing", "failed", 2),
        ("2016-05", "missing", "fetched", 1),
    ]
    assert lake.landing.read(["2016-02", "2016-05"]).count() == 6000
    source_bytes = (tmp_path / "published_2016-05.parquet").stat().st_size
    assert (
        rows(report_df)[-1][-1] == lake.landing.size("2016-05.parquet") == source_bytes
    )


def test_transform_reports_counts_and_preserves_unknown_columns(spark, lake):
    raw_df = make_df(spark, [trip(), trip(), trip(seconds=5), trip(file="2016-02")])
    raw_df = raw_df.drop("extra").withColumnRenamed("airport_fee", "Airport_fee")
    for _ in range(2):
        counts = transform_months(
            lake, raw_df.withColumn("colour", lit("red")), ["2016-01"]
        )
        assert counts == {"2016-01": {"raw_rows": 3, "clean_rows": 2}}
        assert values(lake.cleaned.read(), "colour") == ["red", "red"]
    assert "airport_fee" not in map(str.lower, lake.cleaned.read().columns)


def test_stages_fail_on_missing_input(spark, lake):
    with pytest.raises(MissingInputError, match="trip_distance"):
        transform_months(lake, make_df(spark, [trip()]).drop("trip_distance"))
    for stage in (aggregate_months, load_months, load_months_by_source):
        with pytest.raises(MissingInputError, match="2016-01"):
            stage(lake, ["2016-01"])


def test_rerun_overwrites_quarantine_partition(spark, lake):
    quarantine_months(
        lake, make_df(spark, [trip(seconds=5), trip(file="2016-02", fare_amount=0)])
    )
    assert lake.quarantine.read().columns == [*RAW_TRIPS, "failed_rules"]
    quarantine_months(lake, make_df(spark, [trip()]))
    assert rows(lake.quarantine.read(), "source_month", "failed_rules") == [
        ("2016-02", [9])
    ]


@pytest.mark.parametrize("open_writers", ["0", "4"])
def test_each_aggregated_month_is_one_sorted_file(spark, lake, setting, open_writers):
    setting("spark.sql.maxConcurrentOutputFileWriters", open_writers)
    rng = random.Random(5)
    hours = [
        at("2016-01-01") + timedelta(hours=rng.randrange(8784)) for _ in range(2000)
    ]
    raw_df = make_df(spark, [trip(hour, route=(rng.randrange(9), 1)) for hour in hours])
    counts_by_month = build_layers(lake, raw_df.repartition(5))
    assert len(counts_by_month) == 12
    for month, counts in counts_by_month.items():
        (file,) = list_data_files(lake.aggregated.month_path(month))
        columns = pq.ParquetFile(file).read().to_pydict()
        keys = list(zip(columns["pickup_datetime"], columns["zone_id"], strict=True))
        assert keys == sorted(set(keys))
        assert counts["aggregate_rows"] == len(keys)
        assert counts["raw_rows"] == counts["clean_rows"] == sum(columns["trip_count"])


def test_reissue_overwrites_only_affected_partitions_in_both_layers(spark, lake):
    build_layers(lake, make_df(spark, TRIPS_WITH_OUT_OF_MONTH_DATES))
    layers = (lake.cleaned, lake.aggregated)
    january_files = [list_data_files(layer.month_path("2016-01")) for layer in layers]
    reissue = [
        trip(file="2016-02", booking_fee=1.5),
        trip(file="2016-03", passenger_count=None),
    ]
    build_layers(lake, make_df(spark, reissue, {**RAW_TRIPS, "booking_fee": "double"}))
    for layer, files in zip(layers, january_files, strict=True):
        assert layer.row_counts(MONTHS) == {"2016-01": 4, "2016-02": 1, "2016-03": 0}
        assert list_data_files(layer.month_path("2016-01")) == files
    assert values(lake.cleaned.read(), "booking_fee") == [1.5, None, None, None, None]


@pytest.mark.parametrize(
    "calls",
    [
        [MONTHS],
        [MONTHS[::-1]],
        [["2016-02", "2016-01", "2016-03"]],
        [MONTHS, *[["2016-01"]] * 2],
    ],
)
def test_batch_load_matches_sequential_monthly_delete_and_insert(spark, lake, calls):
    build_layers(lake, make_df(spark, TRIPS_WITH_OUT_OF_MONTH_DATES))
    existing = [
        stored(7, "2016-02-02"),
        stored(7, "2016-02-02"),
        stored(8, "2015-02-02"),
    ]
    lake.warehouse.write(make_df(spark, [*existing, stored(9, None)], WAREHOUSE_HOURS))
    expected = [(7, "2016-02"), (7, "2016-02"), (8, "2015-02"), (9, "undated")]
    for months in calls:
        counts = {}
        for month in months:
            retained = [row for row in expected if row[1] != month]
            counts[month] = {
                "deleted_rows": len(expected) - len(retained),
                "verified_rows": 1,
            }
            expected = retained + [
                (MONTHS.index(month), pickup_month)
                for pickup_month in [*MONTHS, "2001-01"]
            ]
        assert load_months(lake, months) == counts
    assert rows(
        lake.warehouse.read().select("zone_id", lake.warehouse.month)
    ) == sorted(expected)


def test_load_fails_on_trip_count_overflow(spark, lake):
    record = dict(
        zip(ZONE_HOURS, ("2016-01", 1, at("2016-01-01"), 2**31, 1, 1, 1), strict=True)
    )
    lake.aggregated.replace(make_df(spark, [record], ZONE_HOURS), ["2016-01"])
    with pytest.raises(Exception, match="trip_count does not fit int"):
        load_months(lake, ["2016-01"])
    assert lake.warehouse.latest().number == 0


def test_load_by_source_is_idempotent_and_order_independent(spark, lake):
    build_layers(lake, make_df(spark, TRIPS_WITH_OUT_OF_MONTH_DATES))
    for month in ["2016-02", "2016-03", "2016-01", "2016-02"]:
        load_months_by_source(lake, [month])
    key = ("source_month", "zone_id", "pickup_datetime")
    assert rows(lake.warehouse_by_source.read(), *key) == rows(
        lake.aggregated.read(), *key
    )


def test_load_is_not_published_on_row_count_mismatch(spark, lake, monkeypatch):
    build_layers(lake, make_df(spark, TRIPS_WITH_OUT_OF_MONTH_DATES))
    monkeypatch.setattr(lake.aggregated, "row_counts", lambda months: {"2016-01": 5})
    with pytest.raises(VerificationError):
        load_months_by_source(lake, ["2016-01"])
    assert lake.warehouse_by_source.read().isEmpty()


def test_status_reports_next_stage_for_each_month(spark, lake):
    assert rows(month_status(lake)) == []
    build_layers(lake, make_df(spark, [trip(f"{month}-05") for month in MONTHS]))
    load_months(lake, ["2016-01"])
    transform_months(lake, make_df(spark, [trip("2016-03-05")] * 2))
    write_parquet_file(lake.landing.month_path("2016-04"), [trip()])
    assert rows(month_status(lake).drop("landed_bytes")) == [
        ("2016-01", 1, 1, 1, None),
        ("2016-02", 1, 1, 0, "load"),
        ("2016-03", 2, 1, 0, "aggregate"),
        ("2016-04", None, None, 0, "transform"),
    ]


def test_refresh_includes_out_of_month_trips_and_preserves_other_partitions(
    spark, lake
):
    warehouse = lake.warehouse
    existing = [
        stored(9, "2016-02-02"),
        stored(9, "2016-03-02"),
        stored(9, "2016-04-02"),
    ]
    warehouse.write(make_df(spark, existing, WAREHOUSE_HOURS))
    march_partition = warehouse.latest().folders["2016-03"]
    for months in (["2016-02"], ["2016-02", "2016-04"]):
        refresh_months(warehouse, cleaned(spark, TRIPS_WITH_OUT_OF_MONTH_DATES), months)
    assert values(warehouse.read(["2016-02"]), "zone_id") == [0, 1, 2]
    assert warehouse.latest().months == ["2016-02", "2016-03"]
    assert warehouse.latest().folders["2016-03"] == march_partition


def test_compaction_quarantines_invalid_rows(spark, lake):
    invalid_rows = [
        stored(None),
        stored(2, None),
        stored(3, trips=0),
        stored(4, trips=None),
    ]
    valid_rows = [
        stored(fare="10"),
        stored(fare="10"),
        stored(trips=3, fare="10.02", minutes=12),
    ]
    write_compacted(lake, make_df(spark, invalid_rows + valid_rows, WAREHOUSE_HOURS))
    merged = stored(trips=4, fare="10.02", minutes=12)
    assert rows(lake.compacted.read()) == [(*merged.values(), 2)]
    assert values(lake.unusable.read(), "zone_id") == [2, 3, 4, None]


def test_compaction_is_exact_when_totals_exceed_long_range(spark):
    max_int = 2**31 - 1
    records = [
        stored(trips=max_int, fare=f"99999999.9{n}", minutes=max_int - n)
        for n in (0, 1)
    ]
    merged = stored(trips=2 * max_int, fare="99999999.91", minutes=max_int - 1)
    assert rows(compact_hours(make_df(spark, records, WAREHOUSE_HOURS))) == [
        (*merged.values(), 2)
    ]


def test_time_range_lookup_prunes_partitions(spark, lake):
    lake.warehouse.write(
        make_df(spark, [stored(1, f"{m}-01") for m in MONTHS], WAREHOUSE_HOURS)
    )
    df = lookups.filter_by_time_range(
        lake.warehouse, datetime(2016, 2, 1), datetime(2016, 3, 1)
    )
    assert values(df, "pickup_datetime") == [at("2016-02-01")]
    assert [Path(file).parent.name for file in df.inputFiles()] == [
        "stored_month=2016-02"
    ]


@pytest.mark.parametrize("airports", [2, 1500])
def test_service_zone_lookup_handles_small_and_large_zone_sets(spark, lake, airports):
    lake.warehouse.write(
        make_df(spark, [stored(1, None), stored(1), stored(-1)], WAREHOUSE_HOURS)
    )
    zones_df = make_df(
        spark, [{"zone_id": n, "service_zone": "Air"} for n in range(airports)], ZONES
    )
    assert values(
        lookups.filter_by_service_zone(lake.warehouse, zones_df, "Air"), "zone_id"
    ) == [1, 1]
