"""Tests for streaming jobs with multiple micro-batches, out-of-order data and restarts."""

import os
import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    list_data_files,
    rows,
    table,
    trip,
    values,
    write_parquet_file,
)
from tripmill.schemas import RAW_TRIPS, TRIP_KEY
from tripmill.sources.tables import read_clean_trips, read_table
from tripmill.streaming.closing import FinalHourStream, MonthCloseStream
from tripmill.streaming.feed import TYPE_PREFIX, batch_counts, read_trip_stream
from tripmill.streaming.live import (
    SlidingDemandStream,
    SurgeAlertStream,
    ZoneHourStream,
)
from tripmill.streaming.spells import BusySpellStream
from tripmill.streaming.trips import (
    MAX_LISTED_HOURS,
    CleanTripStream,
    DistinctTripStream,
    stream_distinct_trips,
)


class StreamHarness:
    """Writes files to a source directory and processes them, starting a new query each time."""

    def __init__(self, job, folder: Path):
        self.job, self.folder, self.files = job, folder, 0

    def deliver(self, records):
        self.files += 1
        write_parquet_file(self.folder / f"{self.files}.parquet", records)
        return self.catch_up()

    def catch_up(self):
        query = self.job.start(read_trip_stream(self.job.spark, self.folder))
        query.awaitTermination()
        self.counts = list(batch_counts(query).values())
        return self.job.result()

    def stop_before_last_commit(self):
        """Simulate a crash between writing the last batch and committing it to the checkpoint."""
        commits_dir = Path(self.job.path, "checkpoint", "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed_for(spark, tmp_path):
    def make_harness(job_class, *lookups, **options):
        job = job_class(spark, *lookups, str(tmp_path / "job"), **options)
        return StreamHarness(job, tmp_path / "arrivals")

    return make_harness


def _deliver_out_of_order_with_restart(harness, data_dir):
    """Deliver the latest third of the pickups, then the rest shuffled, with a restart midway."""
    raw = pq.read_table(f"{data_dir}/raw_trips.parquet").sort_by("tpep_pickup_datetime")
    batch_size = raw.num_rows // 3
    shuffled_indices = random.Random(2).sample(range(2 * batch_size), 2 * batch_size)
    harness.deliver(raw.slice(2 * batch_size))
    harness.deliver(raw.take(shuffled_indices[:batch_size]))
    harness.stop_before_last_commit()
    harness.catch_up()
    harness.deliver([trip(seconds=1)])
    return harness.deliver(raw.take(shuffled_indices[batch_size:]))


def _assert_trips_deduplicated(result, trips):
    rows_by_key = defaultdict(set)
    for row in rows(trips, *result.columns):
        rows_by_key[row[: len(TRIP_KEY)]].add(row)
    actual = rows(result)
    assert [row[: len(TRIP_KEY)] for row in actual] == list(rows_by_key)
    assert all(row in rows_by_key[row[: len(TRIP_KEY)]] for row in actual)


def test_stream_deduplicates_trips(spark, data_dir):
    result = stream_distinct_trips(spark, data_dir)
    _assert_trips_deduplicated(result, read_clean_trips(spark, data_dir))


def test_deduplicates_trips_across_restarts(spark, feed_for, awkward_dir):
    result = _deliver_out_of_order_with_restart(
        feed_for(DistinctTripStream), awkward_dir
    )
    _assert_trips_deduplicated(result, read_clean_trips(spark, awkward_dir))


def test_deduplication_scans_full_months_when_batch_exceeds_hour_limit(feed_for):
    start = at("2016-01-01")
    trips = [
        trip(start + timedelta(hours=hour)) for hour in range(MAX_LISTED_HOURS + 1)
    ]
    harness = feed_for(DistinctTripStream)
    harness.deliver([trips[0], trips[-1]])
    assert harness.deliver(trips).count() == len(trips)


def test_cleaning_reports_batch_metrics_and_infers_month_from_path(feed_for):
    harness = feed_for(CleanTripStream)
    untagged = table([trip(), trip(fare_amount=0)]).drop_columns("source_month")
    paths = (
        "2016-07.parquet/a.parquet",
        "t_2016-08.parquet",
        "source_month=2016-09/a.parquet",
    )
    for path in (*paths, "12016-10.parquet"):
        write_parquet_file(harness.folder / path, untagged)
    assert values(harness.catch_up(), "source_month") == [
        "2016-07",
        "2016-08",
        "2016-09",
        None,
    ]
    assert [(batch["raw_rows"], batch["clean_rows"]) for batch in harness.counts] == [
        (8, 4)
    ]


def test_source_column_types_can_be_overridden(feed_for, setting):
    setting(TYPE_PREFIX + "passenger_count", "bigint")
    records = table(
        [trip(passenger_count=2)], {**RAW_TRIPS, "passenger_count": "bigint"}
    )
    result = feed_for(CleanTripStream).deliver(records)
    assert values(result, "passenger_count") == [2.0]


def test_file_with_old_modification_time_is_not_skipped(feed_for):
    harness = feed_for(CleanTripStream)
    harness.deliver([trip(vendorid=1)])
    write_parquet_file(harness.folder / "copied.parquet", [trip(vendorid=2)])
    os.utime(harness.folder / "copied.parquet", (10**9, 10**9))
    assert values(harness.catch_up(), "vendorid") == [1, 2]


@pytest.mark.parametrize("is_set", [True, False])
def test_state_has_one_partition_per_core_unless_configured(
    spark, feed_for, setting, is_set
):
    default_partitions = max(spark.sparkContext.defaultParallelism, 8)
    setting("spark.sql.shuffle.partitions", str(default_partitions + 3))
    if not is_set:
        spark.conf.unset("spark.sql.shuffle.partitions")
    harness = feed_for(ZoneHourStream)
    assert values(harness.deliver([trip()]), "trip_count") == [1]
    partitions = list(Path(harness.job.path, "checkpoint", "state", "0").glob("[0-9]*"))
    assert len(partitions) == default_partitions + 3 * is_set


def test_folders_per_month_stay_within_limit(feed_for, monkeypatch):
    monkeypatch.setattr("tripmill.streaming.feed.MAX_FOLDERS_PER_MONTH", 2)
    harness = feed_for(DistinctTripStream)
    for vendor_id in range(4):
        result = harness.deliver([trip(vendorid=0), trip(vendorid=vendor_id)])
        assert len(harness.job.trips.latest().folders["2016-01"]) <= 2
    assert values(result, "vendorid") == [0, 1, 2, 3]


def test_session_update_prunes_unrelated_month_partitions(feed_for):
    harness = feed_for(BusySpellStream)
    harness.deliver([trip("2016-03-10")])
    for file in list_data_files(harness.job.spells.folder.path):
        file.write_bytes(b"corrupted on purpose, so that reading it would fail")
    harness.deliver([trip("2016-12-10")])
    assert values(harness.job.spells.read(["2016-12"]), "trips") == [1]


def test_late_trips_trigger_and_retract_alerts_across_month_boundary(feed_for):
    harness = feed_for(SurgeAlertStream)
    assert rows(harness.deliver([trip("2016-02-01 03:10:00")] * 4)) == []
    assert rows(harness.deliver([trip("2016-02-01 03:59:00")])) == [
        (1, at("2016-02-01 03:00"), 5, 0)
    ]
    baseline_trips = [trip(f"2016-01-31 {hour}:00:00") for hour in range(10, 20)] * 3
    assert values(harness.deliver(baseline_trips[1:]), "prior_trips") == [29]
    assert rows(harness.deliver(baseline_trips[:1])) == []


def test_late_trip_merges_sessions_across_month_boundary(feed_for):
    harness = feed_for(BusySpellStream)
    times = ["2016-01-31 23:40:00", "2016-02-01 00:10:00", "2016-02-01 00:25:00.000001"]
    assert values(harness.deliver([trip(time) for time in times]), "trips") == [1, 1, 1]
    assert values(harness.deliver([trip("2016-01-31 23:55:00")]), "trips") == [1, 3]
    assert rows(harness.deliver([trip("2016-02-01 00:20:00")])) == [
        (1, at(times[0]), at(times[2]), 5)
    ]


def test_late_trips_do_not_reopen_closed_month(feed_for):
    harness = feed_for(MonthCloseStream)
    harness.deliver([trip(), trip("2071-06-03 10:00:00", file="2016-01")])
    harness.deliver([trip(file="2016-02")])
    harness.deliver([trip(file="2016-03"), trip("2016-02-29 10:00:00", file="2016-03")])
    harness.stop_before_last_commit()
    harness.catch_up()
    assert rows(harness.deliver([trip(file="2016-01")])) == [
        ("2016-01", 1, 2, 2),
        ("2016-02", 1, 1, 0),
        ("2071-06", 1, 1, 0),
    ]
    assert values(harness.job.late_trips.read(), "source_month") == [
        "2016-01",
        "2016-03",
    ]


def test_failure_between_table_writes_does_not_duplicate_late_trips(
    feed_for, monkeypatch
):
    def fail_publish(version):
        raise OSError("storage is away")

    harness = feed_for(MonthCloseStream)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage is away"
    ):
        patch.setattr(harness.job.figures, "publish", fail_publish)
        harness.deliver([trip(file="2016-03")])
    assert rows(harness.catch_up()) == [("2016-01", 1, 0, 1)]
    assert harness.job.late_trips.read().count() == 1


def test_final_hours_emit_once_and_future_timestamps_do_not_advance_watermark(feed_for):
    def deliver(*times, file="2016-01"):
        result = harness.deliver([trip(time, file=file) for time in times])
        return rows(result, "pickup_datetime", "trip_count")

    harness = feed_for(FinalHourStream, lateness="2 hours")
    hour_10_row = (at("2016-01-05 10:00"), 2)
    hour_13_row = (at("2016-01-05 13:00"), 2)
    assert (
        deliver("2016-01-05 10:10:00", "2016-02-20 09:00:00", "2071-06-03 10:00:00")
        == []
    )
    assert deliver("2016-01-05 10:50:00", "2016-01-05 13:00:00") == [hour_10_row]
    harness.stop_before_last_commit()
    harness.catch_up()
    assert deliver("2016-01-05 10:55:00", "2016-01-05 13:30:00") == [hour_10_row]
    assert harness.job.trips_by_state() == {"final": 2, "open": 2, "held": 2, "late": 1}
    early_row = (at("2016-02-20 09:00"), 1)
    assert deliver("2016-02-25 00:00:00", file="2016-02") == [
        hour_10_row,
        hour_13_row,
        early_row,
    ]


def test_final_hours_account_for_every_trip_in_one_scan(feed_for):
    harness = feed_for(FinalHourStream)
    times = ("2016-01-05 10:00", "2016-01-09 10:00", "2016-07-01 10:00")
    for name in ("trips_2016-01.parquet", "nameless.parquet"):
        write_parquet_file(
            harness.folder / name, table(map(trip, times)).drop_columns("source_month")
        )
    assert values(harness.catch_up(), "pickup_datetime") == [at(times[0])]
    assert harness.job.trips_by_state() == {
        "final": 1,
        "open": 1,
        "held": 1,
        "untagged": 3,
    }
    assert [batch["scanned_rows"] for batch in harness.counts] == [6]

    july_result = harness.deliver(
        [trip(times[2], fare_amount=10.01), trip("2016-07-09")]
    )
    assert rows(july_result, "trip_count", "avg_fare_amount")[-1] == (
        2,
        Decimal("10.01"),
    )
    assert harness.job.trips_by_state() == {"final": 4, "open": 1, "untagged": 3}
