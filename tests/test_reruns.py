"""End-to-end tests for reruns, reissues and replays, from the CLI to the dashboard's tables."""

import pytest

from tests.builders import (
    at,
    list_data_files,
    rows,
    stored,
    table,
    trip,
    values,
    warehouse,
    write_parquet_file,
)
from tripmill import cli, reports
from tripmill.plans import lookups, reissue, replay
from tripmill.plans.status import month_status
from tripmill.sources.lake import ROOT_SETTING


class SimulatedCrash(BaseException):
    """Raised to simulate abrupt process termination."""


def die(*arguments):
    raise SimulatedCrash


@pytest.fixture
def run(lake, setting):
    """Return a CLI runner for a lake whose March file has five valid trips, one out of month."""
    setting(ROOT_SETTING, lake.root)
    setting(cli.MIN_FILE_BYTES_SETTING, "1000")
    march_trips = [trip("2016-03-10")] * 4 + [trip("2016-02-29 23:00")]
    march_trips += [
        trip("2016-03-10", passenger_count=None, fare_amount=fare) for fare in (20, 0)
    ]
    write_parquet_file(lake.landing.month_path("2016-03"), march_trips)
    write_parquet_file(
        lake.landing.month_path("2016-04"), [trip("2016-04-10"), trip(seconds=0)]
    )
    write_parquet_file(lake.reissued.month_path("2016-03"), [trip("2016-03-10")] * 3)

    def run_commands(*commands):
        for command in commands:
            assert cli.main(command.split()) == 0, command

    return run_commands


def get_next_stages(lake):
    return dict(rows(month_status(lake), "source_month", "next_stage"))


def test_backfill_is_idempotent(spark, lake, run):
    existing_rows = [stored(7, "2016-02-01", 50), stored(7, "2016-03-01", 60)]
    lake.warehouse.write(warehouse(spark, existing_rows))
    for _ in range(3):
        run("backfill 2016-03")
        assert values(reports.warehouse(lake), "trip_count") == [1, 4, 50]
    for command in ("load 2016-03 --by-date", "refresh 2016-03", "upsert"):
        assert cli.main(command.split()) == 1


def test_time_range_lookup_finds_out_of_month_trips_and_prunes_files(lake, run):
    run("backfill 2016-03 2016-04")
    february_df = lookups.filter_by_time_range(
        lake.served, at("2016-02-01"), at("2016-03-01")
    )
    assert values(february_df, "pickup_datetime") == [at("2016-02-29 23:00")]
    assert len(february_df.inputFiles()) == 1


def test_reissue_propagates_to_warehouse_and_persists_after_backfill(lake, run):
    run("backfill 2016-03 2016-04")
    april_partition = lake.served.latest().folders["2016-04"]
    run("reissue 2016-03")
    assert get_next_stages(lake) == {"2016-03": "load", "2016-04": None}
    run("load")
    assert get_next_stages(lake) == {"2016-03": None, "2016-04": None}
    assert lake.served.latest().folders["2016-04"] == april_partition

    run("backfill 2016-03 2016-04")
    assert reports.raw(lake).count() == 5 and reports.trips(lake).count() == 4
    assert values(reports.aggregated(lake), "trip_count") == [1, 3]
    assert values(reports.warehouse(lake), "trip_count") == [1, 3]


def test_interrupted_reissue_stays_pending_and_rejected_reissue_is_noop(
    lake, run, monkeypatch
):
    run("backfill 2016-03 2016-04")
    write_parquet_file(
        lake.reissued.month_path("2016-04"), table([trip()]).drop_columns("fare_amount")
    )
    assert cli.main(["reissue", "2016-04"]) == 1
    monkeypatch.setattr(reissue, "build_layers", die)
    with pytest.raises(SimulatedCrash):
        run("reissue 2016-03")
    assert get_next_stages(lake) == {"2016-03": "transform", "2016-04": None}


@pytest.mark.parametrize("stopped", [False, True])
def test_replay_moves_each_repairable_trip_exactly_once(
    lake, run, monkeypatch, stopped
):
    run("backfill 2016-03 2016-04", "quarantine 2016-03 2016-04")
    april_files = {
        file for file in list_data_files(lake.root) if "2016-04" in str(file)
    }
    if stopped:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(replay, "aggregate_months", die)
            run("replay")
    run("replay", "replay")

    assert rows(replay.repaired_trips(lake), "passenger_count", "fare_amount") == [
        (1, 20)
    ]
    assert (lake.cleaned.read().count(), lake.quarantine.read().count()) == (7, 2)
    assert rows(reports.aggregated(lake), "trip_count", "avg_fare_amount")[-1] == (
        5,
        12,
    )
    assert get_next_stages(lake) == {"2016-03": "load", "2016-04": None}
    assert april_files <= list_data_files(lake.root)

    run("transform 2016-03")
    assert (lake.cleaned.read().count(), lake.quarantine.read().count()) == (6, 3)
