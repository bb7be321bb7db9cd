"""Tests for backfill failure handling, crash recovery and concurrent runs."""

from collections import Counter
from functools import partial

import pytest

from tests.builders import rows, table, trip, values, write_parquet_file
from tripmill.errors import ConcurrentRunError
from tripmill.plans import backfill as backfill_module
from tripmill.plans.backfill import Backfill
from tripmill.plans.runs import RunLock

MONTHS = ["2016-01", "2016-02", "2016-03"]


class SimulatedCrash(BaseException):
    """Raised to simulate the process being killed."""


@pytest.fixture(autouse=True)
def landed_files(lake):
    """Land one on-time and one late-arriving trip per month; the late one exposes double loads."""
    for zone, month in enumerate(MONTHS):
        trips = [
            trip(f"{pickup_month}-10 08:00:00", route=(zone, 1))
            for pickup_month in (month, "2015-12")
        ]
        write_parquet_file(lake.landing.month_path(month), trips)


@pytest.mark.parametrize(("by_source", "verified"), [(False, 1), (True, 2)])
def test_failures_are_isolated_per_month(lake, by_source, verified):
    write_parquet_file(
        lake.landing.month_path("2016-02"), table([trip()]).drop_columns("fare_amount")
    )
    backfill = Backfill(
        lake, lake.landing.read, lambda months: MONTHS, by_source=by_source
    )
    assert rows(backfill.run([*MONTHS, "2016-04"])) == [
        ("2016-01", "loaded", 2, 2, 2, 0, verified),
        ("2016-02", "failed", None, None, None, None, None),
        ("2016-03", "loaded", 2, 2, 2, 0, verified),
        ("2016-04", "failed", None, None, None, None, None),
    ]
    assert lake.cleaned.months() == lake.aggregated.months() == ["2016-01", "2016-03"]
    assert values(lake.served.read(), "zone_id") == [0, 0, 2, 2]


@pytest.mark.parametrize(("failures", "status"), [(1, "loaded"), (2, "failed")])
def test_failed_stage_is_retried_once(lake, failures, status):
    attempts = []

    def read_raw(months):
        attempts.append(months)
        if len(attempts) <= failures:
            raise OSError("storage is away")
        return lake.landing.read(months)

    assert values(Backfill(lake, read_raw).run(["2016-01"]), "status") == [status]
    assert len(attempts) == 2


@pytest.mark.parametrize(
    "stage", ["transform_months", "aggregate_months", "load_months"]
)
@pytest.mark.parametrize("moment", ["before", "after"])
def test_resumed_run_matches_uninterrupted_run(lake, monkeypatch, stage, moment):
    """An "after" crash occurs after the stage's last write, before any progress is recorded."""
    original_stage = getattr(backfill_module, stage)
    attempts = Counter()

    def crash_once(*args, **kwargs):
        months = next(arg for arg in args if isinstance(arg, list))
        attempts.update(months)
        should_crash = "2016-02" in months and attempts["2016-02"] == 1
        if should_crash and moment == "before":
            raise SimulatedCrash
        counts = original_stage(*args, **kwargs)
        if should_crash:
            raise SimulatedCrash
        return counts

    monkeypatch.setattr(backfill_module, stage, crash_once)
    make_backfill = partial(
        Backfill, lake, lake.landing.read, run_id="year", by_source=False
    )
    with pytest.raises(SimulatedCrash):
        make_backfill().run(MONTHS, months_per_job=1)
    report = make_backfill().run(MONTHS)
    assert rows(report) == [(month, "loaded", 2, 2, 2, 0, 1) for month in MONTHS]
    assert values(lake.served.read(), "zone_id") == [0, 0, 1, 1, 2, 2]
    assert attempts["2016-01"] == attempts["2016-03"] == 1


def test_lock_prevents_concurrent_runs(lake):
    with RunLock(lake), pytest.raises(ConcurrentRunError):
        Backfill(lake, lake.landing.read).run(MONTHS)
    assert lake.cleaned.months() == []
    with RunLock(lake) as lock:
        lock.confirm()


def test_run_aborts_after_lock_takeover(lake):
    def read_raw(months):
        RunLock(lake, take_over=True).__enter__()
        return lake.landing.read(months)

    with pytest.raises(ConcurrentRunError, match="taken over"):
        Backfill(lake, read_raw).run(MONTHS)
    assert lake.aggregated.months() == []
