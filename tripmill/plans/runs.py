"""Persistent backfill state: the run lock and the journal of completed stages."""

from __future__ import annotations

from tripmill.errors import ConcurrentRunError
from tripmill.plans.counts import MonthCounts
from tripmill.sources.files import Folder
from tripmill.sources.lake import Lake


class RunLock:
    """An exclusive lock that prevents concurrent runs on a lake.

    Runs acquire increasing ticket numbers, and the highest holds the lock until it is released. A
    killed run never releases its lock, so the next run must set ``take_over``. If the previous run
    is in fact still active, its next `confirm` call raises `ConcurrentRunError`.
    """

    def __init__(self, lake: Lake, take_over: bool = False):
        self._folder = Folder(lake.spark, lake.path("lock"))
        self._holder = {"application": lake.spark.sparkContext.applicationId}
        self._take_over = take_over
        self._ticket = ""

    def __enter__(self) -> RunLock:
        tickets = self._folder.json_names("taken")
        is_locked = tickets and not self._folder.exists(f"released/{tickets[-1]}.json")
        if is_locked and not self._take_over:
            holder = self._folder.read_json(f"taken/{tickets[-1]}.json")["application"]
            raise ConcurrentRunError(
                f"{holder} holds the lake; take over only if it has died"
            )
        self._ticket = f"{int(tickets[-1]) + 1 if tickets else 1:010d}"
        if not self._folder.create_json(f"taken/{self._ticket}.json", self._holder):
            raise ConcurrentRunError("another run took the lake at the same moment")
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.create_json(f"released/{self._ticket}.json", self._holder)

    def confirm(self) -> None:
        """Raise `ConcurrentRunError` if another run has taken over the lock."""
        if self._folder.json_names("taken")[-1] != self._ticket:
            raise ConcurrentRunError("another run has taken over the lake")


class RunJournal:
    """Records a run's completed stages and their counts, per month.

    An entry is written only after its stage completes, so output without an entry is recomputed.
    """

    def __init__(self, lake: Lake, run_id: str):
        self._folder = Folder(lake.spark, f"{lake.path('runs')}/{run_id}")

    def finished(self, stage: str) -> MonthCounts:
        """Return the counts for each month that has completed the stage."""
        counts: MonthCounts = {}
        for entry in self._folder.json_names(stage):
            counts |= self._folder.read_json(f"{stage}/{entry}.json")
        return counts

    def record(self, stage: str, counts: MonthCounts) -> None:
        """Mark the stage as complete for the months in ``counts``."""
        self._folder.create_json(f"{stage}/{min(counts)}.json", counts)
