"""Row counts reported by each pipeline stage."""

import logging
from collections.abc import Mapping

# Keyed by month, then count name, e.g. {"2016-03": {"raw_rows": 4523, "clean_rows": 4341}}.
MonthCounts = dict[str, dict[str, int]]


def report_counts(
    log: logging.Logger, **named_counts: Mapping[str, int]
) -> MonthCounts:
    """Group named counts by month and log one line per month."""
    counts: MonthCounts = {}
    for name, values in named_counts.items():
        for month, value in values.items():
            counts.setdefault(month, {})[name] = value
    for month, metrics in counts.items():
        log.info(
            "%s: %s",
            month,
            " ".join(f"{name}={value}" for name, value in metrics.items()),
        )
    return counts
