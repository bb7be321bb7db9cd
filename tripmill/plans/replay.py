"""Replay quarantined trips that failed validation only because of a null passenger count."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, lit, size

from tripmill.operators.cleaning import CLEAN_TRIPS, RULES, clean_trips
from tripmill.operators.deliveries import count_rows_per_month, source_months
from tripmill.operators.zone_hours import zone_hours
from tripmill.plans.aggregate import aggregate_months, build_layers
from tripmill.plans.counts import MonthCounts, report_counts
from tripmill.plans.runs import RunLock
from tripmill.plans.transform import quarantine_months
from tripmill.schemas import SOURCE_MONTH, WAREHOUSE_KEY, ZONE_HOURS
from tripmill.sources.lake import Lake
from tripmill.sources.tables import read_delivery

log = logging.getLogger(__name__)

REPAIRED = "repaired"
ASSUMED_PASSENGERS = 1.0

_PASSENGER_RULES = [rule.number for rule in RULES if rule.subject == "passengers"]
_VALIDATION_RESULT_SCHEMA = {
    SOURCE_MONTH: "string",
    "passenger_count": "double",
    "failed_rules": "array<int>",
}


def _is_repairable() -> Column:
    other_failed_rules = array_except("failed_rules", lit(_PASSENGER_RULES))
    return col("passenger_count").isNull() & (size(other_failed_rules) == 0)


def repaired_trips(lake: Lake, months: Iterable[str] | None = None) -> DataFrame:
    """Return the trips in the cleaned layer that were replayed from the quarantine."""
    return lake.cleaned.read(months, {**CLEAN_TRIPS, REPAIRED: "boolean"}).filter(
        REPAIRED
    )


def replay_months(
    lake: Lake, months: Iterable[str] | None = None, take_over: bool = False
) -> MonthCounts:
    """Impute a passenger count of one for repairable rows and move them to the cleaned layer.

    The rows are appended as separate files with ``repaired`` set, and their months are
    re-aggregated. They are removed from the quarantine last, so rerunning an interrupted replay
    finds them all again and first deletes any already appended. Other months are unchanged.
    """
    with RunLock(lake, take_over):
        counts = count_rows_per_month(
            lake.quarantine.read(months, _VALIDATION_RESULT_SCHEMA).filter(
                _is_repairable()
            )
        )
        if months := list(counts):
            if interrupted_months := source_months(repaired_trips(lake, months)):
                original_df = lake.cleaned.read(interrupted_months).filter(
                    col(REPAIRED).isNull()
                )
                lake.cleaned.replace(original_df.drop(REPAIRED), interrupted_months)
            quarantined_df = lake.quarantine.read(months)
            repaired_df = quarantined_df.filter(_is_repairable()).withColumns(
                {"passenger_count": lit(ASSUMED_PASSENGERS), REPAIRED: lit(True)}
            )
            lake.cleaned.append(clean_trips(repaired_df.drop("failed_rules")))
            aggregate_months(lake, months)
            lake.quarantine.replace(quarantined_df.filter(~_is_repairable()), months)
    return report_counts(log, repaired_rows=counts)


def replay_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the layers from ``raw_trips``, replay the quarantine and return the aggregate.

    The replay runs twice to simulate a rerun. The ``repaired_trips`` column counts each row's trips
    that came from the quarantine.
    """
    lake = Lake(spark, lake_dir)
    raw_df = read_delivery(spark, data_dir, "raw_trips")
    quarantine_months(lake, raw_df, list(build_layers(lake, raw_df)))
    replay_months(lake)
    replay_months(lake)
    join_keys = [SOURCE_MONTH, *WAREHOUSE_KEY]
    repaired_hours_df = zone_hours(repaired_trips(lake), SOURCE_MONTH)
    counts_df = repaired_hours_df.select(
        *join_keys, col("trip_count").alias("repaired_trips")
    )
    hours_df = lake.aggregated.read(columns=ZONE_HOURS)
    return hours_df.join(counts_df, join_keys, "left").fillna({"repaired_trips": 0})
