"""Validation rules and cleaning for raw trip records."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    rint,
    when,
)

from tripmill.errors import MissingInputError
from tripmill.schemas import (
    DROPOFF,
    DROPOFF_ZONE,
    PICKUP,
    PICKUP_ZONE,
    RAW_TRIPS,
    ROUTE,
    Columns,
)

SEATS = 6
MIN_TRIP_SECONDS = 60
MAX_TRIP_SECONDS = 10_800
MAX_AMOUNT = 500
# A mile in 45 seconds is 80 miles per hour.
_MIN_SECONDS_PER_MILE = 45

# Each timestamp is truncated toward zero to whole seconds before subtracting.
_DURATION_SECONDS_SQL = f"(unix_timestamp({DROPOFF}) - unix_timestamp({PICKUP}))"


class Rule(NamedTuple):
    """A SQL predicate that valid trips satisfy. Null fails, and NaN compares above every number."""

    number: int
    subject: str
    condition: str


VALIDITY_RULES = (
    Rule(1, "times", f"{PICKUP} IS NOT NULL"),
    Rule(2, "times", f"{DROPOFF} IS NOT NULL"),
    Rule(3, "zones", f"{PICKUP_ZONE} IS NOT NULL"),
    Rule(4, "zones", f"{DROPOFF_ZONE} IS NOT NULL"),
    Rule(5, "passengers", "passenger_count > 0"),
    Rule(6, "passengers", f"passenger_count <= {SEATS}"),
    Rule(7, "distance", "trip_distance > 0"),
    Rule(8, "distance", "trip_distance < 100"),
    Rule(9, "amounts", "fare_amount > 0"),
    Rule(10, "amounts", f"fare_amount < {MAX_AMOUNT}"),
    Rule(11, "amounts", "total_amount > 0"),
    Rule(12, "amounts", f"total_amount < {MAX_AMOUNT}"),
    Rule(13, "times", f"{DROPOFF} > {PICKUP}"),
)
DURATION_RULES = (
    Rule(14, "times", f"{_DURATION_SECONDS_SQL} >= {MIN_TRIP_SECONDS}"),
    Rule(15, "times", f"{_DURATION_SECONDS_SQL} <= {MAX_TRIP_SECONDS}"),
)
RULES = VALIDITY_RULES + DURATION_RULES

# Columns referenced by the validation rules.
CHECKED_COLUMNS = (
    PICKUP,
    DROPOFF,
    *ROUTE,
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
)

# Source columns that are not used downstream of cleaning.
UNUSED_COLUMNS = (
    "store_and_fwd_flag",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

CLEAN_TRIPS: Columns = {
    **{name: dtype for name, dtype in RAW_TRIPS.items() if name not in UNUSED_COLUMNS},
    "trip_duration_minutes": "double",
}


def trip_seconds() -> Column:
    """Return the wall-clock trip duration in whole seconds."""
    return expr(_DURATION_SECONDS_SQL)


def trip_measures() -> dict[str, Column]:
    """Return the measures used to compare trips: fare, distance (miles) and duration (seconds)."""
    return {
        "fare_amount": col("fare_amount"),
        "trip_distance": col("trip_distance"),
        "duration": trip_seconds().cast("double"),
    }


def passes_all_rules(*rules: Rule) -> Column:
    """Return whether the row passes all rules, as a plain conjunction for predicate pushdown."""
    return expr(" AND ".join(rule.condition for rule in rules))


def fails_any_rule(*rules: Rule) -> Column:
    """Return whether the row fails any of the rules; never null."""
    return ~coalesce(passes_all_rules(*rules), lit(False))


def is_speeding() -> Column:
    """Return whether a clean trip averages above 80 mph, treating its distance as a decimal.

    Comparing doubles is sufficient unless the distance is exactly the double nearest to the limit.
    """
    miles = col("trip_distance")
    max_miles = trip_seconds() / _MIN_SECONDS_PER_MILE
    exceeds_as_decimal = (
        miles.cast("decimal(24,20)") * _MIN_SECONDS_PER_MILE > trip_seconds()
    )
    return when(miles == max_miles, exceeds_as_decimal).otherwise(miles > max_miles)


def validate_required_columns(
    raw_df: DataFrame, source_name: str = "the input"
) -> None:
    """Raise `MissingInputError` if a column required by the rules is missing."""
    present = {name.lower() for name in raw_df.columns}
    missing = [name for name in CHECKED_COLUMNS if name not in present]
    if missing:
        raise MissingInputError(f"{source_name} lacks the needed columns {missing}")


def clean_trips(raw_df: DataFrame) -> DataFrame:
    """Keep valid trips, drop unused columns and add ``trip_duration_minutes``.

    Other columns are unchanged. Duplicates and pickups outside their source month are kept. Whole
    seconds never fall halfway between two hundredths of a minute, so ``rint`` is exact here.
    """
    minutes = rint(trip_seconds() * 100 / 60) / 100
    valid_df = raw_df.filter(passes_all_rules(*RULES))
    return valid_df.drop(*UNUSED_COLUMNS).withColumn("trip_duration_minutes", minutes)


def rejected_trips(raw_df: DataFrame) -> DataFrame:
    """Return the rows that `clean_trips` removes, with the numbers of their ``failed_rules``."""
    failed_rules = array_compact(
        array(*(when(fails_any_rule(rule), rule.number) for rule in RULES))
    )
    return raw_df.filter(fails_any_rule(*RULES)).withColumn(
        "failed_rules", failed_rules
    )
