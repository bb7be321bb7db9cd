"""Audits for hourly coverage gaps in source files and daylight saving time (DST) transitions."""

from datetime import MAXYEAR, MINYEAR, datetime, timedelta, timezone
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    least,
    struct,
    when,
)

from tripmill.errors import ConfigurationError
from tripmill.functions.clock import hour_number, hour_start
from tripmill.functions.columns import sum_where
from tripmill.operators.cleaning import (
    MAX_TRIP_SECONDS,
    MIN_TRIP_SECONDS,
    RULES,
    fails_any_rule,
    trip_seconds,
)
from tripmill.schemas import DROPOFF, PICKUP, SOURCE_MONTH, TRIP_KEY
from tripmill.sources.tables import read_table
from tripmill.sources.workspace import create_small_df

DEFAULT_TIME_ZONE = "America/New_York"

# DST transitions always fall on a quarter-hour boundary.
_PROBE_STEP = timedelta(minutes=15)
_ONE_DAY = timedelta(days=1)
_TRANSITION_SCHEMA = {
    "year": "int",
    "changed_at": "timestamp_ntz",
    "changed_to": "timestamp_ntz",
}


def measure_file_coverage(raw: DataFrame) -> DataFrame:
    """Count the hours with pickups in each source file's month, and find the longest gap.

    A truncated file can be large enough to pass the ingestion check and overwrite a whole month.
    It shows up here as a gap that runs to the end of the month. Ties go to the earliest gap, and
    ``gap_start`` is null if there are no gaps.
    """
    first_day = col(SOURCE_MONTH).cast("date")
    start, end = (
        hour_number(day.cast("timestamp_ntz"))
        for day in (first_day, add_months(first_day, 1))
    )
    hour = col("hour")
    hourly_counts = (
        raw.groupBy(SOURCE_MONTH, hour_number(PICKUP).alias("hour"))
        .count()
        .withColumn("hour", when((hour >= start) & (hour < end), hour))
        .withColumn(
            "previous", lag(hour).over(Window.partitionBy(SOURCE_MONTH).orderBy(hour))
        )
    )

    def build_gap(last_covered: Column, gap_end: Column) -> Column:
        gap_start = coalesce(last_covered + 1, start)
        return struct(
            (gap_end - gap_start).alias("hours"), (-gap_start).alias("earliness")
        )

    longest_gap = greatest(
        F.max(build_gap(col("previous"), hour)), build_gap(F.max(hour), end)
    )
    return hourly_counts.groupBy(SOURCE_MONTH).agg(
        F.sum("count").alias("row_count"),
        sum_where(hour.isNotNull(), "count").alias("own_rows"),
        (end - start).alias("month_hours"),
        F.count(hour).alias("covered_hours"),
        longest_gap["hours"].alias("longest_gap_hours"),
        when(longest_gap["hours"] > 0, hour_start(-longest_gap["earliness"])).alias(
            "gap_start"
        ),
    )


def find_dst_transitions(time_zone: str, year: int) -> dict[datetime, datetime]:
    """Return the year's DST transitions as a mapping from old to new local time."""
    try:
        zone = ZoneInfo(time_zone)
    except ZoneInfoNotFoundError as error:
        raise ConfigurationError(f"{time_zone!r} is not a known time zone") from error
    if not MINYEAR < year < MAXYEAR:
        return {}

    def to_local(instant: datetime) -> datetime:
        return instant.astimezone(zone).replace(tzinfo=None)

    def find_offset_changes(
        start: datetime, step: timedelta, count: int
    ) -> list[datetime]:
        instants = (start + i * step for i in range(count))
        return [ts for ts in instants if to_local(ts + step) - to_local(ts) != step]

    transitions = {
        to_local(instant) + _PROBE_STEP: to_local(instant + _PROBE_STEP)
        for day in find_offset_changes(
            datetime(year - 1, 12, 31, tzinfo=timezone.utc), _ONE_DAY, 368
        )
        for instant in find_offset_changes(day, _PROBE_STEP, _ONE_DAY // _PROBE_STEP)
    }
    return {
        old_time: new_time
        for old_time, new_time in transitions.items()
        if old_time.year == year
    }


def find_clock_change_trips(
    raw: DataFrame, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Return records whose wall-clock duration is wrong or uncertain due to a DST transition.

    A trip that spans a skipped hour is ``overstated``. One that spans a repeated hour, or has a
    negative duration within it, is ``understated``. For these, ``true_seconds`` is the elapsed time
    and ``clean_if_corrected`` is whether the trip would pass cleaning with that duration. Any other
    record with a timestamp in that hour is ``impossible`` if the hour was skipped and ``ambiguous``
    otherwise. Each record is checked against the transitions of its pickup and dropoff years.
    """
    trip_years = array_distinct(array(F.year(PICKUP), F.year(DROPOFF)))
    records = raw.dropna(subset=[PICKUP, DROPOFF]).withColumn(
        "year", explode(trip_years)
    )
    transition_rows = (
        dict(zip(_TRANSITION_SCHEMA, (year, *transition), strict=True))
        for (year,) in records.select("year").distinct().collect()
        for transition in find_dst_transitions(time_zone, year).items()
    )
    # Safe to broadcast: only a few rows per year, regardless of trip volume.
    transitions = broadcast(
        create_small_df(raw.sparkSession, transition_rows, _TRANSITION_SCHEMA)
    )
    old_time = col("changed_at")
    new_time = col("changed_to")
    start = least(old_time, new_time)
    end = greatest(old_time, new_time)
    is_forward = new_time > old_time

    pickup, dropoff = col(PICKUP), col(DROPOFF)
    starts_inside, ends_inside = (
        (ts >= start) & (ts < end) for ts in (pickup, dropoff)
    )
    is_negative_in_overlap = (
        ~is_forward & starts_inside & ends_inside & (dropoff < pickup)
    )
    spans_transition = ((pickup < start) & (dropoff >= end)) | is_negative_in_overlap
    finding = (
        when(spans_transition & is_forward, "overstated")
        .when(spans_transition, "understated")
        .when(is_forward, "impossible")
        .otherwise("ambiguous")
    )
    true_seconds = trip_seconds() - (new_time - old_time).cast("bigint")
    passes_other_rules = ~fails_any_rule(
        *(rule for rule in RULES if rule.subject != "times")
    )
    clean_if_corrected = passes_other_rules & true_seconds.between(
        MIN_TRIP_SECONDS, MAX_TRIP_SECONDS
    )
    return (
        records.join(transitions, "year")
        .filter(spans_transition | starts_inside | ends_inside)
        .select(
            SOURCE_MONTH,
            *TRIP_KEY,
            old_time,
            finding.alias("finding"),
            trip_seconds().alias("wall_seconds"),
            when(spans_transition, true_seconds).alias("true_seconds"),
            (~fails_any_rule(*RULES)).alias("is_clean"),
            when(spans_transition, clean_if_corrected).alias("clean_if_corrected"),
        )
    )


def month_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source file in ``raw_trips`` covers its whole month."""
    return measure_file_coverage(read_table(spark, data_dir, "raw_trips"))


def clock_change_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in ``raw_trips`` affected by a DST transition in any year."""
    return find_clock_change_trips(read_table(spark, data_dir, "raw_trips"))
