"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` use the session time zone, which shifts
timestamps that fall in a DST transition. These helpers avoid that conversion. Jobs group by slot
*indices*, which cost one division per row, and convert them back to timestamps after aggregating.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    format_string,
    lit,
    overlay,
    pmod,
    timestamp_add,
    trunc,
    unix_timestamp,
    when,
)

from tripmill.functions.columns import ColumnOrName, as_column
from tripmill.functions.exact import floor_div, trunc_div
from tripmill.functions.months import shift_month

MINUTE = 60
HOUR = 3600
MICROS_PER_SECOND = 1_000_000
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# The epoch fell on a Thursday, three days into a week that starts on Monday.
_EPOCH_HOUR_OF_WEEK = 3 * HOURS_PER_DAY


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return wall-clock microseconds since the Unix epoch."""
    return trunc_div(
        as_column(timestamp) - expr(_EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `epoch_micros`."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def slot_number(timestamp: ColumnOrName, slot_seconds: int) -> Column:
    """Return the index of the fixed-length slot containing the timestamp; negative before 1970."""
    timestamp = as_column(timestamp)
    epoch_seconds = when(
        timestamp >= expr(_EPOCH), unix_timestamp(timestamp)
    ).otherwise(floor_div(epoch_micros(timestamp), MICROS_PER_SECOND))
    return floor(epoch_seconds / slot_seconds)


def hour_number(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's epoch hour (whole hours since the Unix epoch)."""
    return slot_number(timestamp, HOUR)


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_add("HOUR", epoch_hour, expr(_EPOCH))


def hour_of_day(epoch_hour: ColumnOrName) -> Column:
    """Return the hour of day (0 to 23) for an epoch hour."""
    return pmod(epoch_hour, HOURS_PER_DAY).cast("int")


def hour_of_week(epoch_hour: ColumnOrName) -> Column:
    """Return the hour of week (0 to 167, starting Monday 00:00) for an epoch hour."""
    return pmod(as_column(epoch_hour) + _EPOCH_HOUR_OF_WEEK, HOURS_PER_WEEK).cast("int")


def weekday(epoch_hour: ColumnOrName) -> Column:
    """Return the ISO weekday, 1 (Monday) to 7 (Sunday), for an epoch hour."""
    return (hour_of_week(epoch_hour) / HOURS_PER_DAY).cast("int") + 1


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month, a cheaper grouping key than its label."""
    return trunc(as_column(timestamp).cast("date"), "month")


def month_number(timestamp: ColumnOrName) -> Column:
    """Return a sequential month index for a timestamp, date or ``YYYY-MM`` label."""
    day = as_column(timestamp).cast("date")
    return F.year(day) * 12 + F.month(day) - 1


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as ``YYYY-MM``. Casting an integer is faster than formatting."""
    day = as_column(timestamp).cast("date")
    year, month = F.year(day), F.month(day)
    fast_label = overlay((year * 1000 + month).cast("string"), lit("-"), 5)
    fallback_label = format_string("%04d-%02d", year, month)
    return when(year.between(1000, 9999), fast_label).when(
        day.isNotNull(), fallback_label
    )


def timestamp_ntz_lit(timestamp: date | str) -> Column:
    """Build a ``timestamp_ntz`` literal via a string, as ``lit`` would apply the system time zone."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def in_range(timestamp: ColumnOrName, start: date | str, end: date | str) -> Column:
    """Check whether the timestamp is in the half-open interval ``[start, end)``."""
    return (as_column(timestamp) >= timestamp_ntz_lit(start)) & (
        as_column(timestamp) < timestamp_ntz_lit(end)
    )


def in_months(timestamp: ColumnOrName, first_month: str, num_months: int = 1) -> Column:
    """Check whether the timestamp is in a range of months, using two simple comparisons."""
    return in_range(
        timestamp, f"{first_month}-01", f"{shift_month(first_month, num_months)}-01"
    )
