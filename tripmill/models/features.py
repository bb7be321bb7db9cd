"""Trip features shared by several models."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, log, log1p, when

from tripmill.functions.clock import HOURS_PER_DAY, hour_of_day, weekday
from tripmill.functions.columns import ColumnOrName
from tripmill.operators.cleaning import trip_seconds

_SATURDAY = 6
# Approximate time overhead of starting and stopping, expressed as equivalent miles of driving.
_OVERHEAD_MILES = 0.5


def day_slot(hour: ColumnOrName) -> Column:
    """Map an hour number to an hour-of-day slot: 0 to 23 on weekdays, 24 to 47 on weekends."""
    return hour_of_day(hour) + when(
        weekday(hour) >= _SATURDAY, HOURS_PER_DAY
    ).otherwise(0)


def log_bucket(value: ColumnOrName, resolution: int) -> Column:
    """Return the zero-based log-scale bucket of a positive value.

    Each bucket is wider than the previous one by about one part in ``resolution``.
    """
    return floor(log1p(value) * resolution)


def effective_miles() -> Column:
    """Return trip distance plus a fixed overhead; duration is roughly proportional to this sum."""
    return col("trip_distance") + _OVERHEAD_MILES


def log_pace() -> Column:
    """Return the log of seconds per effective mile, which makes multiplicative effects additive."""
    return log(trip_seconds() / effective_miles())
