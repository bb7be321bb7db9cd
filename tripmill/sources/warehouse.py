"""Read either warehouse layout by pickup month, for the dashboard, lookups and exports.

A warehouse partitioned by source records each partition's pickup months in its metadata, since a
source can contain trips from other months. A partition without this metadata holds only its own
month.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from tripmill.functions.clock import month_label
from tripmill.schemas import WAREHOUSE_HOURS
from tripmill.sources.versioned import UNDATED, Version

PICKUP_MONTHS_METADATA_KEY = "pickup_months"


def pickup_month() -> Column:
    """Return a warehouse row's pickup month, or `UNDATED` if it is null."""
    return coalesce(month_label("pickup_datetime"), lit(UNDATED))


def pickup_months(
    version: Version, partitions: Iterable[str] | None = None
) -> list[str]:
    """Return the sorted pickup months in the given partitions (all partitions by default)."""
    months_by_partition = version.notes.get(PICKUP_MONTHS_METADATA_KEY, {})
    selected = (
        version.months if partitions is None else version.folders.keys() & partitions
    )
    return sorted(
        {month for name in selected for month in months_by_partition.get(name, [name])}
    )


def changed_pickup_months(version: Version, previous: Version) -> list[str]:
    """Return the pickup months affected by partition changes since a previous version."""
    changed = version.months_changed_since(previous)
    return sorted({*pickup_months(version, changed), *pickup_months(previous, changed)})


def read_hours(version: Version, months: Iterable[str] | None = None) -> DataFrame:
    """Read the six warehouse columns, optionally filtered by pickup month.

    Partitions with no rows in the requested months are pruned.
    """
    if months is None:
        return version.read().select(*WAREHOUSE_HOURS)
    requested = set(months)
    partitions = (
        name for name in version.months if requested & {*pickup_months(version, [name])}
    )
    return (
        version.read(partitions)
        .filter(pickup_month().isin(sorted(requested)))
        .select(*WAREHOUSE_HOURS)
    )
