"""Load monthly aggregates into the warehouse.

A monthly file contains a few out-of-month trips (picked up in a different month), so there are two
ways to overwrite a month. `load_months` overwrites by *pickup month*. It needs no extra column, but
the result for out-of-month rows depends on the order and number of loads. `load_months_by_source`
overwrites by *source month*, which is idempotent and independent of load order.
"""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, collect_set, lit

from tripmill.errors import ConfigurationError, VerificationError
from tripmill.functions.months import validate_months, months_of_year
from tripmill.operators.cleaning import clean_trips
from tripmill.operators.deliveries import conform_schema, source_months, union_by_name
from tripmill.operators.zone_hours import to_warehouse_types
from tripmill.plans.aggregate import write_zone_hours
from tripmill.plans.counts import MonthCounts, report_counts
from tripmill.schemas import SOURCE_MONTH, WAREHOUSE_HOURS, ZONE_HOURS
from tripmill.sources.lake import Lake
from tripmill.sources.tables import read_clean_trips, read_table
from tripmill.sources.versioned import Version
from tripmill.sources.warehouse import PICKUP_MONTHS_METADATA_KEY, pickup_month

log = logging.getLogger(__name__)

_LOADED_METADATA_KEY = "aggregates"


def load_months(
    lake: Lake,
    months: Iterable[str],
    receipt: str | None = None,
    existing: DataFrame | None = None,
) -> MonthCounts:
    """For each month in order, delete rows with that pickup month and insert all its file's rows.

    The final state is computed directly rather than by running each load: an inserted row is kept
    unless its pickup month is loaded later. Any number of months therefore needs a single write,
    containing only new rows. If ``receipt`` is given, the counts are committed under that metadata
    key in the same version as the rows.

    If the lake has no warehouse yet, it is initialized from the ``existing`` table, if given. That
    table's rows in the loaded months are counted as deleted, but never copied.
    """
    months = validate_months(months)
    warehouse = lake.served_by_date()
    current = warehouse.latest()
    new_df = to_warehouse_types(lake.aggregated.read(months, ZONE_HOURS))

    deleted, verified, remaining = (dict.fromkeys(months, 0) for _ in range(3))
    seed_df = current.read([]) if existing is None or current.number else existing
    is_replaced = warehouse.month.isin(months)
    affected_df = union_by_name([current.read(months), seed_df, new_df]).filter(
        is_replaced
    )
    counts_df = affected_df.groupBy(SOURCE_MONTH, warehouse.month).count()
    for source_month, target_month, count in counts_df.collect():
        is_deleted = source_month is None or months.index(source_month) < months.index(
            target_month
        )
        counter = deleted if is_deleted else remaining
        counter[target_month] += count
        if target_month == source_month:
            verified[target_month] = count
    counts = report_counts(log, deleted_rows=deleted, verified_rows=verified)

    order = lit(months).cast("array<string>")
    retained_df = new_df.filter(
        array_position(order, warehouse.month)
        <= array_position(order, col(SOURCE_MONTH))
    )
    metadata = _build_load_metadata(lake, current, months, receipt, counts)
    output_df = union_by_name([retained_df, seed_df.filter(~is_replaced)])
    _verify_and_publish(
        current.prepare(output_df, replace=months, notes=metadata), remaining
    )
    return counts


def load_months_by_source(
    lake: Lake, months: Iterable[str], receipt: str | None = None
) -> MonthCounts:
    """Overwrite rows by source month, falling back to pickup month where the source is unknown.

    The first such load migrates the lake's six-column warehouse, after which the dashboard is
    served from the by-source warehouse. The migration reloads months that were loaded by pickup
    month and does not copy the out-of-month rows from those earlier loads.
    """
    current = lake.warehouse_by_source.latest()
    served = lake.served.latest()
    reload_months = (
        [] if current.number else list(served.notes.get(_LOADED_METADATA_KEY, {}))
    )
    requested = validate_months(months)
    months = list(dict.fromkeys([*requested, *reload_months]))
    df = to_warehouse_types(lake.aggregated.read(months, ZONE_HOURS))
    expected = lake.aggregated.row_counts(months)
    pickup_months = dict(
        df.groupBy(SOURCE_MONTH).agg(collect_set(pickup_month())).collect()
    )
    if not current.number:
        reloaded_df = df.filter(col(SOURCE_MONTH).isin(reload_months))
        other_months_df = served.read(set(served.months) - set(months))
        df = union_by_name(
            [df, other_months_df.join(reloaded_df, list(WAREHOUSE_HOURS), "anti")]
        )

    counts = report_counts(
        log, deleted_rows=served.row_counts(months), verified_rows=expected
    )
    metadata = _build_load_metadata(
        lake, served, months, receipt, {month: counts[month] for month in requested}
    )
    metadata[PICKUP_MONTHS_METADATA_KEY] = {
        **current.notes.get(PICKUP_MONTHS_METADATA_KEY, {}),
        **pickup_months,
    }
    _verify_and_publish(current.prepare(df, replace=months, notes=metadata), expected)
    return counts


def get_pending_months(lake: Lake) -> list[str]:
    """Return the months whose current aggregate hasn't been loaded. Reads only metadata."""
    loaded = lake.served.latest().notes.get(_LOADED_METADATA_KEY, {})
    layer = lake.aggregated
    return [
        month
        for month in layer.months()
        if layer.replaced_since(month, loaded.get(month))
    ]


def _build_load_metadata(
    lake: Lake,
    previous: Version,
    months: list[str],
    receipt: str | None,
    counts: MonthCounts,
) -> dict:
    """Build a load's version metadata: the aggregates loaded and any counts under ``receipt``."""
    entries = {
        _LOADED_METADATA_KEY: {month: lake.aggregated.stamp(month) for month in months}
    }
    if receipt:
        entries[receipt] = counts
    return {
        key: {**previous.notes.get(key, {}), **updates}
        for key, updates in entries.items()
    }


def _verify_and_publish(staged: Version, expected: Mapping[str, int]) -> None:
    actual = staged.row_counts(list(expected))
    if actual != expected:
        raise VerificationError(
            f"load abandoned: wrote {actual} rows, expected {dict(expected)}"
        )
    staged.table.publish(staged)


def bootstrap_from_rows(lake: Lake, zone_hours: DataFrame) -> None:
    """Initialize a lake's warehouse from external zone-hours, cast to the warehouse schema."""
    current = lake.served.latest()
    if current.number:
        raise ConfigurationError(
            f"{current.table.folder.path} already holds a warehouse"
        )
    lake.warehouse.publish(
        current.prepare(to_warehouse_types(conform_schema(zone_hours, ZONE_HOURS)))
    )


def bootstrap_warehouse(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> Lake:
    """Return a lake, initializing its warehouse from ``warehouse_hours`` if it has none."""
    lake = Lake(spark, lake_dir)
    if lake.warehouse.latest().number == 0:
        lake.warehouse.write(read_table(spark, data_dir, "warehouse_hours"))
    return lake


def load_warehouse(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the year of ``raw_trips`` over ``warehouse_hours``, in order; return the warehouse."""
    lake = Lake(spark, lake_dir)
    months = months_of_year()
    write_zone_hours(lake, read_clean_trips(spark, data_dir), months)
    load_months(lake, months, existing=read_table(spark, data_dir, "warehouse_hours"))
    return lake.warehouse.read()


def load_by_source_month(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load ``raw_trips`` by source month and return the by-source warehouse.

    Months are loaded in reverse order, then the first month is reloaded twice. This sequence
    duplicates out-of-month rows with `load_months`; here every row is stored exactly once.
    """
    lake = Lake(spark, lake_dir)
    raw_df = read_table(spark, data_dir, "raw_trips")
    months = source_months(raw_df)
    write_zone_hours(lake, clean_trips(raw_df), months)
    for batch in (months[::-1], months[:1], months[:1]):
        load_months_by_source(lake, batch)
    return lake.warehouse_by_source.read()
