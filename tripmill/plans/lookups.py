"""Query the warehouse by time range or zone without a full table scan."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripmill.functions.clock import in_range
from tripmill.operators.joins import join_lookup
from tripmill.plans.load import bootstrap_warehouse
from tripmill.schemas import WAREHOUSE_HOURS
from tripmill.sources.tables import read_table
from tripmill.sources.versioned import VersionedTable
from tripmill.sources.warehouse import pickup_months, read_hours

# Up to this many zone IDs are pushed down to Parquet as an IN filter; larger sets use a semi join.
_MAX_LISTED_ZONES = 1000


def filter_by_time_range(
    warehouse: VersionedTable, start: datetime, end: datetime
) -> DataFrame:
    """Return rows with a pickup time in ``[start, end)``, pruning all other months."""
    first, last = (
        ts.isoformat()[:7] for ts in (start, end - timedelta(microseconds=1))
    )
    current = warehouse.latest()
    months = (month for month in pickup_months(current) if first <= month <= last)
    return read_hours(current, months).filter(in_range("pickup_datetime", start, end))


def filter_by_zones(warehouse: VersionedTable, zone_ids: Collection[int]) -> DataFrame:
    """Return all rows for the given zones, including those with a null pickup time.

    Files are sorted by zone, so predicate pushdown skips most of the data.
    """
    return read_hours(warehouse.latest()).filter(col("zone_id").isin(list(zone_ids)))


def filter_by_service_zone(
    warehouse: VersionedTable, zones: DataFrame, service_zone: str
) -> DataFrame:
    """Return all rows for zones whose lookup table entry matches ``service_zone`` exactly."""
    matching_zones = zones.filter(col("service_zone") == service_zone).select("zone_id")
    zone_ids = [zone_id for (zone_id,) in matching_zones.take(_MAX_LISTED_ZONES + 1)]
    if len(zone_ids) <= _MAX_LISTED_ZONES:
        return filter_by_zones(warehouse, zone_ids)
    return join_lookup(
        read_hours(warehouse.latest()), matching_zones, ["zone_id"], "semi"
    )


def warehouse_lookups(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    start: datetime = datetime(2016, 3, 10),
    end: datetime = datetime(2016, 3, 17),
    service_zone: str = "Airports",
) -> DataFrame:
    """Load ``warehouse_hours`` and query it by time range and by service zone.

    The ``lookup`` column identifies which query returned each row.
    """
    warehouse = bootstrap_warehouse(spark, data_dir, lake_dir).warehouse
    zones = read_table(spark, data_dir, "zones")
    by_time = filter_by_time_range(warehouse, start, end).withColumn(
        "lookup", lit("week")
    )
    by_zone = filter_by_service_zone(warehouse, zones, service_zone).withColumn(
        "lookup", lit(service_zone.lower())
    )
    return by_time.unionByName(by_zone).select("lookup", *WAREHOUSE_HOURS)
