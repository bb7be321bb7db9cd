"""Data lake layout: the layers and tables that the monthly jobs read and write."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, lit

from tripmill.errors import ConfigurationError
from tripmill.functions.clock import month_label
from tripmill.schemas import (
    COMPACTED_HOURS,
    SOURCE_MONTH,
    WAREHOUSE_HOURS,
    WAREHOUSE_KEY,
    Columns,
)
from tripmill.sources.landing import LandingArea
from tripmill.sources.layers import MonthLayer
from tripmill.sources.versioned import VersionedTable
from tripmill.sources.workspace import output_folder

ROOT_SETTING = "spark.tripmill.root"
LOCATION_PREFIX = "spark.tripmill.location."


def warehouse_table(
    spark: SparkSession, path: str, columns: Columns = WAREHOUSE_HOURS
) -> VersionedTable:
    """Return a zone-hour table whose layout substitutes for database indexes on time and zone.

    Partitioning by pickup month speeds up lookups by time. Sorting each file by zone lets lookups
    by zone skip row groups and pages using Parquet statistics.
    """
    month = month_label("pickup_datetime")
    return VersionedTable(spark, path, columns, month, WAREHOUSE_KEY)


class Lake:
    """Datasets under a common root, each with an optional location override such as another bucket.

    If no root is given, a new directory in the shared workspace is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = output_folder(spark, root).rstrip("/")
        self._locations = locations or {}

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Lake:
        """Build a lake from ``spark.tripmill.root`` and ``spark.tripmill.location.<name>``."""
        settings = spark.conf.getAll
        if not settings.get(ROOT_SETTING):
            raise ConfigurationError(
                f"set {ROOT_SETTING} to the folder or URI of the lake"
            )
        locations = {
            key.removeprefix(LOCATION_PREFIX): value
            for key, value in settings.items()
            if key.startswith(LOCATION_PREFIX)
        }
        return cls(spark, settings[ROOT_SETTING], locations)

    def path(self, name: str) -> str:
        """Return the path of the named dataset."""
        return self._locations.get(name, f"{self.root}/{name}")

    @cached_property
    def landing(self) -> LandingArea:
        """The landing area for the original monthly files."""
        return LandingArea(self.spark, self.path("landing"))

    @cached_property
    def reissued(self) -> LandingArea:
        """The landing area for reissued monthly files."""
        return LandingArea(self.spark, self.path("reissued"))

    @cached_property
    def cleaned(self) -> MonthLayer:
        """Trips that passed validation."""
        return MonthLayer(self.spark, self.path("cleaned"))

    @cached_property
    def quarantine(self) -> MonthLayer:
        """Rejected rows and their rejection reasons."""
        return MonthLayer(self.spark, self.path("quarantine"))

    @cached_property
    def aggregated(self) -> MonthLayer:
        """Hourly aggregates per source file and pickup zone."""
        return MonthLayer(self.spark, self.path("aggregated"))

    @cached_property
    def warehouse(self) -> VersionedTable:
        """The six-column warehouse table, partitioned and overwritten by pickup month."""
        return warehouse_table(self.spark, self.path("warehouse"))

    @cached_property
    def warehouse_by_source(self) -> VersionedTable:
        """The warehouse table that tracks each row's source month and is partitioned by it.

        Rows with a null source month fall back to their pickup month's partition, and are
        overwritten the next time that month is loaded.
        """
        columns = {SOURCE_MONTH: "string", **WAREHOUSE_HOURS}
        path = self.path("warehouse_by_source")
        month = coalesce(SOURCE_MONTH, month_label("pickup_datetime"))
        return VersionedTable(self.spark, path, columns, month, WAREHOUSE_KEY)

    @property
    def served(self) -> VersionedTable:
        """The dashboard's serving table: `warehouse_by_source` once loaded, else `warehouse`."""
        by_source = self.warehouse_by_source
        return by_source if by_source.latest().number else self.warehouse

    def served_by_date(self) -> VersionedTable:
        """Return `warehouse` for a dashboard update, raising if it is not the serving table."""
        if self.served is not self.warehouse:
            raise ConfigurationError(
                "this lake is loaded by source, and can't be changed by date"
            )
        return self.warehouse

    @cached_property
    def compacted(self) -> VersionedTable:
        """A copy of the warehouse with one row per zone and hour."""
        return warehouse_table(self.spark, self.path("compacted"), COMPACTED_HOURS)

    @cached_property
    def unusable(self) -> VersionedTable:
        """The few warehouse rows rejected by compaction, stored in a single partition."""
        return VersionedTable(
            self.spark, self.path("unusable"), WAREHOUSE_HOURS, lit("any")
        )
