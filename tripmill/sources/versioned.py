"""Versioned Parquet tables with atomic overwrites of month partitions.

An in-place overwrite leaves partial data if the job fails, and Spark can't overwrite a path that
the same job reads. Each commit therefore writes to new directories, followed by a small version
manifest listing the directories in each partition. Existing directories are immutable, so
concurrent readers are unaffected and appending to a partition doesn't rewrite it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tripmill.errors import ConcurrentRunError
from tripmill.operators.joins import filter_by_keys
from tripmill.schemas import TRIP_FILE_OPTIONS, Columns, to_ddl
from tripmill.session import MONTH_WRITE_SETTINGS, tuned
from tripmill.sources.files import Folder
from tripmill.sources.workspace import checkpoint, create_empty_df

UNDATED = "undated"

_PARTITION_COLUMN = "stored_month"
_VERSIONS_DIR = "_versions"


def _version_file(number: int) -> str:
    return f"{_VERSIONS_DIR}/{number:010d}.json"


class VersionedTable:
    """A table partitioned by a ``month`` expression, with each file sorted by ``sort_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        month: Column,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.columns = columns
        self.month = coalesce(month, lit(UNDATED))
        self.sort_by = sort_by
        self._newest_seen = 0

    def latest(self) -> Version:
        """Return the latest version. A table with no commits is empty and at version 0."""
        number = self._newest_seen or max(
            map(int, self.folder.json_names(_VERSIONS_DIR)), default=0
        )
        while self.folder.exists(_version_file(number + 1)):
            number += 1
        self._newest_seen = number
        return self.version(number)

    def version(self, number: int) -> Version:
        """Return the table snapshot at the given version number."""
        if not number:
            return Version(self)
        return Version(self, number, **self.folder.read_json(_version_file(number)))

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the given months (all by default) from the latest version."""
        return self.latest().read(months)

    def months_of(self, df: DataFrame) -> list[str]:
        """Return the month partitions that the DataFrame would be written to."""
        return sorted(month for (month,) in df.select(self.month).distinct().collect())

    def publish(self, version: Version) -> None:
        """Commit a staged version. Raise `ConcurrentRunError` if another writer committed first."""
        manifest = {"folders": version.folders, "notes": version.notes}
        if not self.folder.create_json(_version_file(version.number), manifest):
            raise ConcurrentRunError(f"{self.folder.path} was changed by another run")

    def write(self, df: DataFrame, replace: Iterable[str] = ()) -> None:
        """Atomically drop the month partitions in ``replace`` and append the DataFrame."""
        self.publish(self.latest().prepare(df, replace))

    def overwrite(self, df: DataFrame) -> None:
        """Atomically overwrite the entire table."""
        current = self.latest()
        self.publish(current.prepare(df, replace=current.months))

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> list[str]:
        """Upsert rows, replacing all existing rows with the same key. Return the affected months.

        The key must determine the month, since only the affected partitions are read and rewritten.
        """
        df, current = checkpoint(df), self.latest()
        months = self.months_of(df)
        if current.folders.keys() & months:
            unmatched_df = filter_by_keys(
                current.read(months), df.select(*key_columns), "anti"
            )
            df = unmatched_df.unionByName(df)
        if months:
            self.publish(current.prepare(df, replace=months))
        return months

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest version, for retention cleanup."""
        referenced_dirs = {
            name for names in self.latest().folders.values() for name in names
        }
        all_dirs = (
            f"data/{commit_dir}/{partition_dir}"
            for commit_dir in self.folder.names("data")
            for partition_dir in self.folder.names(f"data/{commit_dir}")
            if partition_dir.startswith(_PARTITION_COLUMN)
        )
        return [
            self.folder.child(name) for name in all_dirs if name not in referenced_dirs
        ]


@dataclass(frozen=True)
class Version:
    """An immutable snapshot of a table.

    ``notes`` holds commit metadata, which lets a job record its progress atomically with the data
    it writes.
    """

    table: VersionedTable
    number: int = 0
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def months(self) -> list[str]:
        """The non-empty month partitions, including `UNDATED` for rows with a null month."""
        return sorted(self.folders)

    def months_changed_since(self, base: Version) -> list[str]:
        """Return the months appended to, overwritten or dropped since the ``base`` version."""
        all_months = sorted({*self.folders, *base.folders})
        return [
            month
            for month in all_months
            if self.folders.get(month) != base.folders.get(month)
        ]

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the given months (all by default), pruning other partitions before file listing."""
        table = self.table
        selected = (
            self.months if months is None else sorted(set(months) & set(self.folders))
        )
        paths = [
            table.folder.child(name)
            for month in selected
            for name in self.folders[month]
        ]
        if not paths:
            return create_empty_df(table.spark, table.columns)
        return table.spark.read.schema(to_ddl(table.columns)).parquet(*paths)

    def row_counts(self, months: Sequence[str]) -> dict[str, int]:
        """Return the row count for each of the given months."""
        counts = dict(self.read(months).groupBy(self.table.month).count().collect())
        return {month: counts.get(month, 0) for month in months}

    def prepare(
        self,
        df: DataFrame,
        replace: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Stage the next version, dropping the months in ``replace`` and appending the DataFrame.

        The staged version can be read and validated, but is invisible to other readers until
        published. Rebalancing writes a small month as one file and splits a large one across tasks.
        """
        table = self.table
        commit_dir = f"data/{self.number + 1:010d}-{uuid.uuid4().hex}"
        writer = (
            df.select(*table.columns, table.month.alias(_PARTITION_COLUMN))
            .hint("rebalance", _PARTITION_COLUMN)
            .sortWithinPartitions(_PARTITION_COLUMN, *table.sort_by)
            .write.options(**TRIP_FILE_OPTIONS)
        )
        with tuned(df.sparkSession, MONTH_WRITE_SETTINGS):
            writer.partitionBy(_PARTITION_COLUMN).parquet(
                table.folder.child(commit_dir)
            )
        replaced = set(replace)
        folders = {
            month: names
            for month, names in self.folders.items()
            if month not in replaced
        }
        for name in table.folder.names(commit_dir):
            column, _, month = name.partition("=")
            if column == _PARTITION_COLUMN:
                folders[month] = [*folders.get(month, ()), f"{commit_dir}/{name}"]
        return Version(table, self.number + 1, folders, {**self.notes, **(notes or {})})
