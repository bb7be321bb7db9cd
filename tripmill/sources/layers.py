"""Plain Parquet tables partitioned by month, e.g. ``source_month=YYYY-MM``."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tripmill.errors import MissingInputError
from tripmill.functions.months import validate_months
from tripmill.operators.deliveries import union_by_name
from tripmill.schemas import SOURCE_MONTH, TRIP_FILE_OPTIONS, Columns
from tripmill.session import MONTH_WRITE_SETTINGS, tuned
from tripmill.sources.concurrency import run_concurrently
from tripmill.sources.files import Folder
from tripmill.sources.versioned import UNDATED
from tripmill.sources.workspace import create_empty_df


def _validate_months(months: Iterable[str]) -> list[str]:
    months = list(months)
    validate_months(month for month in months if month != UNDATED)
    return months


class MonthLayer:
    """A stage's output. Month partitions are overwritten independently and may differ in schema."""

    def __init__(
        self, spark: SparkSession, path: str, partition_column: str = SOURCE_MONTH
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._column = partition_column
        self._prefix = f"{partition_column}="

    def month_path(self, month: str) -> str:
        """Return the path of a month's partition."""
        return self.folder.child(self._prefix + month)

    def months(self) -> list[str]:
        """List the months that have a partition, including empty ones."""
        names = self.folder.names()
        return [
            name.removeprefix(self._prefix)
            for name in names
            if name.startswith(self._prefix)
        ]

    def stamp(self, month: str) -> str | None:
        """Return a partition's version stamp: a data file path, which later writes never reuse."""
        return self.folder.any_data_file(self._prefix + month)

    def replaced_since(self, month: str, stamp: str | None) -> bool:
        """Return whether the partition has been overwritten since ``stamp`` was taken."""
        return not self.folder.exists(stamp) if stamp else self.stamp(month) is not None

    def read(
        self, months: Iterable[str] | None = None, columns: Columns | None = None
    ) -> DataFrame:
        """Read the given months (all by default) into a single DataFrame.

        If ``columns`` is given, only those columns are read. Otherwise the partition schemas are
        merged, and partitions with the same schema are read in a single scan.
        """
        available = self.months()
        months = available if months is None else _validate_months(months)
        missing = [month for month in months if month not in available]
        if missing or not (months or columns):
            raise MissingInputError(
                f"{self.folder.path} has no folder for {missing or 'any month'}"
            )
        if not months:
            return create_empty_df(self.spark, columns)
        if columns:
            spark_types = {
                dtype: DataType.fromDDL(dtype) for dtype in set(columns.values())
            }
            fields = [
                StructField(name, spark_types[dtype]) for name, dtype in columns.items()
            ]
            return self._scan(months, StructType(fields))
        months_by_schema = defaultdict(list)
        for month, schema in run_concurrently(
            self.spark, self._schema_of, months
        ).items():
            months_by_schema[schema].append(month)
        return union_by_name(
            self._scan(group, schema) for schema, group in months_by_schema.items()
        )

    def replace(self, df: DataFrame, months: Iterable[str]) -> None:
        """Overwrite the given month partitions in one job, leaving other partitions unchanged.

        Dynamic partition overwrite skips partitions that receive no rows. These are detected by a
        stale file or a missing directory, and are explicitly written as empty partitions.
        """
        old_stamps = {month: self.stamp(month) for month in _validate_months(months)}
        self._write(df.filter(col(self._column).isin(list(old_stamps))), "overwrite")
        existing_months = self.months()
        for month, stamp in old_stamps.items():
            if month not in existing_months or (
                stamp and not self.replaced_since(month, stamp)
            ):
                empty_df = df.drop(self._column).limit(0)
                empty_df.write.mode("overwrite").parquet(self.month_path(month))

    def append(self, df: DataFrame) -> None:
        """Append rows to their month partitions as new files, which may add columns."""
        self._write(df, "append")

    def row_counts(self, months: Iterable[str]) -> dict[str, int]:
        """Return the row count for each month without reading any data columns."""
        months = list(months)
        df = self.read(months, {self._column: "string"})
        counts = dict(df.groupBy(self._column).count().collect())
        return {month: counts.get(month, 0) for month in months}

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        with tuned(df.sparkSession, MONTH_WRITE_SETTINGS):
            writer.options(**TRIP_FILE_OPTIONS).partitionBy(self._column).parquet(
                self.folder.path
            )

    def _schema_of(self, month: str) -> StructType:
        data_schema = self.spark.read.parquet(
            self.month_path(month), mergeSchema=True
        ).schema
        return StructType(
            [StructField(self._column, StringType()), *data_schema.fields]
        )

    def _scan(self, months: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*map(self.month_path, months)).to(schema)
