"""The landing area: one Parquet file or dataset per month, named ``YYYY-MM.parquet``."""

import logging
from collections.abc import Iterable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from tripmill.errors import MissingInputError
from tripmill.functions.columns import quoted
from tripmill.functions.months import validate_months, is_month
from tripmill.operators.cleaning import validate_required_columns
from tripmill.operators.deliveries import conform_schema, union_by_name
from tripmill.schemas import LANDING_OBJECTS, PICKUP, SOURCE_MONTH, TRIP_FILE_OPTIONS
from tripmill.sources.concurrency import run_concurrently
from tripmill.sources.files import Folder
from tripmill.sources.workspace import create_small_df

log = logging.getLogger(__name__)

SUFFIX = ".parquet"

_DELIVERY_MARKER_FILE = "_delivered.json"

# Spark error conditions that indicate a bad file, as opposed to unrelated ones like a lost cluster.
_BAD_FILE_CONDITIONS = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
)

_INSPECTION_SCHEMA = {
    "file_name": "string",
    "status": "string",
    "row_count": "bigint",
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
}


class LandingArea:
    """Raw monthly files as delivered by the publisher. Schemas may differ between files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def month_path(self, month: str) -> str:
        """Return the path of a month's file."""
        return self.folder.child(month + SUFFIX)

    def entries(self) -> list[str]:
        """List the entries with a ``.parquet`` suffix."""
        return [name for name in self.folder.names() if name.endswith(SUFFIX)]

    def months(self) -> list[str]:
        """List the months that have a file, whether or not it is readable."""
        return list(
            filter(is_month, (name.removesuffix(SUFFIX) for name in self.entries()))
        )

    def size(self, name: str) -> int:
        """Return an entry's delivered size in bytes, or 0 for a partially written dataset."""
        if self.folder.exists(f"{name}/{_DELIVERY_MARKER_FILE}"):
            return self.folder.read_json(f"{name}/{_DELIVERY_MARKER_FILE}")["bytes"]
        return 0 if self.folder.exists(f"{name}/_temporary") else self.folder.size(name)

    def store(self, month: str, df: DataFrame, delivered_bytes: int) -> None:
        """Write a month's data and record its delivered size, since Spark re-encodes it."""
        df.write.options(**TRIP_FILE_OPTIONS).mode("overwrite").parquet(
            self.month_path(month)
        )
        self.folder.create_json(
            f"{month}{SUFFIX}/{_DELIVERY_MARKER_FILE}", {"bytes": delivered_bytes}
        )

    def listing(self) -> DataFrame:
        """Return each entry's ``object_key`` and ``size_bytes`` without opening any data files."""
        sizes = [
            {"object_key": name, "size_bytes": self.size(name)}
            for name in self.entries()
        ]
        return create_small_df(self.spark, sizes, LANDING_OBJECTS)

    def read_entry(self, name: str) -> DataFrame:
        """Read an entry, conform its schema and add the source month from its file name."""
        df = conform_schema(self.spark.read.parquet(self.folder.child(name))).drop(
            SOURCE_MONTH
        )
        return df.select(lit(name.removesuffix(SUFFIX)).alias(SOURCE_MONTH), "*")

    def read(
        self, months: Iterable[str] | None = None, cleanable: bool = True
    ) -> DataFrame:
        """Read the given months (all by default) into a single DataFrame of raw trips.

        If ``cleanable`` is set, validate that each file has the columns required for cleaning. This
        runs before the union, which would silently fill missing columns with nulls.
        """
        available = self.months()
        months = available if months is None else validate_months(months)
        missing = [month for month in months if month not in available]
        if missing or not months:
            raise MissingInputError(
                f"{self.folder.path} has no file for {missing or 'any month'}"
            )
        dfs = run_concurrently(
            self.spark, self.read_entry, [month + SUFFIX for month in months]
        )
        if cleanable:
            for name, df in dfs.items():
                validate_required_columns(df, name)
        return union_by_name(dfs.values())

    def inspect(self) -> DataFrame:
        """Return one row per entry with its read status, row count and pickup time range.

        Each entry is scanned in a separate Spark job, so a corrupt file can't fail the others.
        """
        results = run_concurrently(self.spark, self._inspect_entry, self.entries())
        return create_small_df(self.spark, results.values(), _INSPECTION_SCHEMA)

    def _inspect_entry(self, name: str) -> dict[str, Any]:
        try:
            df = self.read_entry(name)
            pickup = (
                col(PICKUP) if PICKUP in df.columns else lit(None).cast("timestamp_ntz")
            )
            stats = df.agg(
                count("*").alias("row_count"),
                F.min(pickup).alias("first_pickup"),
                F.max(pickup).alias("last_pickup"),
                # Corruption only surfaces when a column is decoded, so force a read of every one.
                array(*(count(quoted(column)) for column in df.columns)).alias(
                    "values"
                ),
            ).first()
        except (PySparkException, Py4JJavaError) as error:
            if not any(condition in str(error) for condition in _BAD_FILE_CONDITIONS):
                raise
            log.warning(
                "%s is not readable Parquet and is set aside", self.folder.child(name)
            )
            return {"file_name": name, "status": "unreadable"}
        return {"file_name": name, "status": "read", **stats.asDict()}
