"""Streaming source for trip files, plus base classes and helpers for streaming jobs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, substring_index
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmill.functions.months import MONTH_PATTERN
from tripmill.operators.deliveries import conform_schema
from tripmill.schemas import RAW_TRIPS, SOURCE_MONTH, to_ddl
from tripmill.session import MONTH_WRITE_SETTINGS, tuned
from tripmill.sources.versioned import Version
from tripmill.sources.workspace import create_empty_df, output_folder

log = logging.getLogger(__name__)

BATCH_BYTES_SETTING = "spark.tripmill.stream.batchBytes"
TYPE_PREFIX = "spark.tripmill.stream.type."
BATCH_METADATA_KEY = "batch"
MAX_FOLDERS_PER_MONTH = 24

_DEFAULT_BATCH_BYTES = 2**40
_POLL_SECONDS = 10
# By default Spark silently skips files over a week older than the newest, as copied files can be.
_MAX_FILE_AGE = "36500d"
# Prevents a cluster that is still starting up from locking in too few state partitions.
_MIN_STATE_PARTITIONS = 8


def read_trip_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw trips from the Parquet files at or below a path, oldest file first.

    Batch size is limited by ``files_per_batch`` if given, otherwise by
    ``spark.tripmill.stream.batchBytes``. A missing ``source_month`` is inferred from the file or
    directory name, such as ``trips_YYYY-MM.parquet`` or ``source_month=YYYY-MM``. A column whose
    source type differs from the schema must be declared in ``spark.tripmill.stream.type.<column>``.
    """
    source_schema = {
        name: spark.conf.get(TYPE_PREFIX + name, dtype)
        for name, dtype in RAW_TRIPS.items()
    }
    reader = spark.readStream.schema(to_ddl(source_schema))
    reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
        reader.option("maxBytesPerTrigger", max_bytes)
    month = nullif(coalesce(SOURCE_MONTH, _extract_month_from_path()), lit(""))
    return conform_schema(
        reader.parquet(str(path)).withColumn(SOURCE_MONTH, month).select(*RAW_TRIPS)
    )


def _extract_month_from_path() -> Column:
    """Extract the month from the file or parent directory name, or '' if there is none.

    The regex runs on every row, so only the last two path segments are searched.
    """
    path_suffix = substring_index("_metadata.file_path", "/", -2)
    pattern = rf"(?<![0-9])({MONTH_PATTERN})(?:\.parquet|/)"
    return regexp_extract(path_suffix, pattern, 1)


def stream_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_trips`` as a stream. The glob supports both a single file and a directory."""
    return read_trip_stream(spark, f"{data_dir}/{{raw_trips.parquet}}")


def _get_state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return a default of one state partition per core, for sessions with no explicit count.

    A stream's partition count is fixed on its first run, and every batch commits each partition.
    """
    num_partitions = max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS)
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one directory.

    A job restarted on the same directory resumes from the checkpoint. Spark then replays the
    unfinished batch, so every job must process batches idempotently.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = output_folder(spark, path)

    @abstractmethod
    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink for a stream of raw trips."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, raw_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(raw_df).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        with tuned(
            self.spark, MONTH_WRITE_SETTINGS | _get_state_partition_settings(self.spark)
        ):
            return writer.trigger(**trigger).start()

    def run(self, raw_df: DataFrame, every: str | None = None) -> DataFrame:
        """Run the query to termination, logging each batch's row counts, and return the result."""
        query = self.start(raw_df, every)
        last_logged_id, terminated = -1, False
        while not terminated:
            terminated = query.awaitTermination(_POLL_SECONDS)
            for batch_id, counts in batch_counts(query).items():
                if batch_id > last_logged_id:
                    log.info("%s batch %d: %s", type(self).__name__, batch_id, counts)
                    last_logged_id = batch_id
        return self.result()


class TableJob(StreamJob):
    """Base class for streaming jobs that update their tables through ``foreachBatch``."""

    output_mode = "append"

    @abstractmethod
    def plan(self, raw_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return (
            self.plan(raw_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._receive)
        )

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in a stateful stream's session. The union rebinds the
        # batch to the job's session, where AQE splits skewed joins and large month partitions.
        self.apply(
            create_empty_df(self.spark, dict(batch_df.dtypes)).union(batch_df), batch_id
        )


def is_batch_committed(version: Version, batch_id: int) -> bool:
    """Return whether the batch is already committed, so reapplying it would duplicate its rows."""
    return version.notes.get(BATCH_METADATA_KEY, -1) >= batch_id


def append_rows(
    version: Version,
    df: DataFrame,
    replace: Iterable[str] = (),
    notes: Mapping[str, object] | None = None,
) -> None:
    """Publish a version that appends ``df``, overwriting the partitions listed in ``replace``.

    Each batch adds a folder to every partition it writes, so partitions that reach
    `MAX_FOLDERS_PER_MONTH` are compacted.
    """
    months_to_compact = {
        month
        for month, folders in version.folders.items()
        if len(folders) >= MAX_FOLDERS_PER_MONTH
    }
    combined_df = version.read(months_to_compact - {*replace}).unionByName(
        df.select(*version.table.columns)
    )
    version.table.publish(
        version.prepare(combined_df, {*replace, *months_to_compact}, notes)
    )


def add_to_totals(
    version: Version,
    increments_df: DataFrame,
    key_cols: Sequence[str],
    notes: Mapping[str, object],
    months: Sequence[str] | None = None,
) -> None:
    """Publish a version that adds materialized increments to the totals in every non-key column.

    Only the partitions in ``months`` are rewritten. If omitted, they are derived from
    ``increments_df``.
    """
    table = version.table
    if months is None:
        months = table.months_of(increments_df) if version.months else []
    metric_types = {
        name: dtype for name, dtype in table.columns.items() if name not in key_cols
    }
    sum_exprs = (
        F.sum(name).cast(dtype).alias(name) for name, dtype in metric_types.items()
    )
    combined_df = version.read(months).unionByName(increments_df.select(*table.columns))
    table.publish(
        version.prepare(
            combined_df.groupBy(*key_cols).agg(*sum_exprs), replace=months, notes=notes
        )
    )


def batch_counts(query: StreamingQuery) -> dict[int, dict[str, int]]:
    """Return input row counts, observed metrics and state size for each recent non-empty batch."""
    counts = {}
    for progress in query.recentProgress:
        if not progress.numInputRows:
            continue
        metrics = counts[progress.batchId] = {"scanned_rows": progress.numInputRows}
        for observed in progress.observedMetrics.values():
            metrics |= observed.asDict()
        for state_operator in progress.stateOperators:
            metrics["state_rows"] = state_operator.numRowsTotal
    return counts
