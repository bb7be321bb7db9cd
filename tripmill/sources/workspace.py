"""Shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmill.errors import ConfigurationError
from tripmill.schemas import Columns, to_ddl

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder that executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tripmill-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, otherwise a unique output path in the shared workspace."""
    return str(path) if path else f"{shared_root(spark)}/output-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared workspace, truncating its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, giving Spark accurate size statistics.

    `checkpoint` also truncates lineage but inherits the planner's size estimate. In iterative
    self-joins that estimate doubles in digits at each step, until computing it stalls the job.
    """
    path = output_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from unions and joins."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: Columns
) -> DataFrame:
    """Create a small report DataFrame without Python workers. Missing fields become null."""
    records = list(records)
    table = pa.table(
        {name: [record.get(name) for record in records] for name in schema}
    )
    return spark.createDataFrame(table, to_ddl(schema))
