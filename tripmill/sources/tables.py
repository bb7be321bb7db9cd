"""Readers for input tables stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill import schemas
from tripmill.operators.cleaning import clean_trips
from tripmill.operators.deliveries import conform_schema

_TABLE_SCHEMAS = {
    "raw_trips": schemas.RAW_TRIPS,
    "warehouse_hours": schemas.WAREHOUSE_HOURS,
    "zones": schemas.ZONES,
    "zone_shapes": schemas.ZONE_SHAPES,
    "landing_objects": schemas.LANDING_OBJECTS,
    "fetch_responses": schemas.FETCH_RESPONSES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(schemas.to_ddl(_TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_delivery(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a trip table with an inferred schema and conform it to the standard types."""
    return conform_schema(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_trips`` and return the rows that pass the cleaning rules."""
    return clean_trips(read_table(spark, data_dir, "raw_trips"))
