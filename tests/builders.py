"""Builders for small test tables. Data goes through Arrow to keep timestamps timezone-naive."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.cleaning import clean_trips
from tripmill.schemas import (
    DROPOFF,
    PICKUP,
    RAW_TRIPS,
    WAREHOUSE_HOURS,
    ZONE_SHAPES,
    ZONES,
    Columns,
    to_ddl,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(time: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def trip(
    pickup="2016-01-05 10:00:00", seconds=600, route=(1, 2), file=None, **changes
) -> dict:
    """Build a valid raw trip. ``file`` sets ``source_month`` and defaults to the pickup month."""
    start = at(pickup)
    return {
        "source_month": file or start.isoformat()[:7],
        "vendorid": 1,
        PICKUP: start,
        DROPOFF: start + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 2.5,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": route[0],
        "dolocationid": route[1],
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        **changes,
    }


def stored(
    zone_id=1, time="2016-01-05 10:00:00", trips=1, fare="10", miles="2.5", minutes=10
) -> dict:
    """Build a ``warehouse_hours`` record."""
    fare, miles = (None if value is None else Decimal(value) for value in (fare, miles))
    return dict(
        zip(
            WAREHOUSE_HOURS,
            (zone_id, at(time), trips, fare, miles, minutes),
            strict=True,
        )
    )


def table(records: Iterable[dict], columns: Columns = RAW_TRIPS) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(records), schema)


def make_df(
    spark: SparkSession, records: Iterable[dict], columns: Columns = RAW_TRIPS
) -> DataFrame:
    return spark.createDataFrame(table(records, columns), to_ddl(columns))


def cleaned(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return clean_trips(make_df(spark, records))


def write_parquet_file(path: Path | str, data: pa.Table | list[dict]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(data if isinstance(data, pa.Table) else table(data), path)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    collected = [tuple(record.values()) for record in selected_df.toArrow().to_pylist()]
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def list_data_files(directory: Path | str) -> set[Path]:
    return {path for path in Path(directory).rglob("part-*") if path.is_file()}


def warehouse(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, records, WAREHOUSE_HOURS)


def make_zone_lookup(spark: SparkSession, boroughs: dict[int, str | None]) -> DataFrame:
    """Build a zone lookup table from a zone id to borough mapping, naming each zone by its id."""
    records = (
        {"zone_id": z, "borough": b, "zone_name": f"Zone {z}"}
        for z, b in boroughs.items()
    )
    return make_df(spark, records, ZONES)


def make_square_ring(x: float, y: float, side: float = 1) -> list[list[float]]:
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def make_zone_shapes(
    spark: SparkSession, *geometries: tuple[int | None, list]
) -> DataFrame:
    """Build one MultiPolygon feature per ``(zone_id, polygons)`` pair, with sequential ids."""
    geojson_strings = (
        json.dumps({"type": "MultiPolygon", "coordinates": polygons})
        for _, polygons in geometries
    )
    records = (
        {
            "feature_id": feature_id,
            "zone_id": geometries[feature_id][0],
            "geojson": geojson,
        }
        for feature_id, geojson in enumerate(geojson_strings)
    )
    return make_df(spark, records, ZONE_SHAPES)
