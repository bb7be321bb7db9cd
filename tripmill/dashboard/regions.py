"""Region map export for the dashboard: a GeoJSON FeatureCollection with one feature per zone."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from tripmill.dashboard.maps import with_polygons, with_zone_trips, zone_polygons
from tripmill.sources.files import Folder
from tripmill.sources.tables import read_table
from tripmill.sources.workspace import checkpoint, output_folder

log = logging.getLogger(__name__)

MAP_FILE = "zones.geojson"

_FEATURE_COLLECTION_SCHEMA = """features array<struct<
    geometry: struct<type: string, coordinates: array<array<array<array<double>>>>>,
    properties: struct<zone_id: bigint, zone_name: string, borough: string, trips: bigint>
>>"""


def build_regions(
    warehouse: DataFrame, shapes: DataFrame, zones: DataFrame
) -> DataFrame:
    """Build a GeoJSON feature for each zone with geometry, from its distinct polygons and trips."""
    sorted_polygons = sort_array(collect_list(struct("place", "polygon")))["polygon"]
    geometries = (
        zone_polygons(shapes)
        .groupBy("zone_id")
        .agg(sorted_polygons.alias("coordinates"))
    )
    return (
        with_zone_trips(geometries, warehouse)
        .join(zones, "zone_id", "left")
        .select(
            lit("Feature").alias("type"),
            col("zone_id").alias("id"),
            struct(lit("MultiPolygon").alias("type"), "coordinates").alias("geometry"),
            struct("zone_id", "zone_name", "borough", "trips").alias("properties"),
        )
    )


def find_skipped_features(shapes: DataFrame) -> DataFrame:
    """Return the ``feature_id`` and ``reason`` for each feature excluded from the map."""
    reason = when(isnull("zone_id"), "no zone").when(
        isnull("polygons"), "malformed outline"
    )
    return with_polygons(shapes).select("feature_id", reason.alias("reason")).dropna()


def write_region_map(
    warehouse: DataFrame, shapes: DataFrame, zones: DataFrame, folder: str
) -> dict[int, str]:
    """Write or overwrite `MAP_FILE` in ``folder`` and return skip reasons keyed by feature ID.

    File size scales with the number of zones, not trips. Features are materialized before the file
    is opened.
    """
    regions = build_regions(warehouse, shapes, zones).orderBy("id")
    features = checkpoint(
        regions.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    )

    def iter_chunks() -> Iterator[bytes]:
        yield b'{"type":"FeatureCollection","features":['
        for index, (feature,) in enumerate(features.toLocalIterator()):
            yield (b",\n" if index else b"\n") + feature.encode()
        yield b"\n]}\n"

    Folder(warehouse.sparkSession, folder).write(MAP_FILE, iter_chunks())
    skipped = dict(sorted(find_skipped_features(shapes).collect()))
    if skipped:
        log.warning("features left off the map: %s", skipped)
    return skipped


def export_zone_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the region map for ``warehouse_hours`` and read its features back from the file."""
    folder = output_folder(spark, output_dir)
    table_names = ("warehouse_hours", "zone_shapes", "zones")
    write_region_map(
        *(read_table(spark, data_dir, name) for name in table_names), folder
    )
    collection = spark.read.schema(_FEATURE_COLLECTION_SCHEMA).json(
        f"{folder}/{MAP_FILE}", multiLine=True
    )
    polygons = col("geometry.coordinates")
    return collection.select(inline("features")).select(
        "properties.*",
        size(polygons).alias("polygons"),
        size(flatten(flatten(polygons))).cast("bigint").alias("positions"),
        to_json("geometry").alias("geometry"),
    )
