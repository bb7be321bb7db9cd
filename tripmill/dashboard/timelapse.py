"""Render the heat map as one image per month, using a shared colour scale.

Polygons are rasterized once, by scanline: each pixel is tested only against the edges that
intersect its row.
"""

import struct
import zlib
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    bool_and,
    col,
    collect_list,
    concat,
    exists,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lpad,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from tripmill.dashboard.maps import zone_polygons
from tripmill.functions.clock import month_label, month_start
from tripmill.operators.zone_hours import sum_warehouse_trips
from tripmill.sources.files import Folder
from tripmill.sources.tables import read_table
from tripmill.sources.workspace import checkpoint, output_folder

DEFAULT_SIZE = 128

# RGBA colours for minimum intensity, maximum intensity and pixels outside any zone.
_QUIET = (255, 245, 200, 255)
_BUSY = (130, 0, 40, 255)
_BACKGROUND = "00000000"
_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PNG_8_BIT_RGBA = bytes([8, 6, 0, 0, 0])


class _PixelAxis(NamedTuple):
    """A coordinate range divided into equally sized pixels."""

    start: float
    end: float
    pixels: int

    def centre(self, pixel: str) -> Column:
        return self.start + (col(pixel) + 0.5) * (self.end - self.start) / self.pixels

    def near(self, first: Column, second: Column) -> Column:
        """Return pixel indices between two coordinates, padded by one per side for rounding error."""
        extent = lit(self.end - self.start)
        max_index = lit(self.pixels - 1)
        bounds = [
            try_divide(value - self.start, extent) * self.pixels
            for value in (first, second)
        ]
        low = floor(least(*bounds)) - 1
        high = floor(greatest(*bounds)) + 1
        return sequence(greatest(low, lit(0)), least(high, max_index)).cast(
            "array<int>"
        )


def rasterize_zones(shapes: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Return the ``zone_id`` of each pixel in a zone; ``x`` increases eastward, ``y`` southward.

    The overall bounding box is divided into ``size`` by ``size`` pixels. Each pixel gets the lowest
    zone ID among the polygons containing its centre. Boundaries are included and holes excluded.
    """
    edges = checkpoint(_explode_edges(zone_polygons(shapes)))
    bbox = (
        edges.agg(F.min("x1"), F.max("x1"), F.max("y1"), F.min("y1")).fillna(0).first()
    )
    x_axis = _PixelAxis(*bbox[:2], size)
    y_axis = _PixelAxis(*bbox[2:], size)
    lon, lat = x_axis.centre("x"), y_axis.centre("y")

    def cross_product(edge: Column) -> Column:
        return (edge.x2 - edge.x1) * (lat - edge.y1) - (edge.y2 - edge.y1) * (
            lon - edge.x1
        )

    def is_on_edge(edge: Column) -> Column:
        in_x_range = lon.between(least(edge.x1, edge.x2), greatest(edge.x1, edge.x2))
        return in_x_range & (cross_product(edge) == 0)

    def crosses_eastward_ray(edge: Column) -> Column:
        return ((edge.y1 > lat) != (edge.y2 > lat)) & (
            (cross_product(edge) > 0) == (edge.y2 > edge.y1)
        )

    is_inside_ring = F.size(F.filter("edges", crosses_eastward_ray)) % 2 == 1
    passes_ring_test = exists("edges", is_on_edge) | (
        is_inside_ring == (col("ring") == 0)
    )
    return (
        edges.withColumn("y", explode(y_axis.near(col("y1"), col("y2"))))
        .filter(lat.between(least("y1", "y2"), greatest("y1", "y2")))
        .groupBy("zone_id", "place", "ring", "y")
        .agg(
            collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
            x_axis.near(F.min(least("x1", "x2")), F.max(greatest("x1", "x2"))).alias(
                "span"
            ),
        )
        .withColumn("x", explode("span"))
        .groupBy("zone_id", "place", "x", "y")
        .agg(((F.min("ring") == 0) & bool_and(passes_ring_test)).alias("holds"))
        .filter("holds")
        .groupBy("x", "y")
        .agg(F.min("zone_id").alias("zone_id"))
    )


def _explode_edges(polygons: DataFrame) -> DataFrame:
    """Return one row per edge of each ``ring``, from (``x1``, ``y1``) to (``x2``, ``y2``)."""
    rings = polygons.select(
        "zone_id", "place", posexplode("polygon").alias("ring", "points")
    )
    endpoints = (
        F.slice("points", end, F.size("points") - 1).alias(f"end{end}")
        for end in (1, 2)
    )
    return rings.select(
        "zone_id", "place", "ring", inline(arrays_zip(*endpoints))
    ).selectExpr(
        "zone_id",
        "place",
        "ring",
        "end1[0] x1",
        "end1[1] y1",
        "end2[0] x2",
        "end2[1] y2",
    )


def draw_timelapse(
    warehouse: DataFrame, shapes: DataFrame, output_dir: str, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Write ``YYYY-MM.png`` for each month with trips, and return the pixels that have a zone.

    A pixel's ``intensity`` is its zone's ``trips`` divided by the maximum over all pixels and months.
    """
    spark = warehouse.sparkSession
    month = month_start("pickup_datetime").alias("pickup_month")
    totals = sum_warehouse_trips(warehouse, month, "zone_id")
    totals = checkpoint(totals.withColumn("pickup_month", month_label("pickup_month")))
    months = sorted(
        label for (label,) in totals.select("pickup_month").distinct().collect()
    )
    grid = spark.range(size * size).selectExpr(
        f"int(id % {size}) x", f"int(id div {size}) y"
    )
    frames = checkpoint(
        grid.join(rasterize_zones(shapes, size), ["x", "y"], "left")
        .withColumn("pickup_month", explode(lit(months).cast("array<string>")))
        .join(totals, ["pickup_month", "zone_id"], "left")
        .select("pickup_month", "x", "y", "zone_id", zeroifnull("trips").alias("trips"))
    )
    max_trips = frames.agg(F.max("trips")).first()[0] or 1
    frames = frames.withColumn("intensity", col("trips") / max_trips)
    _write_images(frames, Folder(spark, output_dir), size)
    return frames.dropna(subset="zone_id")


def _write_images(frames: DataFrame, folder: Folder, size: int) -> None:
    """Build RGBA scanlines in Spark, then encode and write one PNG per month on the driver."""
    # Trips are skewed toward a few zones. A square-root scale keeps the rest distinguishable.
    scaled_intensity = sqrt("intensity")
    channels = (
        lpad(F.hex(F.round(low + (high - low) * scaled_intensity).cast("int")), 2, "0")
        for low, high in zip(_QUIET, _BUSY, strict=True)
    )
    colour = when(isnull("zone_id"), _BACKGROUND).otherwise(concat(*channels))
    colours = sort_array(collect_list(F.struct("x", colour.alias("colour"))))["colour"]
    scanline = unhex(array_join(colours, "")).alias("line")
    scanlines = frames.groupBy("pickup_month", "y").agg(scanline)
    sorted_scanlines = scanlines.orderBy("pickup_month", "y").toLocalIterator()
    for month, rows in groupby(sorted_scanlines, lambda row: row.pickup_month):
        chunks = (
            b"IHDR" + struct.pack(">II", size, size) + _PNG_8_BIT_RGBA,
            b"IDAT" + zlib.compress(b"".join(b"\0" + row.line for row in rows)),
            b"IEND",
        )
        folder.write(f"{month}.png", [_PNG_SIGNATURE, *map(_encode_png_chunk, chunks)])


def _encode_png_chunk(chunk: bytes) -> bytes:
    return (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
    )


def render_timelapse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = DEFAULT_SIZE,
) -> DataFrame:
    """Render monthly heat maps from ``warehouse_hours`` and ``zone_shapes``; return zone pixels."""
    tables = (
        read_table(spark, data_dir, name) for name in ("warehouse_hours", "zone_shapes")
    )
    return draw_timelapse(*tables, output_folder(spark, output_dir), size)
