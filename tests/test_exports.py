"""Tests for exports to downstream tools: plain Parquet, the region map and timelapse images."""

import json
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    list_data_files,
    rows,
    make_zone_shapes,
    make_square_ring,
    stored,
    warehouse,
    make_zone_lookup,
)
from tests.comparison import assert_same_table
from tripmill.dashboard.regions import MAP_FILE, export_zone_map, write_region_map
from tripmill.dashboard.timelapse import draw_timelapse, rasterize_zones
from tripmill.errors import ConfigurationError
from tripmill.plans.export import export_hours


def test_export_overwrites_previous_export_and_removes_stale_rows(spark, tmp_path):
    current_rows = [stored(1, "2016-03-13 02:00", fare="10.01")] * 2 + [
        stored(None, None, None)
    ]
    export_hours(
        warehouse(spark, [*current_rows, stored(2, "2016-03-01"), stored()]),
        str(tmp_path),
    )
    counts = export_hours(warehouse(spark, current_rows), str(tmp_path))

    exported_counts = {
        month: metrics["exported_rows"] for month, metrics in counts.items()
    }
    assert exported_counts == {"2016-01": 0, "2016-03": 2, "undated": 1}
    exported_df = spark.read.parquet(str(tmp_path))
    assert rows(exported_df, "pickup_month") == [
        ("2016-03",),
        ("2016-03",),
        ("undated",),
    ]
    assert_same_table(exported_df.drop("pickup_month"), warehouse(spark, current_rows))
    arrow_table = pa.concat_tables(
        pq.ParquetFile(file).read() for file in list_data_files(tmp_path)
    )
    assert_same_table(arrow_table, warehouse(spark, current_rows))


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ConfigurationError):
        export_hours(warehouse(spark, [stored()]), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_region_map_is_single_feature_collection_overwritten_on_rerun(spark, tmp_path):
    square_with_hole = [make_square_ring(5, 5, 4), make_square_ring(6, 6)]
    small_square = [make_square_ring(-0.000012, 1e-7)]
    # The last two geometries are intentionally malformed.
    shapes = [
        (7, [square_with_hole, small_square]),
        (7, [[make_square_ring(5.0, 5.0, 4), make_square_ring(6, 6)]]),
        (3, [small_square]),
    ]
    shapes += [
        (None, [small_square]),
        (8, []),
        (9, [small_square, [make_square_ring(0, 0)[1:]]]),
    ]
    tables = make_zone_shapes(spark, *shapes), make_zone_lookup(
        spark, {7: 'Süd, "alt"'}
    )
    write_region_map(warehouse(spark, [stored(3, trips=10**9)]), *tables, str(tmp_path))
    skipped = write_region_map(
        warehouse(spark, [stored(7)] * 2), *tables, str(tmp_path)
    )

    def make_feature(polygons, *values):
        properties = dict(
            zip(("zone_id", "zone_name", "borough", "trips"), values, strict=True)
        )
        geometry = {"type": "MultiPolygon", "coordinates": polygons}
        return {
            "type": "Feature",
            "id": values[0],
            "geometry": geometry,
            "properties": properties,
        }

    assert skipped == {3: "no zone", 4: "malformed outline", 5: "malformed outline"}
    assert json.loads((tmp_path / MAP_FILE).read_text(encoding="utf-8")) == {
        "type": "FeatureCollection",
        "features": [
            make_feature([small_square], 3, None, None, 0),
            make_feature(
                [square_with_hole, small_square], 7, "Zone 7", 'Süd, "alt"', 2
            ),
        ],
    }


@pytest.mark.parametrize("folder", ["typical_dir", "empty_dir"])
def test_map_report_matches_geojson_file(spark, request, tmp_path, folder):
    report = export_zone_map(spark, request.getfixturevalue(folder), str(tmp_path))
    features = json.loads((tmp_path / MAP_FILE).read_text(encoding="utf-8"))["features"]
    assert bool(features) == (folder == "typical_dir")
    for (*fields, geometry), feature in zip(rows(report), features, strict=True):
        polygons = feature["geometry"]["coordinates"]
        position_count = sum(len(ring) for polygon in polygons for ring in polygon)
        assert fields == [
            *feature["properties"].values(),
            len(polygons),
            position_count,
        ]
        assert json.loads(geometry) == feature["geometry"]


def test_rasterize_includes_boundaries_excludes_holes_and_prefers_lowest_zone_id(spark):
    square_with_hole = [make_square_ring(0, 0, 4), make_square_ring(0.5, 0.5, 2)]
    triangle = [[[2, 5], [5, 2], [5, 5], [2, 5]]]
    pixels = rasterize_zones(
        make_zone_shapes(spark, (2, [square_with_hole]), (1, [triangle])), size=5
    )
    zone_by_pixel = {(x, y): str(zone) for x, y, zone in rows(pixels)}
    raster = [
        "".join(zone_by_pixel.get((x, y), ".") for x in range(5)) for y in range(5)
    ]
    assert raster == ["..111", "22211", "22221", "2.22.", "2222."]


def read_png(path: Path) -> np.ndarray:
    content = path.read_bytes()
    width, height = struct.unpack(">II", content[16:24])
    assert (
        content[:8] == b"\x89PNG\r\n\x1a\n"
        and content[-12:] == b"\0\0\0\0IEND\xaeB`\x82"
    )
    scanlines = np.frombuffer(zlib.decompress(content[41:-16]), np.uint8).reshape(
        height, -1
    )
    return scanlines[:, 1:].reshape(height, width, 4)


def test_timelapse_uses_same_colour_scale_for_all_months(spark, tmp_path):
    shapes = make_zone_shapes(
        spark, (1, [[make_square_ring(0, 1)]]), (2, [[make_square_ring(1, 0)]])
    )
    hourly_rows = [
        stored(1, trips=2),
        stored(2, "2016-02-01", 2),
        stored(1, "2016-02-01", 8),
    ]
    hourly_rows.append(stored(9, "2016-03-01", 1000))
    pixels = draw_timelapse(
        warehouse(spark, hourly_rows), shapes, str(tmp_path), size=2
    )

    assert [row[-1] for row in rows(pixels)] == [0.25, 0, 1, 0.25, 0, 0]
    january, february, march = (
        read_png(tmp_path / f"2016-0{month}.png") for month in (1, 2, 3)
    )
    assert january[:, :, 3].tolist() == [[255, 0], [0, 255]]
    assert (january[0, 0] == february[1, 1]).all()
    assert february[0, 0].sum() < january[0, 0].sum() < march[0, 0].sum()
