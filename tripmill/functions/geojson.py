"""Strict parsing of zone geometries stored as GeoJSON strings."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    element_at,
    flatten,
    forall,
    from_json,
    get,
    lit,
    radians,
    schema_of_variant,
    sin,
    size,
    transform,
    try_variant_get,
    when,
)

from tripmill.functions.columns import ColumnOrName, as_column

_RINGS_SCHEMA = "array<array<array<double>>>"
_GEOMETRY_SCHEMA = "struct<type: string, coordinates: variant>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_EARTH_RADIUS_MILES = 3958.8


def parse_geometry(text: ColumnOrName) -> Column:
    """Parse ``type`` and ``coordinates``; return null unless the text is exactly one JSON object.

    Spark's parser ignores anything after the first value. No trailing text is valid inside both
    an array and an object, so the text is parsed in both wrappers. Duplicate keys are allowed.
    """

    def parse_wrapped(prefix: str, suffix: str, schema: str) -> Column:
        return from_json(
            concat(lit(prefix), text, lit(suffix)), schema, _STRICT_JSON_OPTIONS
        )

    in_array = parse_wrapped('{"value":[', "]}", "broken string")
    in_object = parse_wrapped(
        '{"value":', "}", f"broken string, value {_GEOMETRY_SCHEMA}"
    )
    return when(
        in_array["broken"].isNull() & in_object["broken"].isNull(), in_object["value"]
    )


def is_polygonal(geometry: ColumnOrName) -> Column:
    """Check whether a parsed geometry's ``type`` is Polygon or MultiPolygon; never null."""
    return coalesce(
        as_column(geometry)["type"].isin("Polygon", "MultiPolygon"), lit(False)
    )


def extract_polygons(geometry: ColumnOrName) -> Column:
    """Return a geometry as nested arrays of polygons, rings and positions, or null if malformed.

    No array may be empty. Every ring must be closed and have at least four positions, each with
    two or more JSON numbers.
    """
    geometry_type = as_column(geometry)["type"]
    coordinates = as_column(geometry)["coordinates"]
    polygons = when(
        geometry_type == "Polygon",
        array(try_variant_get(coordinates, "$", _RINGS_SCHEMA)),
    ).when(
        geometry_type == "MultiPolygon",
        try_variant_get(coordinates, "$", f"array<{_RINGS_SCHEMA}>"),
    )

    def make_validator(
        min_size: int, is_valid: Callable[[Column], Column]
    ) -> Callable[[Column], Column]:
        return lambda items: (size(items) >= min_size) & forall(items, is_valid)

    has_valid_positions = make_validator(
        4, make_validator(2, lambda number: F.abs(number) < math.inf)
    )
    is_polygon = make_validator(
        1, lambda ring: has_valid_positions(ring) & (ring[0] == element_at(ring, -1))
    )
    is_numeric = schema_of_variant(coordinates).rlike("<(BIGINT|DECIMAL|DOUBLE)")
    return when(
        is_numeric, get(F.filter(array(polygons), make_validator(1, is_polygon)), 0)
    )


def extract_points(geometry: ColumnOrName) -> Column:
    """Return the positions of all polygons, including holes, or null if any is malformed."""
    return flatten(flatten(extract_polygons(geometry)))


def square_miles(polygon: ColumnOrName) -> Column:
    """Compute a polygon's spherical area in square miles: its exterior ring minus its holes."""
    signed_areas = transform(
        polygon,
        lambda ring, index: when(index == 0, 1).otherwise(-1) * _ring_area(ring),
    )
    return _total(signed_areas) * _EARTH_RADIUS_MILES**2


def _ring_area(ring: Column) -> Column:
    """Compute ring area on the unit sphere by the trapezoid rule (Chamberlain and Duquette, 2007)."""

    def trapezoid_area(start: Column, index: Column) -> Column:
        end = ring[(index + 1) % size(ring)]
        height = (sin(radians(start[1])) + sin(radians(end[1]))) / 2
        return radians(end[0] - start[0]) * height

    return F.abs(_total(transform(ring, trapezoid_area)))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
