"""Tests for timestamp, exact arithmetic, month and GeoJSON helpers against pure Python results."""

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit

from tests.builders import at, make_df, rows, values
from tripmill.functions import clock, exact
from tripmill.functions.columns import strict_cast
from tripmill.functions.geojson import (
    is_polygonal,
    extract_points,
    parse_geometry,
    square_miles,
)
from tripmill.functions.months import validate_months, months_of_year, shift_month

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)
amounts = st.one_of(
    st.integers(1, 49_999).map(lambda cents: cents / 100),
    st.integers(1, 499_999).map(lambda mills: mills / 1000),
    st.floats(0.001, 499.999),
)
EPOCH = datetime(1970, 1, 1)


@few_examples
@given(
    st.lists(
        st.datetimes(datetime(1800, 1, 1), datetime(2200, 1, 1)),
        min_size=1,
        unique=True,
    )
)
@example(
    [
        at("2016-03-13 02:30"),
        at("2016-11-06 01:30"),
        at("1969-12-31 23:59:59.500"),
        EPOCH,
    ]
)
def test_clock_functions_ignore_session_time_zone(spark, times):
    hour = clock.hour_number("time")
    result = make_df(
        spark, [{"time": time} for time in times], {"time": "timestamp_ntz"}
    ).select(
        clock.from_epoch_micros(clock.epoch_micros("time")),
        clock.epoch_micros("time"),
        clock.hour_start(hour),
        clock.hour_of_day(hour),
        clock.weekday(hour),
        clock.month_label("time"),
    )
    assert rows(result) == [
        (
            time,
            (time - EPOCH) // timedelta(microseconds=1),
            time.replace(minute=0, second=0, microsecond=0),
            time.hour,
            time.isoweekday(),
            f"{time:%Y-%m}",
        )
        for time in sorted(times)
    ]


def test_month_label_uses_four_digit_year_for_extreme_dates(spark):
    times = [
        at("0001-01-01"),
        at("0999-12-31"),
        at("1000-10-01"),
        at("9999-12-31 23:59"),
        None,
    ]
    df = make_df(spark, [{"time": time} for time in times], {"time": "timestamp_ntz"})
    labels = df.select(clock.month_label("time").alias("label"))
    assert values(labels, "label") == ["0001-01", "0999-12", "1000-10", "9999-12", None]


@few_examples
@given(st.lists(amounts | amounts.map(lambda amount: -amount), min_size=1, unique=True))
@example([1.005, -1.005, 2.675, 0.004999, 1e-300, 999_999_999.995])
def test_cents_rounds_decimal_representation_half_up(spark, given_amounts):
    df = make_df(
        spark, [{"amount": amount} for amount in given_amounts], {"amount": "double"}
    )
    assert rows(df.select("amount", exact.cents_to_decimal(exact.cents("amount")))) == [
        (amount, Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for amount in sorted(given_amounts)
    ]


@few_examples
@given(st.lists(st.lists(amounts, min_size=1, max_size=6), min_size=1, max_size=30))
@example(
    [[1.0, 1.01], [1.005], [0.004, 0.006], [0.0040000000000001, 0.0059999999999999]]
)
@example(
    [[0.0040000000000001, 0.0059999999999998], [0.01, 1e-300], [499.99999999999994]]
)
def test_means_are_exact(spark, groups):
    records = [
        {"key": key, "amount": amount}
        for key, group in enumerate(groups)
        for amount in group
    ]
    df = make_df(spark, records, {"key": "int", "amount": "double"})
    means = [
        sum(Fraction(repr(amount)) for amount in group) / len(group) for group in groups
    ]
    mean = exact.mean_from_sum_parts(*exact.exact_sum_parts("amount"), F.count("*"))
    assert rows(df.groupBy("key").agg(mean)) == [
        (key, math.floor(mean * 100 + Fraction(1, 2))) for key, mean in enumerate(means)
    ]


def test_half_up_and_half_even_division_round_ties_correctly(spark):
    cases = [(total, count) for total in range(-15, 16) for count in (1, 2, 3, 4, 6)]
    total, count = col("total"), col("count")
    result = spark.createDataFrame(cases, "total bigint, count bigint").select(
        "*", exact.divide_half_up(total, count), exact.divide_half_even(total, count)
    )
    assert rows(result) == [
        (a, b, int((Decimal(a) / b).quantize(1, ROUND_HALF_UP)), round(Fraction(a, b)))
        for a, b in cases
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("value", "kind"), [(2**31, "int"), (1e8, "decimal(10,2)"), (3e9, "int")]
)
def test_strict_cast_fails_on_overflow(spark, setting, ansi, value, kind):
    setting("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="figure does not fit"):
        spark.range(1).select(strict_cast(col("id") + value, kind, "figure")).collect()


@pytest.mark.parametrize(
    "months",
    [["2016-13"], ["2016-1"], ["2016-01\n"], ["../2016-01"], ["2016-01", "2016-01"]],
)
def test_invalid_months_are_rejected(months):
    with pytest.raises(ValueError):
        validate_months(months)


def test_months_shift_across_years():
    assert [shift_month("2016-01", offset) for offset in (-1, 0, 12)] == [
        "2015-12",
        "2016-01",
        "2017-01",
    ]
    assert months_of_year(2017)[::11] == ["2017-01", "2017-12"]


def test_is_polygonal_requires_valid_json_with_polygon_type(spark):
    # The inputs expected to return False are intentionally malformed.
    expected = {
        ' {"type": "Polygon"} ': True,
        '{"coordinates": [], "type": "MultiPolygon"}': True,
        '{"note": 1, "type": "Polygon", "note": {"a": 1, "a": 2}}': True,
        '{"type": "Polygon"': False,
        '{"type": "Polygon"} x': False,
        '{"type": "Polygon"}]': False,
        '{"type": "Polygon"}, "other": 1': False,
        '{"type": "Polygon"}, {"type": "Polygon"}': False,
        '{"type": "Polygon",}': False,
        '{"type": "Polygon", "coordinates": NaN}': False,
        "{'type': 'Polygon'}": False,
        '[{"type": "Polygon"}]': False,
        '{"Type": "Polygon"}': False,
        "": False,
        None: False,
    }
    df = make_df(spark, [{"text": text} for text in expected], {"text": "string"})
    assert (
        dict(rows(df.select("text", is_polygonal(parse_geometry("text"))))) == expected
    )


@pytest.mark.parametrize(
    "coordinates",
    [
        *(
            "[[1, 2]]",
            "[[[1]]]",
            "[[[1, null]]]",
            "[[[[1, 2]]]]",
            "7",
            "[]",
            "[[]]",
            "null",
        ),
        *(
            f"[[[0, 0], [1, 0], {invalid_point}, [0, 0]]]"
            for invalid_point in ("[1]", "[1, null]", "[1, 1e999]")
        ),
        "[[[0, 0], [1, 0], [0, 0]]]",
    ],
)
def test_extract_points_returns_null_for_malformed_geometry(spark, coordinates):
    text = lit(f'{{"type": "Polygon", "coordinates": {coordinates}}}')
    points = spark.range(1).select(extract_points(parse_geometry(text)).alias("points"))
    assert values(points, "points") == [None]


def test_area_decreases_with_latitude_and_excludes_holes(spark):
    def make_square(lat, side):
        return [[0, lat], [side, lat], [side, lat + side], [0, lat + side], [0, lat]]

    # 0.01 degrees of latitude is 0.691 miles; at 60 degrees north, 0.01 of longitude is half that.
    polygons = [
        [make_square(0, 0.01)],
        [make_square(0, 0.01)[::-1]],
        [make_square(0, 0.01)[:-1]],
        [make_square(60, 0.01)],
        [make_square(0, 0.02), make_square(0, 0.01)],
        [[]],
    ]
    parsed = (
        from_json(lit(str(rings)), "array<array<array<double>>>") for rings in polygons
    )
    (areas,) = rows(spark.range(1).select(*map(square_miles, parsed)))
    assert areas == pytest.approx(
        [0.691**2 * n for n in (1, 1, 1, 0.5, 3, 0)], rel=1e-3
    )
