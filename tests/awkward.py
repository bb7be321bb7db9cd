"""Generate a synthetic test dataset covering the edge cases that the table schemas allow.

Trips cluster around DST transitions, month ends and the Unix epoch. Amounts include fractional
cents, rounding ties, cleaning thresholds and NaNs. A third of the rows are duplicates of one trip.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from tests.builders import at, stored, table, trip, write_parquet_file
from tripmill import schemas

_EDGE_CASE_TIMESTAMPS = (
    "1969-12-31 23:30:00",
    "2015-03-31 23:00:00",
    "2015-12-31 23:15:00",
    "2016-01-31 23:00:00",
    "2016-02-29 22:30:00",
    "2016-03-06 01:30:00",
    "2016-03-13 01:30:00",
    "2016-03-16 23:30:00",
    "2016-06-15 08:00:00",
    "2016-06-15 16:00:00",
    "2016-10-31 23:00:00",
    "2016-11-06 00:45:00",
    "2016-12-24 23:00:00",
    "2016-12-31 23:00:00",
    "2071-06-03 10:00:00",
)
_SOURCE_MONTHS = (
    "2015-12",
    "2016-01",
    "2016-02",
    "2016-03",
    "2016-06",
    "2016-10",
    "2016-11",
    "2016-12",
)
_ZONE_IDS = (-1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 2**40)
_BAD_NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -2.675,
    100.0,
    500.0,
    1e9,
    1e300,
)
_REISSUED_SCHEMA = {
    **{
        name: dtype
        for name, dtype in schemas.RAW_TRIPS.items()
        if name != "congestion_surcharge"
    },
    "passenger_count": "bigint",
    "ratecodeid": "int",
    "payment_type": "int",
    "booking_fee": "double",
}


def _random_timestamp(rng: random.Random):
    offset = timedelta(
        seconds=rng.choice([300 * rng.randrange(24), rng.randrange(7200)]),
        microseconds=rng.choice([0, 0, 0, 0, 1, 500_000, 999_999]),
    )
    return at(rng.choice(_EDGE_CASE_TIMESTAMPS)) + offset


def _random_amount(rng: random.Random) -> float:
    whole_cent_amount = rng.randrange(1, 3000) / 100
    fractional_cent_amount = rng.choice(
        [1.005, 2.675, 0.004, 1e-9, 10 + rng.random() / 100, 0.1 + 0.2]
    )
    return rng.choice(
        [
            whole_cent_amount,
            whole_cent_amount,
            fractional_cent_amount,
            rng.uniform(1, 20),
        ]
    )


def _random_trip(rng: random.Random) -> dict:
    pickup = _random_timestamp(rng)
    pickup_month = pickup.isoformat()[:7]
    seconds = rng.choice([59, 59.5, 60, 300, 900, 3600, 10_800, 10_801, 0, -60])
    seconds = rng.choice([seconds, rng.randrange(60, 4000), 300 * rng.randrange(1, 12)])
    row = trip(
        pickup,
        seconds,
        (rng.choice(_ZONE_IDS), rng.choice(_ZONE_IDS)),
        (
            pickup_month
            if pickup_month in _SOURCE_MONTHS and rng.random() < 0.8
            else rng.choice(_SOURCE_MONTHS)
        ),
        vendorid=rng.choice([1, 1, 2, 7, None]),
        passenger_count=rng.choice(
            [1, 1, 2, 3, 4, 5, 6, 0.5, 2.25, 2.5, 3.5, 3.75, 5.5]
        ),
        trip_distance=rng.choice(
            [_random_amount(rng), _random_amount(rng), seconds / 45]
        ),
        ratecodeid=rng.choice([1, 1, 1, 2, None]),
        store_and_fwd_flag=rng.choice(["N", " y ", "", None]),
        payment_type=rng.choice([0, 1, 1, 2, None]),
        fare_amount=_random_amount(rng) if rng.random() < 0.98 else 499.996,
        extra=rng.choice([None, 0.0, -0.0, 0.5, 0.005]),
        tip_amount=rng.choice([0.0, _random_amount(rng)]),
        total_amount=_random_amount(rng),
    )
    if rng.random() < 0.15:
        column = rng.choice(list(schemas.RAW_TRIPS)[1:])
        row[column] = (
            rng.choice(_BAD_NUMBERS) if schemas.RAW_TRIPS[column] == "double" else None
        )
    return row


def raw_trips(rng: random.Random) -> list[dict]:
    rows = [_random_trip(rng) for _ in range(2400)]
    for row in rng.choices(rows[:150], k=300):
        overrides = rng.choice(
            [
                {},
                {"source_month": rng.choice(_SOURCE_MONTHS)},
                {"total_amount": _random_amount(rng)},
                {"total_amount": -(row["total_amount"] or 0)},
            ]
        )
        rows.append(row | overrides)
    rows += [trip("2016-03-13 02:30:00")] * (len(rows) // 2)
    rows.append(trip("2016-08-01 00:00:00", seconds=5))
    rows.append(trip("2016-08-02 00:00:00", file="2016-07"))
    rng.shuffle(rows)
    return rows


def _generate_reissued_trips(
    rng: random.Random, original_trips: list[dict]
) -> list[dict]:
    def to_int_or_none(value):
        return int(value) if value is not None and abs(value) < 1000 else None

    rows = [
        row
        for row in original_trips
        if row["source_month"] == "2016-03" and rng.random() < 0.9
    ]
    rows += [row | {"fare_amount": 77.0, "booking_fee": 1.5} for row in rows[:20]]
    rows += [
        trip("2016-06-15 08:00:00", passenger_count=None),
        trip("2016-09-09 09:00:00"),
    ]
    int_columns = ("passenger_count", "ratecodeid")
    return [
        row | {name: to_int_or_none(row[name]) for name in int_columns} for row in rows
    ]


def _generate_warehouse_hours(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1200):
        timestamp = _random_timestamp(rng)
        row = stored(
            rng.choice(_ZONE_IDS),
            rng.choice(
                [timestamp, timestamp.replace(minute=0, second=0, microsecond=0)]
            ),
            rng.choice([1, 1, 1, 2, 3, 0, -4]) if rng.random() < 0.99 else 2**31 - 1,
            rng.choice(["10.01", "10.02", "-0.03", "0", "99999999.99"]),
            rng.choice(["1.11", "2.50", "-2.51"]),
            rng.choice([10, 11, 12, -3]),
        )
        if rng.random() < 0.2:
            row[rng.choice(list(row))] = None
        rows.append(row)
    return rows + rows[:100]


def _generate_zone_shapes() -> list[dict]:
    def make_square_ring(x, y, side=1):
        return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]

    def to_geojson(geometry_type, coordinates):
        return json.dumps({"coordinates": coordinates, "type": geometry_type})

    # Some geometries are intentionally malformed.
    geometries = [
        (1, to_geojson("Polygon", [make_square_ring(0, 0)])),
        (1, to_geojson("Polygon", [make_square_ring(0, 0)])),
        (
            2,
            to_geojson(
                "Polygon", [make_square_ring(1.0, 1.0, 4), make_square_ring(2, 2)]
            ),
        ),
        (
            3,
            to_geojson(
                "MultiPolygon", [[make_square_ring(20, 20)], [make_square_ring(2, 2)]]
            ),
        ),
        (4, to_geojson("Polygon", [make_square_ring(0, 1)])[:-9]),
        (4, to_geojson("Polygon", [make_square_ring(0, 1)]) + "}"),
        (5, None),
        (6, to_geojson("Point", [0, 0])),
        (6, to_geojson("polygon", [make_square_ring(0, 0)])),
        (8, to_geojson("Polygon", [[[-0.0, -0.0], [-1, 0], [-1, -1], [-0.0, -0.0]]])),
        (9, to_geojson("Polygon", [make_square_ring(50, 50)])),
        (None, to_geojson("Polygon", [make_square_ring(50, 51)])),
    ]
    return [
        {"feature_id": feature_id, "zone_id": zone_id, "geojson": geojson}
        for feature_id, (zone_id, geojson) in enumerate(geometries)
    ]


def _to_records(columns: schemas.Columns, *rows: tuple) -> list[dict]:
    return [dict(zip(columns, row, strict=True)) for row in rows]


def write_tables(output_dir: Path, with_rows: bool = True, seed: int = 1) -> str:
    """Write all input tables to ``output_dir`` as Parquet and return its path."""
    rng = random.Random(seed)
    raw = raw_trips(rng)
    zones = _to_records(
        schemas.ZONES,
        (1, "North", "Harbour", "Core"),
        (2, "North", "Harbour", "Airports"),
        (3, "north ", 'Mill, "Old"', "airports"),
        (4, None, None, None),
        (5, "Süd", "Heath", "Outer"),
        (6, "", "Quay", "Airports "),
        (9, "Süd", "Island", "Airports"),
    )
    landing_objects = _to_records(
        schemas.LANDING_OBJECTS,
        ("2016-01.parquet", 1_000_001),
        ("2016-02.parquet", 1_000_000),
        ("2016-03.parquet", 0),
        ("2016-04.PARQUET", 5_000_000),
        ("2016-05.parquet ", 5_000_000),
        ("2016-08.parquet", 5_000_000),
        ("2016-09.parquet", 5_000_000),
        ("2016-12.parquet", 5_000_000),
    )
    responses = _to_records(
        schemas.FETCH_RESPONSES,
        ("2016-01", 1, 200, 7),
        ("2016-03", 1, 200, 1_000_000),
        ("2016-03", 2, 200, 9),
        ("2016-04", 1, 200, 999_999),
        ("2016-04", 2, 403, 5_000_000),
        ("2016-04", 3, 200, 5_000_000),
        ("2016-06", 2, 200, 2_000_000),
        ("2016-07", 1, 200, 10),
        ("2016-07", 2, 200, 5),
        ("2016-10", 1, 200, None),
        ("2016-11", 1, None, None),
        ("2016-11", 2, 200, 3_000_000),
    )
    tables = {
        "raw_trips": table(raw),
        "reissued_trips": table(
            _generate_reissued_trips(rng, raw), dict(sorted(_REISSUED_SCHEMA.items()))
        ),
        "warehouse_hours": table(
            _generate_warehouse_hours(rng), schemas.WAREHOUSE_HOURS
        ),
        "zones": table(zones, schemas.ZONES),
        "zone_shapes": table(_generate_zone_shapes(), schemas.ZONE_SHAPES),
        "landing_objects": table(landing_objects, schemas.LANDING_OBJECTS),
        "fetch_responses": table(responses, schemas.FETCH_RESPONSES),
    }
    for name, arrow_table in tables.items():
        write_parquet_file(
            output_dir / f"{name}.parquet",
            arrow_table if with_rows else arrow_table.slice(0, 0),
        )
    return str(output_dir)
