"""Table schemas: column names and Spark types, in storage order."""

from collections.abc import Mapping

Columns = Mapping[str, str]

SOURCE_MONTH = "source_month"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PICKUP_ZONE = "pulocationid"
DROPOFF_ZONE = "dolocationid"

ROUTE = (PICKUP_ZONE, DROPOFF_ZONE)
# Meter records have no ID, so these columns form a trip's natural key.
TRIP_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE)

# Parquet write options for trips. Dictionary encoding doesn't help high-cardinality timestamps,
# and Spark never reads the size statistics that Parquet would update for every value.
TRIP_FILE_OPTIONS = {
    **{f"parquet.enable.dictionary#{name}": "false" for name in (PICKUP, DROPOFF)},
    "parquet.size.statistics.enabled": "false",
}

RAW_TRIPS: Columns = {
    SOURCE_MONTH: "string",
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    PICKUP_ZONE: "bigint",
    DROPOFF_ZONE: "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# Documented codes and their labels for each categorical column.
CODES = {
    "ratecodeid": {
        1: "standard",
        2: "airport",
        3: "out of town",
        5: "negotiated",
        99: "unknown",
    },
    "payment_type": {
        0: "not entered",
        1: "card",
        2: "cash",
        3: "no charge",
        4: "dispute",
    },
    "store_and_fwd_flag": {"N": "sent at once", "Y": "sent later"},
}

# Superset of the known columns across all deliveries.
DELIVERED_TRIPS: Columns = {**RAW_TRIPS, "booking_fee": "double"}

ZONE_HOURS: Columns = {
    SOURCE_MONTH: "string",
    "zone_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "trip_count": "bigint",
    "avg_fare_amount": "double",
    "avg_trip_distance": "double",
    "avg_trip_duration": "double",
}

WAREHOUSE_HOURS: Columns = {
    "zone_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "trip_count": "int",
    "avg_fare_amount": "decimal(10,2)",
    "avg_trip_distance": "decimal(10,2)",
    "avg_trip_duration": "int",
}
WAREHOUSE_KEY = ("zone_id", "pickup_datetime")

COMPACTED_HOURS: Columns = {
    **WAREHOUSE_HOURS,
    "trip_count": "bigint",
    "merged_rows": "bigint",
}

ZONES: Columns = {
    "zone_id": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}

ZONE_SHAPES: Columns = {
    "feature_id": "bigint",
    "zone_id": "bigint",
    "geojson": "string",
}

LANDING_OBJECTS: Columns = {"object_key": "string", "size_bytes": "bigint"}

FETCH_RESPONSES: Columns = {
    SOURCE_MONTH: "string",
    "attempt": "int",
    "http_status": "int",
    "body_bytes": "bigint",
}


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
