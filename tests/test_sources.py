"""Tests for the landing zone, month-partitioned layers, versioned tables and workspace."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, raise_error

from tests.builders import (
    at,
    list_data_files,
    make_df,
    rows,
    stored,
    table,
    trip,
    values,
    write_parquet_file,
)
from tripmill.errors import ConcurrentRunError, ConfigurationError, MissingInputError
from tripmill.schemas import PICKUP, RAW_TRIPS, WAREHOUSE_HOURS, WAREHOUSE_KEY
from tripmill.sources.lake import LOCATION_PREFIX, ROOT_SETTING, Lake
from tripmill.sources.versioned import UNDATED
from tripmill.sources.workspace import CHECKPOINT_SETTING, shared_root

FILE_COLUMNS = {
    name: dtype for name, dtype in RAW_TRIPS.items() if name != "source_month"
}


def test_each_month_file_is_read_with_its_own_schema(lake):
    write_parquet_file(
        lake.landing.month_path("2016-01"), table([trip()], FILE_COLUMNS)
    )
    drifted = table(
        [trip(passenger_count=2)], FILE_COLUMNS | {"passenger_count": "bigint"}
    )
    drifted = drifted.rename_columns({"pulocationid": "PULocationID"}).drop_columns(
        "extra"
    )
    write_parquet_file(
        lake.landing.month_path("2016-02"), drifted.append_column("colour", [["red"]])
    )
    columns = ("source_month", "passenger_count", "pulocationid", "colour")
    assert rows(lake.landing.read(), *columns) == [
        ("2016-01", 1.0, 1, None),
        ("2016-02", 2.0, 1, "red"),
    ]


def test_landing_read_raises_on_missing_column_or_month(lake):
    write_parquet_file(lake.landing.month_path("2016-01"), [trip()])
    write_parquet_file(
        lake.landing.month_path("2016-02"), table([trip()]).drop_columns("fare_amount")
    )
    with pytest.raises(MissingInputError, match="2016-02.*fare_amount"):
        lake.landing.read()
    with pytest.raises(MissingInputError, match="2016-03"):
        lake.landing.read(["2016-01", "2016-03"])


def test_inspect_flags_unreadable_entries(lake, tmp_path):
    folder = tmp_path / "lake" / "landing"
    write_parquet_file(
        folder / "2016-01.parquet", [trip(), trip("2016-03-13 02:30:00")]
    )
    write_parquet_file(
        folder / "2016-02.parquet" / "part-0.parquet", [trip() | {PICKUP: None}]
    )
    write_parquet_file(folder / "2016-03.parquet" / "part-0.parquet", [trip()])
    write_parquet_file(folder / "other.parquet", pa.table({"note": ["no trips here"]}))
    # These files are corrupted on purpose.
    valid_bytes = (folder / "2016-01.parquet").read_bytes()
    (folder / "2016-03.parquet" / "part-1.parquet").write_bytes(valid_bytes[:-20])
    column_chunk = pq.read_metadata(folder / "2016-01.parquet").row_group(0).column(11)
    start = column_chunk.data_page_offset
    end = column_chunk.data_page_offset + 20
    (folder / "2016-04.parquet").write_bytes(
        valid_bytes[:start] + b"\xff" * 20 + valid_bytes[end:]
    )
    (folder / "blocked.parquet").write_text("<html>no</html>\n")
    (folder / "empty.parquet").touch()
    (folder / "_SUCCESS").touch()
    assert rows(lake.landing.inspect()) == [
        ("2016-01.parquet", "read", 2, at("2016-01-05 10:00"), at("2016-03-13 02:30")),
        ("2016-02.parquet", "read", 1, None, None),
        ("2016-03.parquet", "unreadable", None, None, None),
        ("2016-04.parquet", "unreadable", None, None, None),
        ("blocked.parquet", "unreadable", None, None, None),
        ("empty.parquet", "unreadable", None, None, None),
        ("other.parquet", "read", 1, None, None),
    ]


def test_layer_replace_overwrites_or_empties_only_specified_partitions(spark, lake):
    months = ["2016-01", "2016-02", "2016-03"]
    layer = lake.cleaned
    layer.replace(make_df(spark, [trip(file=month) for month in months]), months)
    march_files = list_data_files(layer.month_path("2016-03"))
    updated_trips = [trip(file="2016-01", vendorid=2), trip(file="2016-03", vendorid=2)]
    layer.replace(make_df(spark, updated_trips), ["2016-01", "2016-02", "2016-04"])
    assert rows(layer.read(), "source_month", "vendorid") == [
        ("2016-01", 2),
        ("2016-03", 1),
    ]
    assert list_data_files(layer.month_path("2016-03")) == march_files
    assert list(layer.row_counts(layer.months()).values()) == [1, 0, 1, 0]


def test_layer_handles_schema_drift_across_partitions(spark, lake):
    for month, fee in (("2016-01", None), ("2016-02", 1), ("2016-03", 1.5)):
        month_df = make_df(spark, [trip(file=month)])
        extra_columns = {} if fee is None else {"fee": lit(fee)}
        lake.cleaned.replace(month_df.withColumns(extra_columns), [month])
    assert values(lake.cleaned.read(), "fee") == [1.0, 1.5, None]


@pytest.fixture
def hours(spark):
    return lambda *records: make_df(spark, records, WAREHOUSE_HOURS)


def test_unwritten_table_is_empty_with_expected_schema(lake):
    assert lake.warehouse.read().dtypes == list(WAREHOUSE_HOURS.items())
    assert lake.warehouse.read().isEmpty()


def test_staged_version_is_invisible_until_published(lake, hours):
    warehouse = lake.warehouse
    warehouse.write(hours(stored(1), stored(2, None)))
    snapshot_df = warehouse.read()
    staged_version = warehouse.latest().prepare(hours(stored(3)), replace=["2016-01"])
    assert values(warehouse.read(), "zone_id") == [1, 2]
    warehouse.publish(staged_version)
    assert values(warehouse.read(), "zone_id") == [2, 3]
    assert values(snapshot_df, "zone_id") == [1, 2]
    assert warehouse.latest().months == ["2016-01", UNDATED]
    assert values(lake.spark.read.parquet(*warehouse.unused_folders()), "zone_id") == [
        1
    ]


def test_failed_write_leaves_table_unchanged(lake, hours):
    lake.warehouse.write(hours(stored(1)))
    failing_df = hours(stored(2)).withColumn(
        "trip_count", raise_error("lost").cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        lake.warehouse.write(failing_df, replace=["2016-01"])
    assert values(lake.warehouse.read(), "zone_id") == [1]


def test_publish_rejects_stale_version_after_concurrent_write(lake, hours):
    stale_version = lake.warehouse.latest().prepare(hours(stored(1)))
    lake.warehouse.write(hours(stored(2)))
    with pytest.raises(ConcurrentRunError):
        lake.warehouse.publish(stale_version)
    assert values(lake.warehouse.read(), "zone_id") == [2]


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(lake, hours):
    warehouse = lake.warehouse
    warehouse.write(
        hours(stored(1), stored(1), stored(2), stored(None), stored(1, "2016-02-01"))
    )
    february_partition = warehouse.latest().folders["2016-02"]
    for _ in range(2):
        assert warehouse.upsert(
            hours(stored(1, trips=9), stored(3)), WAREHOUSE_KEY
        ) == ["2016-01"]
        january_rows = rows(warehouse.read(["2016-01"]), "zone_id", "trip_count")
        assert january_rows == [(1, 9), (2, 1), (3, 1), (None, 1)]
    assert warehouse.latest().folders["2016-02"] == february_partition


def test_large_partition_is_written_by_multiple_tasks(spark, lake, hours, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    metrics = {
        name: lit(1).cast(dtype) for name, dtype in list(WAREHOUSE_HOURS.items())[2:]
    }
    df = spark.range(40_000, numPartitions=8).toDF("zone_id").withColumns(metrics)
    lake.warehouse.write(
        df.withColumn("pickup_datetime", expr("TIMESTAMP_NTZ '2016-01-01'"))
    )
    assert len(lake.warehouse.read().inputFiles()) > 1


def test_lake_locations_come_from_configuration(spark, setting, tmp_path):
    with pytest.raises(ConfigurationError):
        Lake.from_settings(spark)
    setting(ROOT_SETTING, str(tmp_path))
    setting(LOCATION_PREFIX + "cleaned", str(tmp_path / "elsewhere"))
    configured_lake = Lake.from_settings(spark)
    assert configured_lake.cleaned.folder.path == str(tmp_path / "elsewhere")
    assert configured_lake.aggregated.folder.path == str(tmp_path / "aggregated")


def _fake_cluster_session(settings: dict) -> SimpleNamespace:
    folders = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_checkpoint_directory():
    assert (
        shared_root(_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///work"}))
        == "hdfs:///work"
    )
    with pytest.raises(ConfigurationError, match=CHECKPOINT_SETTING):
        shared_root(_fake_cluster_session({}))
