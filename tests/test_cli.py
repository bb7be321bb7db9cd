"""End-to-end CLI tests, from source file ingestion to reports."""

import json
import re
import shutil
import subprocess
import sys
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import tripmill
from tests.ahead import precompute_results
from tests.builders import (
    at,
    list_data_files,
    rows,
    stored,
    table,
    trip,
    values,
    write_parquet_file,
)
from tests.comparison import assert_same_table, run_sql
from tests.plans import get_final_plan
from tripmill import cli
from tripmill.definitions import load_sql_definition
from tripmill.functions.clock import in_months
from tripmill.models.duration import DurationModel
from tripmill.operators.deliveries import source_months
from tripmill.reports import REPORTS, warehouse
from tripmill.schemas import PICKUP
from tripmill.sources.database import SETTING_PREFIX
from tripmill.sources.lake import ROOT_SETTING, Lake, warehouse_table


def _split_by_month(table_path: str, output_dir: Path) -> list[str]:
    source_table = pq.read_table(table_path)
    months = sorted(set(source_table["source_month"].to_pylist()))
    for month in months:
        month_table = source_table.filter(
            pc.field("source_month") == month
        ).drop_columns("source_month")
        write_parquet_file(output_dir / f"{month}.parquet", month_table)
    return months


@pytest.fixture(scope="module")
def backfilled(spark, awkward_dir, tmp_path_factory) -> Path:
    """Backfill a lake from a publisher directory via the CLI and return its root path."""
    root = tmp_path_factory.mktemp("lake")
    publisher_dir = tmp_path_factory.mktemp("publisher")
    months = _split_by_month(f"{awkward_dir}/raw_trips.parquet", publisher_dir)
    _split_by_month(f"{awkward_dir}/reissued_trips.parquet", root / "reissued")
    shutil.copytree(publisher_dir, root / "arrivals")
    shutil.copytree(awkward_dir, root / "lookups")
    settings = {
        cli.PUBLISHER_SETTING: f"{publisher_dir}/{{month}}.parquet",
        cli.MIN_FILE_BYTES_SETTING: "1000",
    }
    options = [f"--conf={key}={value}" for key, value in settings.items()]
    exit_code = cli.main(
        ["--root", str(root), *options, "backfill", "--by-date", *months]
    )
    for key in (ROOT_SETTING, *settings):
        spark.conf.unset(key)
    assert exit_code == 0
    return root


@pytest.fixture
def lake(spark, backfilled, tmp_path, setting) -> Lake:
    setting(ROOT_SETTING, str(shutil.copytree(backfilled, tmp_path / "lake")))
    return Lake.from_settings(spark)


@pytest.mark.parametrize(
    "line",
    [
        "",
        "transform",
        "transform 2016-13",
        "load 2016 2016-01",
        "report nonsense",
        "report peak_hours --set year=2016",
        "report vendor_feed_gaps --set year=soon",
        "backfill 2016 --months-per-job 0",
    ],
)
def test_usage_error_exits_with_2(line):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(line.split())
    assert exc_info.value.code == 2


def test_package_runs_as_main_module():
    command = [sys.executable, "-m", "tripmill", "aggregate", "January"]
    source_root = Path(tripmill.__file__).parents[1]
    result = subprocess.run(
        command, cwd=source_root, capture_output=True, text=True, timeout=60
    )
    assert result.returncode == 2 and "YYYY-MM" in result.stderr


@pytest.mark.parametrize(
    "command",
    ["ingest", "transform", "aggregate", "load", "backfill", "reissue", "publish"],
)
def test_failure_exits_with_1(lake, command):
    assert cli.main([command, "2030-01"]) == 1


def test_failed_month_does_not_block_other_months(lake):
    write_parquet_file(
        lake.landing.month_path("2017-01"), table([trip()]).drop_columns("fare_amount")
    )
    write_parquet_file(lake.landing.month_path("2017-02"), [trip()])
    assert cli.main(["transform", "2017-01", "2017-02"]) == 1
    assert lake.cleaned.months()[-2:] == ["2016-12", "2017-02"]


def test_layers_match_sql_definitions_after_load_and_reissue(lake, awkward_dir):
    def get_expected(name):
        return run_sql(awkward_dir, load_sql_definition("plans", name))

    assert_same_table(lake.cleaned.read(), get_expected("transform_trips"))
    assert cli.main(["load", "--by-source", *lake.aggregated.months()]) == 0
    assert_same_table(
        lake.warehouse_by_source.read(), get_expected("load_by_source_month")
    )
    assert cli.main(["reissue", *lake.reissued.months()]) == 0
    assert_same_table(lake.aggregated.read(), get_expected("replace_reissued_months"))


def test_status_inspect_and_summarize_show_every_month(lake, capsys, monkeypatch):
    monkeypatch.setattr(cli, "_SHOWN_ROWS", 1)
    landed_months = lake.landing.months()
    nonempty_months = source_months(lake.cleaned.read())
    cases = {
        "status": landed_months,
        "inspect": landed_months,
        " ".join(["summarize", *landed_months]): nonempty_months,
    }
    for command, months in cases.items():
        assert cli.main(command.split()) == 0
        assert re.findall(r"^\|(\d{4}-\d\d)", capsys.readouterr().out, re.M) == months


def test_maintenance_commands_write_expected_outputs(spark, lake, tmp_path):
    def sum_trip_counts(df):
        return sum(values(df, "trip_count"))

    for command in ("quarantine 2016-03", "refresh 2016-03"):
        assert cli.main(command.split()) == 0, command
    layer_counts = (
        layer.read(["2016-03"]).count() for layer in (lake.cleaned, lake.quarantine)
    )
    assert sum(layer_counts) == lake.landing.read(["2016-03"]).count()
    march_trip_count = lake.cleaned.read().filter(in_months(PICKUP, "2016-03")).count()
    assert sum_trip_counts(lake.warehouse.read(["2016-03"])) == march_trip_count

    for command in ("upsert", "compact", f"train {tmp_path}/model --split 2016-11-01"):
        assert cli.main(command.split()) == 0, command
    assert sum_trip_counts(lake.compacted.read()) == lake.cleaned.read().count()
    assert DurationModel.load(spark, f"{tmp_path}/model").median_seconds >= 60


def test_lookups_and_exports_write_all_rows(spark, lake, tmp_path):
    warehouse_df = lake.warehouse.read()
    cases = {
        "lookup --between 1900-01-01 2100-01-01 --output": warehouse_df,
        "lookup --zones 1 2 --output": warehouse_df.filter("zone_id IN (1, 2)"),
        "export": warehouse_df,
    }
    assert warehouse_df.count() > 50
    for index, (command, expected) in enumerate(cases.items()):
        assert cli.main([*command.split(), f"{tmp_path}/{index}"]) == 0
        assert_same_table(
            spark.read.parquet(f"{tmp_path}/{index}").drop("pickup_month"), expected
        )


def test_map_and_timelapse_write_output_files(lake, tmp_path):
    assert (
        cli.main(["map", str(tmp_path)]) == cli.main(["timelapse", str(tmp_path)]) == 0
    )
    features = json.loads((tmp_path / "zones.geojson").read_text(encoding="utf-8"))[
        "features"
    ]
    assert [feature["id"] for feature in features] == [1, 2, 3, 8, 9]
    assert (
        sorted(image.stem for image in tmp_path.glob("*.png"))
        == lake.warehouse.latest().months
    )


def test_adopt_imports_warehouse_from_database_only_once(
    spark, lake, setting, tmp_path
):
    setting(SETTING_PREFIX + "url", f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    assert cli.main(["publish"]) == 0
    setting(ROOT_SETTING, str(tmp_path / "new"))
    assert [cli.main(["adopt"]), cli.main(["adopt"])] == [0, 1]
    assert_same_table(Lake.from_settings(spark).warehouse.read(), lake.warehouse.read())


def test_adopt_casts_parquet_to_warehouse_schema(spark, setting, tmp_path):
    legacy_columns = {
        "Zone_ID": pa.array([7], pa.int32()),
        "pickup_datetime": pa.array(
            [at("2016-03-13 02:00")], pa.timestamp("us", "UTC")
        ),
        "trip_count": [3],
        "avg_fare_amount": [10.01],
        "avg_trip_distance": [None],
        "avg_trip_duration": [12.5],
    }
    write_parquet_file(
        tmp_path / "old" / "2016-03.parquet" / "part.parquet", pa.table(legacy_columns)
    )
    setting(ROOT_SETTING, str(tmp_path / "new"))
    assert cli.main(["adopt", "--parquet", f"{tmp_path}/old/*.parquet"]) == 0
    expected = stored(7, "2016-03-13 02:00", 3, "10.01", None, 12)
    assert rows(Lake.from_settings(spark).warehouse.read()) == [
        tuple(expected.values())
    ]


def test_sql_command_resolves_referenced_tables(spark, lake, tmp_path):
    statement = """
        SELECT (SELECT sum(trip_count) FROM ZONE_HOURS) - count(*) AS rejected_trips,
               (SELECT count(*) FROM aggregated_zones) AS stored_rows
        FROM clean_trips
    """
    assert cli.main(["sql", statement, "--output", f"{tmp_path}/answer"]) == 0
    assert rows(spark.read.parquet(f"{tmp_path}/answer")) == [
        (0, lake.warehouse.read().count())
    ]
    assert cli.main(["sql", "SELECT * FROM rejected_trips"]) == 1


def test_reissue_refills_missing_column_from_original_file(lake):
    def make_may_trip(day, **overrides):
        return trip(f"2017-05-0{day} 10:00:00", **overrides)

    original_trips = [
        make_may_trip(1, vendorid=None, passenger_count=2),
        make_may_trip(1, vendorid=None, passenger_count=None),
        make_may_trip(2, passenger_count=1),
        make_may_trip(2, passenger_count=3),
    ]
    reissued_trips = [
        make_may_trip(1, vendorid=None, fare_amount=11, tip_amount=None),
        make_may_trip(2),
        make_may_trip(3),
    ]
    write_parquet_file(lake.landing.month_path("2017-05"), original_trips)
    write_parquet_file(
        lake.reissued.month_path("2017-05"),
        table(reissued_trips).drop_columns("passenger_count"),
    )
    assert cli.main(["reissue", "2017-05"]) == 1
    assert cli.main(["reissue", "2017-05", "--refill"]) == 0
    cleaned_df = lake.cleaned.read(["2017-05"])
    assert rows(cleaned_df, "passenger_count", "fare_amount", "tip_amount") == [
        (2, 11, None)
    ]


def test_stream_processes_all_available_files(spark, lake, awkward_dir):
    assert cli.main(["stream", "zone_hours", "--files-per-batch", "6"]) == 0
    sink_table = warehouse_table(spark, lake.path("streams") + "/zone_hours/warehouse")
    expected = run_sql(
        awkward_dir, load_sql_definition("streaming", "stream_zone_hours")
    )
    assert sink_table.latest().number == 2
    assert_same_table(sink_table.read(), expected)


@pytest.fixture(scope="module")
def plan_and_rows(request, spark, backfilled):
    def run_report(name):
        result = REPORTS[name].run(Lake(spark, str(backfilled)))
        return get_final_plan(result), result.toArrow().num_rows

    yield from precompute_results(request, run_report)


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_rows_without_expensive_plan_operators(plan_and_rows, name):
    plan, row_count = plan_and_rows(name=name)
    assert not re.search("Cartesian|NestedLoopJoin|Python|collect_(list|set)", plan)
    assert row_count > 0


def test_report_accepts_options_and_never_overwrites_output(spark, lake, tmp_path):
    argv = f"report top_revenue_zones --set places=3 --output {tmp_path}/top".split()
    assert [cli.main(argv), cli.main(argv)] == [0, 1]
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3


def test_heatmap_is_written_as_geojson(lake, tmp_path):
    assert (
        cli.main(["report", "zone_heatmap_features", "--output", f"{tmp_path}/map"])
        == 0
    )
    lines = [
        line
        for file in list_data_files(tmp_path / "map")
        for line in file.read_text().split("\n")
    ]
    features = {
        feature["id"]: feature for feature in map(json.loads, filter(None, lines))
    }
    assert sorted(features) == [0, 1, 2, 3, 9, 10, 11]
    assert features[3]["type"] == "Feature"
    assert features[3]["geometry"]["coordinates"][0][0][0] == [20, 20]
    assert list(features[11]["properties"]) == [
        "zone_id",
        "zone_name",
        "trips",
        "intensity",
    ]


def test_frames_are_written_in_time_order(lake, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        cli.main(["report", "timelapse_frames", "--output", f"{tmp_path}/frames"]) == 0
    )
    files = sorted(list_data_files(tmp_path / "frames"))
    hours = [
        hour
        for file in files
        for hour in pq.read_table(file)["pickup_hour"].to_pylist()
    ]
    assert len(files) > 1 and hours == sorted(hours)
