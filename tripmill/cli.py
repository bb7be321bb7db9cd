"""The command line. Exits with 0 on success, 1 if a job or a month fails, and 2 on misuse."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tripmill import reports
from tripmill.dashboard.regions import write_region_map
from tripmill.dashboard.timelapse import DEFAULT_SIZE, draw_timelapse
from tripmill.errors import ConfigurationError, TripmillError
from tripmill.estimates.sketches import estimate_distinct, store_distinct_summaries
from tripmill.functions.months import validate_months, months_of_year
from tripmill.models.duration import train_and_score
from tripmill.operators.cleaning import CLEAN_TRIPS
from tripmill.plans import (
    aggregate,
    ingest,
    load,
    lookups,
    maintenance,
    publish,
    transform,
)
from tripmill.plans.backfill import Backfill
from tripmill.plans.export import export_hours
from tripmill.plans.reissue import DeliveryRegistry
from tripmill.plans.replay import replay_months
from tripmill.plans.retry import run_with_per_month_retry
from tripmill.plans.status import month_status
from tripmill.schemas import SOURCE_MONTH
from tripmill.session import build_session, tuned
from tripmill.sources.database import SETTING_PREFIX, Database
from tripmill.sources.lake import ROOT_SETTING, Lake
from tripmill.sources.layers import MonthLayer
from tripmill.sources.warehouse import read_hours
from tripmill.streaming import closing, live, spells, trips
from tripmill.streaming.feed import read_trip_stream

log = logging.getLogger("tripmill")

PUBLISHER_SETTING = "spark.tripmill.publisher"
MIN_FILE_BYTES_SETTING = "spark.tripmill.minFileBytes"

_SHOWN_ROWS = 50

_STREAMING_JOBS = {
    "clean_trips": trips.CleanTripStream,
    "distinct_trips": trips.DistinctTripStream,
    "zone_hours": live.ZoneHourStream,
    "sliding_demand": live.SlidingDemandStream,
    "surge_alerts": live.SurgeAlertStream,
    "busy_spells": spells.BusySpellStream,
    "month_close": closing.MonthCloseStream,
    "final_hours": closing.FinalHourStream,
}

Arguments = argparse.Namespace


def _show_all(by_month: DataFrame) -> None:
    """Print the whole of a result that has a row per month."""
    by_month.show(by_month.count(), truncate=False)


def _show_or_write(rows: DataFrame, output: str | None) -> None:
    """Write the whole of a result of any size to a new folder, or else print its beginning."""
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_SHOWN_ROWS, truncate=40)


def _raise_if_months_failed(months: Sequence[str]) -> None:
    if months:
        raise TripmillError(f"failed months: {', '.join(sorted(months))}")


def _show_and_check_months(report: DataFrame, status: str) -> None:
    _show_all(report.orderBy(SOURCE_MONTH))
    _raise_if_months_failed(
        [row[SOURCE_MONTH] for row in report.collect() if row[status] == "failed"]
    )


def _run_months(args: Arguments, stage: Callable[[list[str]], object]) -> None:
    _raise_if_months_failed(run_with_per_month_retry(args.command, stage, args.months))


def _admit(lake: Lake, months: list[str]) -> DataFrame:
    settings = lake.spark.conf
    min_bytes = int(settings.get(MIN_FILE_BYTES_SETTING, str(ingest.MIN_FILE_BYTES)))
    publisher = settings.get(PUBLISHER_SETTING, None)
    return ingest.ingest_months(lake.landing, months, publisher, min_bytes)


def _get_database(lake: Lake) -> Database:
    database = Database.from_settings(lake.spark)
    if database is None:
        raise ConfigurationError(f"set {SETTING_PREFIX}url to the dashboard's database")
    return database


def _ingest(lake: Lake, args: Arguments) -> None:
    """Fetch the months whose file is missing from the landing area or too small."""
    _show_and_check_months(_admit(lake, args.months), "outcome")


def _inspect(lake: Lake, args: Arguments) -> None:
    """Count the rows of every file in the landing area and name those that can't be read."""
    _show_all(lake.landing.inspect())


def _status(lake: Lake, args: Arguments) -> None:
    """Show how far each month has come, and which stage it needs next."""
    _show_all(month_status(lake))


def _transform(lake: Lake, args: Arguments) -> None:
    """Clean the months' current raw files into the cleaned layer."""
    read = DeliveryRegistry(lake).read
    _run_months(args, lambda some: transform.transform_months(lake, read(some), some))


def _quarantine(lake: Lake, args: Arguments) -> None:
    """Keep the rows that cleaning removes from the months, with their reasons."""
    read = DeliveryRegistry(lake).read
    _run_months(args, lambda some: transform.quarantine_months(lake, read(some), some))


def _replay(lake: Lake, args: Arguments) -> None:
    """Move quarantined trips that lack only a passenger count to the cleaned layer, with one."""
    replay_months(lake, args.months or None, args.take_over)


def _aggregate(lake: Lake, args: Arguments) -> None:
    """Reduce the months' cleaned trips to hourly figures per pickup zone."""
    _run_months(args, lambda some: aggregate.aggregate_months(lake, some))


def _load(lake: Lake, args: Arguments) -> None:
    """Load the months' aggregates into the warehouse; by default, those that are due."""
    loader = load.load_months if args.by_date else load.load_months_by_source
    if months := args.months or load.get_pending_months(lake):
        loader(lake, months)


def _backfill(lake: Lake, args: Arguments) -> None:
    """Ingest, transform, aggregate and load the months."""
    database = _get_database(lake) if args.publish else None
    deliveries = DeliveryRegistry(lake)
    backfill = Backfill(
        lake,
        deliveries.read,
        lambda months: {
            *ingest.admitted_months(_admit(lake, months)),
            *deliveries.accepted(),
        },
        args.run_id,
        by_source=not args.by_date,
    )
    report = backfill.run(args.months, args.months_per_job, args.take_over)
    if database:
        publish.publish_changes(database, lake)
    _show_and_check_months(report, "status")


def _reissue(lake: Lake, args: Arguments) -> None:
    """Make the months' second delivery the current one and rebuild their layers for a load."""
    _run_months(args, lambda some: DeliveryRegistry(lake).reissue(some, args.refill))


def _adopt(lake: Lake, args: Arguments) -> None:
    """Start the warehouse as a copy of the dashboard's table, or of one in Parquet files."""
    if args.parquet:
        rows = lake.spark.read.parquet(args.parquet)
    else:
        database = _get_database(lake)
        rows = publish.read_published(database, publish.published_months(database))
    load.bootstrap_from_rows(lake, rows)


def _refresh(lake: Lake, args: Arguments) -> None:
    """Rebuild calendar months of a warehouse by date from the cleaned trips of all files."""
    maintenance.refresh_months(lake.served_by_date(), reports.trips(lake), args.months)


def _upsert(lake: Lake, args: Arguments) -> None:
    """Merge the zone-hours of all cleaned trips into a warehouse by date, key by key."""
    maintenance.upsert_trips(lake.served_by_date(), reports.trips(lake))


def _compact(lake: Lake, args: Arguments) -> None:
    """Write a copy of the warehouse with one row per zone and hour."""
    maintenance.write_compacted(lake, reports.warehouse(lake))


def _publish(lake: Lake, args: Arguments) -> None:
    """Replace months in the dashboard's database; by default, those that have changed."""
    if args.months:
        rows = read_hours(lake.served.latest(), args.months)
        publish.publish_months(_get_database(lake), rows, args.months)
    else:
        publish.publish_changes(_get_database(lake), lake)


def _export(lake: Lake, args: Arguments) -> None:
    """Bring a plain Parquet copy of the warehouse, with a folder per month, up to date."""
    export_hours(reports.warehouse(lake), args.folder)


def _map(lake: Lake, args: Arguments) -> None:
    """Write the zones with their trips as one GeoJSON FeatureCollection."""
    tables = (read(lake) for read in (reports.warehouse, reports.shapes, reports.zones))
    write_region_map(*tables, args.folder)


def _timelapse(lake: Lake, args: Arguments) -> None:
    """Draw the heat map as one image per month."""
    draw_timelapse(
        reports.warehouse(lake), reports.shapes(lake), args.folder, args.size
    )


def _lookup(lake: Lake, args: Arguments) -> None:
    """Show the first warehouse rows of a time range or of some zones, or write all of them."""
    if args.between:
        rows = lookups.filter_by_time_range(lake.served, *args.between)
    else:
        rows = lookups.filter_by_zones(lake.served, args.zones)
    _show_or_write(rows.orderBy("pickup_datetime", "zone_id"), args.output)


def _summarize(lake: Lake, args: Arguments) -> None:
    """Sketch the months' distinct routes and trips, and estimate them for all sketched months."""
    summaries = MonthLayer(lake.spark, lake.path("summaries"))
    store_distinct_summaries(
        summaries, lake.cleaned.read(args.months, CLEAN_TRIPS), args.months
    )
    _show_all(estimate_distinct(summaries).orderBy("period"))


def _train(lake: Lake, args: Arguments) -> None:
    """Train and save the trip duration model, and log its error on the later trips."""
    train_and_score(reports.trips(lake), args.model_dir, args.split)


def _report(lake: Lake, args: Arguments) -> None:
    """Show the first rows of a report, or write all of it to a new folder."""
    report = reports.REPORTS[args.name]
    result = report.run(lake, **args.options)
    if args.output:
        report.write(result, args.output)
    else:
        _show_or_write(result, None)


def _sql(lake: Lake, args: Arguments) -> None:
    """Show the first rows of a Spark SQL query on the lake, or write all of it to a new folder."""
    # In any zone with clock changes, functions such as date_trunc would move wall-clock times.
    with tuned(lake.spark, {"spark.sql.session.timeZone": "UTC"}):
        _show_or_write(reports.query_lake(lake, args.statement), args.output)


def _stream(lake: Lake, args: Arguments) -> None:
    """Apply newly arrived trip files to a streaming job's tables."""
    job_class = _STREAMING_JOBS[args.name]
    path = f"{lake.path('streams')}/{args.name}"
    lookups_needed = (
        [reports.zones(lake)] if job_class is live.SlidingDemandStream else []
    )
    arrivals = read_trip_stream(lake.spark, lake.path("arrivals"), args.files_per_batch)
    job_class(lake.spark, *lookups_needed, path).run(arrivals, args.every)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _expand_months(periods: Sequence[str]) -> list[str]:
    months = []
    for period in periods:
        months += (
            months_of_year(int(period))
            if re.fullmatch("[0-9]{4}", period)
            else [period]
        )
    return validate_months(months)


def _parse_report_options(
    name: str, given: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Give each value the type of the default that the report's function has for it."""
    parameters = inspect.signature(reports.REPORTS[name].compute).parameters.values()
    defaults = {
        item.name: item.default for item in parameters if item.default is not item.empty
    }
    options = {}
    for option, text in given:
        if option not in defaults:
            raise ValueError(
                f"{name} has no option {option}; it has {sorted(defaults)}"
            )
        kind = type(defaults[option])
        options[option] = date.fromisoformat(text) if kind is date else kind(text)
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmill", description=__doc__)
    assignments = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "--root", help=f"the lake's folder or URI; same as {ROOT_SETTING}"
    )
    parser.add_argument("--conf", help="a Spark setting", **assignments)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(
        run: Callable[[Lake, Arguments], None],
        takes_months: bool = True,
        optional: bool = False,
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        summary = run.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=run)
        if takes_months:
            count = "*" if optional else "+"
            subparser.add_argument(
                "months", nargs=count, metavar="YYYY-MM", help="or a year, YYYY"
            )
        return subparser

    for run in (_ingest, _transform, _quarantine, _aggregate):
        command(run)
    backfill = command(_backfill)
    for loading in (command(_load, optional=True), backfill):
        way = loading.add_mutually_exclusive_group()
        way.add_argument(
            "--by-source", action="store_true", help="replace by file (the default)"
        )
        way.add_argument(
            "--by-date", action="store_true", help="replace by pickup month"
        )
    for locking in (command(_replay, optional=True), backfill):
        locking.add_argument(
            "--take-over", action="store_true", help="take a dead run's lock"
        )
    backfill.add_argument("--run-id", help="name of the run; give it again to resume")
    backfill.add_argument("--months-per-job", type=_positive, default=12)
    backfill.add_argument(
        "--publish", action="store_true", help="then update the database"
    )
    command(_reissue).add_argument(
        "--refill",
        action="store_true",
        help="take lost columns from the first delivery",
    )
    for run in (_refresh, _summarize):
        command(run)
    command(_adopt, takes_months=False).add_argument(
        "--parquet", help="a path or URI, or a glob"
    )
    command(_publish, optional=True)
    for run in (_status, _inspect, _upsert, _compact):
        command(run, takes_months=False)

    for run in (_export, _map):
        command(run, takes_months=False).add_argument("folder")
    timelapse = command(_timelapse, takes_months=False)
    timelapse.add_argument("folder")
    timelapse.add_argument(
        "--size", type=_positive, default=DEFAULT_SIZE, help="pixels on a side"
    )
    lookup = command(_lookup, takes_months=False)
    lookup.add_argument("--output", help="a folder that doesn't exist yet")
    wanted = lookup.add_mutually_exclusive_group(required=True)
    wanted.add_argument(
        "--between", nargs=2, type=datetime.fromisoformat, metavar=("START", "END")
    )
    wanted.add_argument("--zones", nargs="+", type=int, metavar="ID")
    train = command(_train, takes_months=False)
    train.add_argument("model_dir", help="a folder without a model")
    train.add_argument(
        "--split", type=date.fromisoformat, required=True, help="first test day"
    )
    report = command(_report, takes_months=False)
    report.add_argument(
        "name", choices=reports.REPORTS, metavar="name", help="%(choices)s"
    )
    report.add_argument("--output", help="a folder that doesn't exist yet")
    report.add_argument(
        "--set", dest="options", help="such as year=2017", **assignments
    )
    sql = command(_sql, takes_months=False)
    sql.add_argument("statement", help=f"a query over {', '.join(reports.VIEWS)}")
    sql.add_argument("--output", help="a folder that doesn't exist yet")
    stream = command(_stream, takes_months=False)
    stream.add_argument("name", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=_positive)
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Check the whole command line before Spark is started."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if "months" in args:
            args.months = _expand_months(args.months)
        if "options" in args:
            args.options = _parse_report_options(args.name, args.options)
    except ValueError as error:
        parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    settings = dict(args.conf) | ({ROOT_SETTING: args.root} if args.root else {})
    try:
        args.run(Lake.from_settings(build_session("tripmill", settings)), args)
    except (TripmillError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("the job failed")
        return 1
    return 0
