"""Registry of the available lake reports and their input tables."""

import re
from collections.abc import Callable
from contextlib import suppress
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tripmill.audits import (
    coverage,
    distributions,
    meters,
    reissues,
    rejects,
    repeats,
    timekeeping,
)
from tripmill.dashboard import demand, maps, release, revenue
from tripmill.errors import MissingInputError
from tripmill.estimates import sampling, sketches
from tripmill.mobility import fleet, pooling, routes, series, waits
from tripmill.models import anomalies, clusters, forecast, tariff
from tripmill.network import communities, flow_rank, paths
from tripmill.operators.cleaning import CLEAN_TRIPS
from tripmill.operators.deliveries import add_missing_columns
from tripmill.plans.reissue import DeliveryRegistry
from tripmill.schemas import ZONE_HOURS
from tripmill.sources.lake import Lake
from tripmill.sources.tables import read_table
from tripmill.sources.warehouse import read_hours


def raw(lake: Lake) -> DataFrame:
    """Read each month's current delivery, filling missing charge columns with nulls."""
    return add_missing_columns(DeliveryRegistry(lake).read())


def first_delivered(lake: Lake) -> DataFrame:
    """Read each month's original delivery, including superseded ones."""
    return add_missing_columns(lake.landing.read())


def reissued(lake: Lake) -> DataFrame:
    """Read all reissued months."""
    return lake.reissued.read()


def trips(lake: Lake) -> DataFrame:
    """Read the cleaned layer."""
    return lake.cleaned.read(columns=CLEAN_TRIPS)


def quarantined(lake: Lake) -> DataFrame:
    """Read the rejected rows and the validation rules they failed."""
    return lake.quarantine.read()


def aggregated(lake: Lake) -> DataFrame:
    """Read the aggregated layer."""
    return lake.aggregated.read(columns=ZONE_HOURS)


def warehouse(lake: Lake) -> DataFrame:
    """Read the latest version of the warehouse table that serves the dashboard."""
    return read_hours(lake.served.latest())


def zones(lake: Lake) -> DataFrame:
    """The zone lookup, ``lookups/zones.parquet``."""
    return read_table(lake.spark, lake.path("lookups"), "zones")


def shapes(lake: Lake) -> DataFrame:
    """Read the zone geometries from ``lookups/zone_shapes.parquet``."""
    return read_table(lake.spark, lake.path("lookups"), "zone_shapes")


# The warehouse view is named after its database table so that dashboard queries run unchanged.
VIEWS = {
    "raw_trips": raw,
    "reissued_trips": reissued,
    "clean_trips": trips,
    "rejected_trips": quarantined,
    "zone_hours": aggregated,
    "aggregated_zones": warehouse,
    "zones": zones,
    "zone_shapes": shapes,
}


def query_lake(lake: Lake, statement: str) -> DataFrame:
    """Run a Spark SQL statement against `VIEWS`. Only the referenced tables need to exist."""
    for name in VIEWS.keys() & re.findall(r"\w+", statement.lower()):
        # The token may just be an alias. If it does refer to a missing table, Spark raises below.
        with suppress(MissingInputError, AnalysisException):
            lake.spark.catalog.dropTempView(name)
            VIEWS[name](lake).createTempView(name)
    return lake.spark.sql(statement)


def _write_parquet(result: DataFrame, path: str) -> None:
    result.write.parquet(path)


class Report(NamedTuple):
    """A report definition: its transformation, input readers and output writer."""

    compute: Callable[..., DataFrame]
    inputs: list[Callable[[Lake], DataFrame]]
    write: Callable[[DataFrame, str], None] = _write_parquet

    def run(self, lake: Lake, **options: object) -> DataFrame:
        """Run the report on the lake, forwarding ``options`` to ``compute``."""
        return self.compute(*(reader(lake) for reader in self.inputs), **options)


REPORTS = {
    "peak_hours": Report(demand.rank_hours_of_day, [warehouse]),
    "outlier_zone_hours": Report(demand.find_outlier_hours, [warehouse]),
    "unusual_days": Report(demand.find_unusual_days, [warehouse]),
    "weekday_hour_profile": Report(demand.profile_weeks, [warehouse]),
    "zone_month_trends": Report(demand.compare_months, [warehouse]),
    "top_revenue_zones": Report(revenue.rank_zones_by_revenue, [trips, zones]),
    "estimated_zone_revenue": Report(revenue.estimate_revenue, [warehouse]),
    "borough_month_cube": Report(revenue.cube_revenue, [trips, zones]),
    "zone_payments_and_tips": Report(revenue.compare_payments, [trips]),
    "timelapse_frames": Report(maps.build_frames, [warehouse], maps.write_frames),
    "zone_heatmap_features": Report(
        maps.bind_features, [warehouse, shapes, zones], maps.write_geojson
    ),
    "neighbour_smoothed_demand": Report(
        maps.smooth_over_neighbours, [warehouse, shapes]
    ),
    "zone_trip_density": Report(maps.measure_density, [warehouse, shapes]),
    "publishable_trip_counts": Report(release.roll_up_small_cells, [trips, zones]),
    "reject_audit": Report(rejects.count_rule_failures, [raw]),
    "repairable_rejects": Report(rejects.count_repairable_rows, [raw]),
    "cleaning_loss_by_zone": Report(rejects.measure_zone_losses, [raw]),
    "stage_row_counts": Report(rejects.count_stage_rows, [raw]),
    "duration_histogram": Report(rejects.bucket_durations, [raw]),
    "raw_column_profile": Report(distributions.profile_columns, [raw]),
    "monthly_distribution_drift": Report(distributions.measure_drift, [trips]),
    "duplicate_trips": Report(repeats.find_duplicates, [trips]),
    "voided_fare_pairs": Report(repeats.match_voids, [raw]),
    "net_zone_revenue": Report(repeats.correct_revenue, [raw]),
    "reissue_changes": Report(reissues.compare_records, [first_delivered, reissued]),
    "reissue_acceptance": Report(reissues.judge_reissue, [first_delivered, reissued]),
    "reissue_column_changes": Report(
        reissues.compare_columns, [first_delivered, reissued]
    ),
    "total_amount_mismatches": Report(meters.check_totals, [raw]),
    "vendor_code_mix": Report(meters.count_codes, [raw]),
    "vendor_feed_gaps": Report(meters.find_feed_gaps, [raw]),
    "month_file_coverage": Report(timekeeping.measure_file_coverage, [raw]),
    "clock_change_trips": Report(timekeeping.find_clock_change_trips, [raw]),
    "verify_warehouse_months": Report(coverage.reconcile_months, [trips, warehouse]),
    "warehouse_rounding_error": Report(coverage.measure_rounding_error, [trips]),
    "stray_month_audit": Report(coverage.find_strays, [raw]),
    "unmapped_zone_audit": Report(coverage.find_unmapped_zones, [trips, zones, shapes]),
    "daily_zone_series": Report(series.fill_daily_series, [trips, zones]),
    "rolling_zone_demand": Report(series.add_hourly_context, [trips]),
    "zone_net_flow": Report(series.balance_flows, [trips]),
    "top_destinations": Report(routes.rank_destinations, [trips, zones]),
    "route_travel_times": Report(routes.time_routes, [trips]),
    "zone_hourly_speeds": Report(routes.measure_speeds, [trips]),
    "fare_outlier_trips": Report(routes.find_fare_outliers, [trips]),
    "peak_trips_in_progress": Report(fleet.sweep_concurrency, [trips]),
    "poolable_trips": Report(pooling.count_pooling_pairs, [trips]),
    "next_pickup_waits": Report(waits.measure_waits, [trips]),
    "approx_zone_quantiles": Report(sketches.estimate_quantiles, [trips]),
    "approx_busiest_routes": Report(sketches.find_busiest_routes, [trips]),
    "zone_trip_sample": Report(sampling.sample_zones, [trips]),
    "zone_flow_rank": Report(flow_rank.rank_zones_by_flow, [trips]),
    "fastest_zone_paths": Report(paths.find_fastest_paths, [trips]),
    "zone_communities": Report(communities.find_communities, [trips, zones]),
    "monthly_tariff_fit": Report(tariff.fit_tariffs, [trips]),
    "zone_demand_forecast": Report(forecast.forecast_week, [trips]),
    "zone_demand_clusters": Report(clusters.cluster_zones, [trips]),
    "trip_anomaly_scores": Report(anomalies.score_trips, [trips]),
}
