"""Approximate aggregations using per-task sketches that merge without loss of accuracy."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tripmill.operators.cleaning import trip_measures
from tripmill.operators.deliveries import source_months
from tripmill.operators.routes import route_trips
from tripmill.schemas import PICKUP_ZONE, ROUTE, SOURCE_MONTH, TRIP_KEY
from tripmill.sources.layers import MonthLayer
from tripmill.sources.tables import read_clean_trips
from tripmill.sources.workspace import checkpoint, output_folder

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# 2**16 registers take 64 KB at most and give a standard error of 0.4 percent.
_HLL_LG_CONFIG_K = 16

_SUMMARY_SCHEMA = {
    SOURCE_MONTH: "string",
    "clean_rows": "bigint",
    "routes": "binary",
    "trips": "binary",
}


def estimate_quantiles(trips: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate p50/p90/p99 of fare, distance and duration per pickup zone within ``rank_error``."""
    measures = trip_measures()
    accuracy = round(1 / rank_error)
    zone_stats = trips.groupBy(col(PICKUP_ZONE).alias("zone_id")).agg(
        count("*").alias("trips"),
        *(
            percentile_approx(value, list(_QUANTILES.values()), accuracy).alias(name)
            for name, value in measures.items()
        ),
    )
    unpivoted = zone_stats.unpivot(
        ["zone_id", "trips"], list(measures), "measure", "estimates"
    )
    quantiles = (
        col("estimates")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return unpivoted.select("zone_id", "measure", "trips", *quantiles)


def store_distinct_summaries(
    summaries: MonthLayer, trips: DataFrame, months: Iterable[str] | None = None
) -> None:
    """Overwrite the monthly HyperLogLog sketches of distinct routes and trips."""
    sketches = checkpoint(
        trips.groupBy(SOURCE_MONTH).agg(
            count("*").alias("clean_rows"),
            hll_sketch_agg(xxhash64(*ROUTE), _HLL_LG_CONFIG_K).alias("routes"),
            hll_sketch_agg(xxhash64(*TRIP_KEY), _HLL_LG_CONFIG_K).alias("trips"),
        )
    )
    summaries.replace(sketches, source_months(sketches) if months is None else months)


def estimate_distinct(summaries: MonthLayer) -> DataFrame:
    """Estimate distinct routes and trips from sketches, per month and overall (``period`` 'all')."""
    merged = (
        summaries.read(columns=_SUMMARY_SCHEMA)
        .rollup(SOURCE_MONTH)
        .agg(
            F.sum("clean_rows").alias("clean_rows"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("est_routes"),
            hll_sketch_estimate(hll_union_agg("trips")).alias("est_trips"),
        )
    )
    return merged.withColumnRenamed(SOURCE_MONTH, "period").fillna({"period": "all"})


def find_busiest_routes(trips: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the routes that account for at least ``1 / one_in`` of all trips.

    The counts are exact: per-task route counters are already as small as a frequent-items sketch
    of useful accuracy, and the aggregation stays in whole-stage codegen.
    """
    routes = checkpoint(route_trips(trips).withColumnRenamed("trips", "est_trips"))
    with_total = routes.withColumn(
        "total_trips", routes.agg(F.sum("est_trips")).scalar()
    )
    return with_total.filter(col("est_trips") * one_in >= col("total_trips"))


def approx_zone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per zone for the clean trips in ``raw_trips``."""
    return estimate_quantiles(read_clean_trips(spark, data_dir))


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store sketches for each file in ``raw_trips`` and estimate distinct counts from them."""
    summaries = MonthLayer(spark, output_folder(spark, output_dir))
    store_distinct_summaries(summaries, read_clean_trips(spark, data_dir))
    return estimate_distinct(summaries)


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes with at least 0.5% of the clean trips in ``raw_trips``."""
    return find_busiest_routes(read_clean_trips(spark, data_dir))
