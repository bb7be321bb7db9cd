"""PageRank over the route graph: the long-run distribution of a cab's stops across zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from tripmill.errors import ConvergenceError
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.routes import route_trips, zone_traffic
from tripmill.schemas import DROPOFF_ZONE, PICKUP_ZONE
from tripmill.sources.tables import read_clean_trips
from tripmill.sources.workspace import checkpoint

_ITERATIONS_PER_CHECK = 6
_MAX_CONVERGENCE_CHECKS = 200


def rank_zones_by_flow(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each zone's PageRank ``score``, its long-run share of a cab's stops.

    With probability ``damping`` the cab follows a random trip out of its zone; otherwise, or if
    there is none, it teleports to a random zone. Teleportation is uniform, so the scores are
    proportional to the solution of ``visits = 1 + damping * inflow(visits)``, which can be iterated
    without a global sum. Once no zone's visits change by more than ``tolerance`` in an iteration,
    the *relative* error is at most ``tolerance`` for visits and twice that for scores.
    """
    routes = checkpoint(route_trips(trips))
    zones = checkpoint(zone_traffic(routes))
    transitions = broadcast_if_small(
        checkpoint(_compute_transition_probabilities(routes, zones, damping))
    )
    ranks = zones.select("zone_id", lit(1 / (1 - damping)).alias("visits"))
    for _ in range(_MAX_CONVERGENCE_CHECKS):
        for _ in range(_ITERATIONS_PER_CHECK):
            ranks = _propagate_rank(ranks, transitions)
        ranks = checkpoint(ranks)
        delta = col("visits") - col("previous")
        max_delta, mean_delta, total_visits = ranks.agg(
            F.max(F.abs(delta)), avg(delta), F.sum("visits")
        ).first()
        if total_visits is None or max_delta <= tolerance:
            return zones.join(ranks, "zone_id").select(
                "zone_id",
                col("pickups").alias("trips_out"),
                col("dropoffs").alias("trips_in"),
                (col("visits") / total_visits).alias("score"),
            )
        # The total converges slowest, so rescale until teleport inflow and outflow balance.
        ranks = ranks.withColumn("visits", 1 + (col("visits") - 1) / (1 - mean_delta))
    raise ConvergenceError(
        f"flow ranks still move after {_MAX_CONVERGENCE_CHECKS * _ITERATIONS_PER_CHECK} steps"
    )


def _compute_transition_probabilities(
    routes: DataFrame, zones: DataFrame, damping: float
) -> DataFrame:
    """Return route probabilities, plus zero-weight self-loops so no iteration drops a zone."""
    transitions = (
        routes.withColumnsRenamed({PICKUP_ZONE: "zone_id", DROPOFF_ZONE: "target"})
        .join(zones, "zone_id")
        .select(
            "zone_id",
            "target",
            (damping * col("trips") / col("pickups")).alias("chance"),
        )
    )
    return transitions.union(
        zones.select("zone_id", col("zone_id").alias("target"), lit(0.0))
    )


def _propagate_rank(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    visits = col("visits")
    updated_ranks = (
        ranks.join(transitions, "zone_id")
        .groupBy("target")
        .agg(
            (1 + F.sum(col("chance") * visits)).alias("visits"),
            F.max(when(col("zone_id") == col("target"), visits)).alias("previous"),
        )
    )
    return updated_ranks.withColumnRenamed("target", "zone_id")


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone PageRank scores from the clean trips in ``raw_trips``."""
    return rank_zones_by_flow(read_clean_trips(spark, data_dir))
