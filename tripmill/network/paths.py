"""The zone-to-zone travel time matrix: all-pairs shortest paths over observed routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripmill.functions.exact import trunc_div
from tripmill.operators.cleaning import trip_seconds
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.ranking import exact_percentiles
from tripmill.schemas import DROPOFF_ZONE, PICKUP_ZONE, ROUTE
from tripmill.sources.tables import read_clean_trips
from tripmill.sources.workspace import checkpoint

_ZONE_PAIR_KEY = ["from_zone", "to_zone"]
# A path costs this much per second plus 1 per hop, so minimizing cost minimizes travel time and
# breaks ties by fewest hops.
_COST_PER_SECOND = 2**24


def find_fastest_paths(trips: DataFrame, min_link_trips: int = 3) -> DataFrame:
    """Find the fastest path between every pair of connected zones.

    An edge is a route between different zones with at least ``min_link_trips`` trips, weighted by
    their median duration.
    """
    interzone_trips = trips.filter(col(PICKUP_ZONE) != col(DROPOFF_ZONE))
    medians = exact_percentiles(
        interzone_trips, ROUTE, trip_seconds(), {"direct_seconds": 50}
    )
    edges = checkpoint(
        medians.filter(col("group_size") >= min_link_trips)
        .select(*ROUTE, "direct_seconds")
        .toDF(*_ZONE_PAIR_KEY, "direct_seconds")
    )
    cost = (col("direct_seconds") * _COST_PER_SECOND + 1).alias("cost")
    return (
        _compute_shortest_paths(edges.select(*_ZONE_PAIR_KEY, cost))
        .join(edges, _ZONE_PAIR_KEY, "left")
        .select(
            *_ZONE_PAIR_KEY,
            trunc_div(col("cost"), _COST_PER_SECOND).alias("best_seconds"),
            (col("cost") % _COST_PER_SECOND).cast("int").alias("hops"),
            "direct_seconds",
        )
    )


def _compute_shortest_paths(paths: DataFrame) -> DataFrame:
    """Compute shortest paths by doubling the hop limit until no shortest path reaches it.

    A shortest path of more than n hops starts with a shortest path of exactly n. Only those are
    extended, each by every known path, so n hops take log2(n) joins.
    """
    num_partitions = paths.sparkSession.sparkContext.defaultParallelism
    max_hops = 1
    while not (
        frontier := paths.filter(col("cost") % _COST_PER_SECOND == max_hops)
    ).isEmpty():
        # The join has a high fan-out, so its input size must not determine the parallelism.
        prefixes = frontier.toDF("from_zone", "via", "head").repartition(
            num_partitions, "from_zone"
        )
        suffixes = broadcast_if_small(paths.toDF("via", "to_zone", "tail"))
        extended = prefixes.join(suffixes, "via").select(
            *_ZONE_PAIR_KEY, col("head") + col("tail")
        )
        candidates = paths.union(extended).filter(col("from_zone") != col("to_zone"))
        paths = checkpoint(
            candidates.groupBy(*_ZONE_PAIR_KEY).agg(F.min("cost").alias("cost"))
        )
        max_hops *= 2
    return paths


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest paths between connected zones from the clean trips in ``raw_trips``."""
    return find_fastest_paths(read_clean_trips(spark, data_dir))
