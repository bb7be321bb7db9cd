"""Detect service areas: communities of zones whose trips are mostly internal.

Modularity is optimized by moving zones and merging communities, as in the Louvain method (Blondel
et al., 2008). The search starts from the boroughs and accepts only steps that increase modularity,
so it always terminates and never scores worse than the borough assignment.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    row_number,
    stack,
    struct,
    when,
)

from tripmill.functions.columns import sum_where
from tripmill.schemas import DROPOFF_ZONE, PICKUP_ZONE, ROUTE
from tripmill.sources.tables import read_clean_trips, read_table
from tripmill.sources.workspace import checkpoint, materialize

_MEMBER_COLUMNS = ("zone_id", "linked_trips", "community")


class _CommunityAssignment(NamedTuple):
    """An assignment of zones to communities, with its modularity and candidate moves.

    ``pulls`` has one row per zone and adjacent ``target`` community, with the modularity ``gain``
    of moving there. ``wanted`` flags a zone's best move if it exceeds the minimum gain.
    """

    pulls: DataFrame
    modularity: float
    movers: int

    def members(self) -> DataFrame:
        """Return each zone with its current community."""
        return self.pulls.filter("is_best").select(*_MEMBER_COLUMNS)

    def after_best_moves(self, num_moves: int) -> DataFrame:
        """Return each zone's community after applying the ``num_moves`` highest-gain moves."""
        should_move = col("wanted")
        if num_moves < self.movers:
            sort_key = struct("gain", "zone_id")
            top_moves = (
                self.pulls.filter(should_move).orderBy(sort_key.desc()).limit(num_moves)
            )
            should_move &= sort_key >= top_moves.agg(F.min(sort_key)).scalar()
        community = when(should_move, col("target")).otherwise(col("community"))
        return (
            self.pulls.filter("is_best")
            .withColumn("community", community)
            .select(*_MEMBER_COLUMNS)
        )


def find_communities(
    trips: DataFrame, zones: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Group zones until no single move or merge increases modularity by more than ``min_gain``.

    Each ``community`` is labelled with its smallest zone id.
    """
    edges = checkpoint(_build_undirected_edges(trips))
    degrees = edges.groupBy("zone_id").agg(F.sum("weight").alias("linked_trips"))
    boroughs = degrees.join(zones, "zone_id", "left").withColumnRenamed(
        "borough", "community"
    )
    members = checkpoint(_relabel_by_min_zone_id(boroughs))
    total_weight = members.agg(F.sum("linked_trips")).first()[0]
    if total_weight is None:
        return members

    search = _CommunitySearch(edges, float(total_weight), min_gain)
    assignment = search.assess(members)
    while improved := search.move_zones(assignment) or search.merge_groups(assignment):
        assignment = improved
    return _relabel_by_min_zone_id(assignment.members())


def _build_undirected_edges(trips: DataFrame) -> DataFrame:
    """Count trips per unordered pair of distinct zones and emit each edge in both directions."""
    pairs = (
        trips.filter(col(PICKUP_ZONE) != col(DROPOFF_ZONE))
        .groupBy(least(*ROUTE).alias("low"), greatest(*ROUTE).alias("high"))
        .agg(count("*").alias("weight"))
    )
    endpoints = stack(lit(2), "low", "high", "high", "low").alias("zone_id", "other")
    return pairs.select(endpoints, "weight")


def _relabel_by_min_zone_id(members: DataFrame) -> DataFrame:
    label = F.min("zone_id").over(Window.partitionBy("community"))
    return members.withColumn("community", label).select(*_MEMBER_COLUMNS)


class _CommunitySearch(NamedTuple):
    """Modularity optimization steps over fixed edges (``ties``) whose weights sum to ``total``."""

    ties: DataFrame
    total: float
    min_gain: float

    def assess(self, members: DataFrame) -> _CommunityAssignment:
        """Compute the assignment's modularity and the gain of each candidate move."""
        volume = F.sum("linked_trips").over(Window.partitionBy("community"))
        nodes = materialize(members.select(*_MEMBER_COLUMNS, volume.alias("volume")))
        neighbours = nodes.toDF("other", "other_trips", "target", "target_volume")
        candidate_moves = (
            self.ties.join(neighbours, "other")
            .repartition("zone_id")
            .groupBy("zone_id", "target", "target_volume")
            .agg(F.sum("weight").alias("weight"))
            .join(nodes, "zone_id")
        )
        weight = col("weight")
        degree = col("linked_trips")
        is_internal = col("target") == col("community")
        zone_window = Window.partitionBy("zone_id")
        weight_delta = weight - F.sum(when(is_internal, weight).otherwise(0)).over(
            zone_window
        )
        expected_delta = (
            degree / self.total * (col("target_volume") - col("volume") + degree)
        )
        gain = when(is_internal, 0.0).otherwise(
            2 * (weight_delta - expected_delta) / self.total
        )
        candidate_moves = checkpoint(
            candidate_moves.withColumn("gain", gain)
            .withColumn(
                "is_best",
                row_number().over(zone_window.orderBy(desc("gain"), "target")) == 1,
            )
            .withColumn("wanted", col("is_best") & (col("gain") > self.min_gain))
        )
        excess_weight = sum_where(is_internal, weight) - F.sum(
            weight / self.total * col("volume")
        )
        return _CommunityAssignment(
            candidate_moves,
            *candidate_moves.agg(
                excess_weight / self.total, count_if("wanted")
            ).first(),
        )

    def move_zones(
        self, assignment: _CommunityAssignment
    ) -> _CommunityAssignment | None:
        """Apply all ``wanted`` moves at once, retrying with the top half until modularity improves.

        Simultaneous moves can cancel out each other's gains. Return None if no batch improves it.
        """
        num_moves = assignment.movers
        while num_moves:
            candidate = self.assess(assignment.after_best_moves(num_moves))
            if candidate.modularity > assignment.modularity:
                return candidate
            num_moves //= 2
        return None

    def merge_groups(
        self, assignment: _CommunityAssignment
    ) -> _CommunityAssignment | None:
        """Merge the pair of communities with the highest gain, if it exceeds ``min_gain``."""
        expected_weight = F.max("volume") / self.total * F.max("target_volume")
        best_pair = (
            assignment.pulls.filter(col("community") < col("target"))
            .groupBy("community", "target")
            .agg((2 * (F.sum("weight") - expected_weight) / self.total).alias("gain"))
            .orderBy(desc("gain"), "community", "target")
            .first()
        )
        if best_pair is None or best_pair.gain <= self.min_gain:
            return None
        community = col("community")
        merged = when(community == best_pair.target, best_pair.community).otherwise(
            community
        )
        return self.assess(assignment.members().withColumn("community", merged))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas from the clean trips in ``raw_trips``."""
    return find_communities(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )
