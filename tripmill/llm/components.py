"""Connected components using the small-star/large-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode, when

from tripmill.errors import ConvergenceError
from tripmill.llm.frames import salted_left_join, stored

_MAX_ITERATIONS = 200


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to the minimum node of its component, returned as ``parent``.

    Edges point from a ``node`` to a smaller ``parent``. The edge count never grows, each iteration
    roughly halves the length of a chain, and each is materialized to survive executor loss.
    """
    for _ in range(_MAX_ITERATIONS):
        edges_df = stored(edges_df.distinct())
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _large_star(_small_star(edges_df))
    raise ConvergenceError(f"components did not settle in {_MAX_ITERATIONS} steps")


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined_df = salted_left_join(
        edges_df, _get_min_parents(edges_df), "node", spread_by="parent"
    )
    new_node = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined_df.select(new_node.alias("node"), col("least").alias("parent"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = salted_left_join(edges_df, grandparents_df, "parent", spread_by="node")
    return joined_df.select("node", coalesce("least", "parent").alias("parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "parent")).alias("is_parent", "id")
    )
    role_count = count_if(col("is_parent") == 0) + F.max("is_parent")
    return (
        endpoints_df.groupBy("id")
        .agg(role_count.alias("duties"))
        .filter("duties > 1")
        .count()
        == 0
    )
