"""Test helper for inspecting Spark's executed query plan."""

from pyspark.sql import DataFrame


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, excluding the initial AQE plan."""
    df.toArrow()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("\n+- == Initial Plan ==")[0] or plan
