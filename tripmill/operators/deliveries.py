"""Handle schema drift by conforming deliveries to a common schema."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import StructField, TimestampType

from tripmill.functions.clock import from_epoch_micros
from tripmill.functions.columns import quoted
from tripmill.schemas import DELIVERED_TRIPS, SOURCE_MONTH, Columns


def conform_schema(
    df: DataFrame, target_schema: Columns = DELIVERED_TRIPS
) -> DataFrame:
    """Rename and cast columns to the target schema, ignoring case. Others pass through as is."""
    return df.select(
        *(_conform_column(field, target_schema) for field in df.schema.fields)
    )


def _conform_column(field: StructField, target_schema: Columns) -> Column:
    column = quoted(field.name)
    name = field.name.lower()
    dtype = target_schema.get(name)
    if dtype is None or (name, dtype) == (field.name, field.dataType.simpleString()):
        return column
    if isinstance(field.dataType, TimestampType):
        # Some writers mark wall-clock times as UTC. A cast would shift them to the session time zone.
        return from_epoch_micros(unix_micros(column)).alias(name)
    return column.cast(dtype).alias(name)


def add_missing_columns(df: DataFrame) -> DataFrame:
    """Add any expected columns missing from a conformed delivery as typed nulls."""
    missing = {
        name: dtype for name, dtype in DELIVERED_TRIPS.items() if name not in df.columns
    }
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_rows_per_month(df: DataFrame) -> dict[str, int]:
    """Return the row count for each source month, sorted by month."""
    return dict(sorted(df.groupBy(SOURCE_MONTH).count().collect()))


def source_months(df: DataFrame) -> list[str]:
    """Return the distinct source months in ascending order."""
    return list(count_rows_per_month(df))


def unify_deliveries(first_df: DataFrame, reissue_df: DataFrame) -> DataFrame:
    """Union both deliveries with every expected column, without filtering any rows.

    ``delivery`` identifies each row's source, and ``superseded`` flags rows of the first delivery
    whose month was reissued.
    """
    first_df = conform_schema(first_df)
    reissue_df = conform_schema(reissue_df)
    is_superseded = col(SOURCE_MONTH).isin(source_months(reissue_df))
    combined_df = union_by_name(
        [
            first_df.withColumns(
                {"delivery": lit("first"), "superseded": is_superseded}
            ),
            reissue_df.withColumns(
                {"delivery": lit("reissue"), "superseded": lit(False)}
            ),
        ]
    )
    return add_missing_columns(combined_df).select(
        "delivery", "superseded", *DELIVERED_TRIPS
    )
