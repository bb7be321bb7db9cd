"""Join a large, skewed table to a DataFrame whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tripmill.sources.workspace import checkpoint

BROADCAST_SETTING = "spark.tripmill.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_WORD_BYTES = 8
_NUM_SALT_BUCKETS = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the rows and tell whether they stay within ``spark.tripmill.broadcastBytes``."""
    fields = df.schema.fields
    if not all(isinstance(field.dataType, AtomicType) for field in fields):
        return False
    row_bytes = lit(_WORD_BYTES * (len(fields) + 1)).cast("bigint")
    for field in fields:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame is small, otherwise a sort-merge join.

    In a sort-merge join, adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates heavy key skew in ``df``.

    The lookup is materialized once and measured. If it is small, it is broadcast to avoid a
    shuffle. Otherwise ``df`` is salted by input partition ID, which spreads even identical rows
    and is stable across task retries.
    """
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    salted_df = df.withColumn("salt", spark_partition_id() % _NUM_SALT_BUCKETS)
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "salt"], how).drop(
        "salt"
    )


def join_materialized(
    df: DataFrame, materialized_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a materialized DataFrame using null-safe key equality.

    That side may be as large as ``df``, so unlike a lookup it is never replicated for salting.
    """
    key_aliases = {name: f"stored_{name}" for name in join_keys}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    right_df = broadcast_if_small(materialized_df.withColumnsRenamed(key_aliases))
    return df.join(right_df, join_condition, how).drop(*key_aliases.values())


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or remove (``anti``) rows whose key is in the materialized ``keys_df``."""
    return join_materialized(df, keys_df, keys_df.columns, how)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Reduce an aggregation's input with a broadcast semi join on materialized keys, if they fit.

    If ``keys_df`` is too large to broadcast, all rows are returned, so callers must not rely on
    this filter for correctness. Joining it would cause the shuffle that this is meant to avoid.
    """
    return (
        df.join(broadcast(keys_df), keys_df.columns, "semi")
        if fits_broadcast(keys_df)
        else df
    )
