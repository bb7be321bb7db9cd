"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    struct,
    transform,
    xxhash64,
)

from tripmill.functions.columns import quoted
from tripmill.operators.joins import join_lookup
from tripmill.operators.ranking import add_rank_offsets
from tripmill.session import tuned
from tripmill.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_LEVELS_PER_DOUBLING = 8


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(quoted(name).cast("string"), lit("")))


def row_key(id_column: str, *content: Column) -> Column:
    """Build a join key from the id and a content hash, since ids may be null or duplicated."""
    return struct(quoted(id_column).alias("id"), xxhash64(*content).alias("content"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting any with the same names."""
    temp_column = unique_column_name(df, "record")
    with_struct_df = df.withColumn(temp_column, struct_col)
    fields = with_struct_df.schema[temp_column].dataType.names
    return with_struct_df.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate a value once per row. Spark would otherwise recompute it on every lambda call."""
    return transform(array(value), lambda x: func(x))[0]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared workspace and let Spark clean up its shuffle files."""
    with tuned(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def with_file_order_index(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based row index, ordered by Parquet file name and then position within the file.

    Spark reads files in arbitrary order, so this recovers the order of a sorted table. Filtered-out
    rows leave gaps. Any input other than a Parquet scan is materialized first. Only one number per
    file is shuffled. An existing column with the same name is overwritten.
    """

    def add_file_metadata(scan_df: DataFrame) -> DataFrame:
        metadata = scan_df.metadataColumn("_metadata")
        file_path = metadata["file_path"].alias("file")
        row_index = metadata["row_index"].alias("index")
        return scan_df.drop(name).select(struct("*").alias("row"), file_path, row_index)

    try:
        with_metadata_df = add_file_metadata(df)
    except AnalysisException:
        with_metadata_df = add_file_metadata(stored(df))
    file_sizes_df = with_metadata_df.groupBy("file").agg(
        (F.max("index") + 1).alias("size")
    )
    offsets_df = add_rank_offsets(file_sizes_df, [], ["file"]).select("file", "before")
    global_index = col("before") + col("index")
    return join_lookup(with_metadata_df, offsets_df, ["file"]).select(
        "row.*", global_index.alias(name)
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join on a heavily skewed key, where the lookup may be as large as the input.

    Rows are salted by ``spread_by``. Each lookup row is replicated only for the salts its key uses.
    """
    salted_df = df.withColumn(
        "salt", pmod(xxhash64(spread_by), get_shuffle_partitions(df))
    )
    replicated_df = (
        salted_df.select(key, "salt").distinct().join(lookup_df.hint("merge"), key)
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "salt"], "left").drop(
        "salt"
    )


def top_count_filter(counts_df: DataFrame, count_column: str, limit: int) -> Column:
    """Return a predicate that selects at most ``limit`` rows with the highest counts.

    The threshold comes from a histogram of a few hundred buckets, which avoids sorting the rows.
    """
    bucket_col = floor(log2(count_column) * _LEVELS_PER_DOUBLING)
    cumulative_rows = 0
    for bucket, row_count in sorted(
        counts_df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > limit:
            return bucket_col > bucket
    return lit(True)
