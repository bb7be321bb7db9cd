"""Weighted trip sampling, stratified by pickup zone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tripmill.functions.exact import trunc_div
from tripmill.operators.ranking import expand_buckets, add_rank_offsets
from tripmill.schemas import PICKUP_ZONE, SOURCE_MONTH, TRIP_KEY
from tripmill.sources.tables import read_clean_trips
from tripmill.sources.workspace import checkpoint

_SAMPLE_COLUMNS = (SOURCE_MONTH, *TRIP_KEY, "trip_distance", "fare_amount")

# A trip's sort key (``place``) is its whole-dollar fare, which is below 512, followed by this many
# hash bits. A bucket (``band``) is a range of sort keys with the same leading bits.
_SAMPLE_HASH_BITS = 54
# Start with 2**6 buckets per dollar. Each refinement splits a bucket into 2**10 sub-buckets.
_INITIAL_BUCKET_BITS = 6
_BUCKET_REFINEMENT_BITS = 10


def sample_zones(
    trips: DataFrame, per_zone: int = 200, seed: int = 0, max_band_rows: int = 250_000
) -> DataFrame:
    """Sample up to ``per_zone`` trips per pickup zone, with equal probability within each zone.

    Uses systematic sampling: trips are ordered by whole-dollar fare, then by a seeded hash, and
    selected at regular intervals from a random start. The sample closely follows each zone's fare
    distribution and is independent of partitioning and row order. ``weight`` is the number of
    trips that each sampled row represents.

    To avoid a full sort, bucket counts locate the sample points. Only buckets containing one are
    sorted, after being refined to at most roughly ``max_band_rows`` distinct trips each.
    """
    keys = [PICKUP_ZONE]
    row_hash = pmod(xxhash64(lit(seed), *_SAMPLE_COLUMNS), 2**_SAMPLE_HASH_BITS)
    sort_key = floor("fare_amount") * 2**_SAMPLE_HASH_BITS + row_hash
    keyed_trips = trips.select(
        *_SAMPLE_COLUMNS, sort_key.alias("place"), lit(1).alias("size")
    )

    shift = _SAMPLE_HASH_BITS - _INITIAL_BUCKET_BITS
    bucketed_trips = keyed_trips.withColumn("band", shiftright("place", shift))
    counts = bucketed_trips.groupBy(*keys, "band").agg(count("*").alias("size"))
    sample_size = least(col("group_size"), lit(per_zone))
    point_count = _count_sample_points_in_run(sample_size, seed)
    buckets = checkpoint(
        add_rank_offsets(counts, keys, ["band"]).filter(point_count > 0)
    )

    largest_size = buckets.agg(F.max("size")).first()[0] or 0
    while largest_size > max_band_rows:
        shift = shift - _BUCKET_REFINEMENT_BITS
        largest_size = largest_size >> _BUCKET_REFINEMENT_BITS
        sub_bucket_id = shiftright("place", shift)
        sub_buckets = expand_buckets(
            bucketed_trips.withColumn("part", sub_bucket_id), buckets, keys, ["part"]
        )
        buckets = sub_buckets.filter(point_count > 0).withColumnRenamed("part", "band")
        bucketed_trips = keyed_trips.withColumn("band", sub_bucket_id)

    sort_columns = ["place", *(name for name in _SAMPLE_COLUMNS if name not in keys)]
    weights = array_repeat(col("group_size") / sample_size, point_count.cast("int"))
    return expand_buckets(bucketed_trips, buckets, keys, sort_columns).select(
        *_SAMPLE_COLUMNS, explode(weights).alias("weight")
    )


def _count_sample_points_in_run(sample_size: Column, seed: int) -> Column:
    """Count a zone's sample points within a run of rows, using offsets from `add_rank_offsets`."""
    population = col("group_size")
    offset = col("before")
    start = pmod(xxhash64(lit(seed), PICKUP_ZONE), population)
    points_before = trunc_div(offset * sample_size + start, population)
    return (
        trunc_div((offset + col("size")) * sample_size + start, population)
        - points_before
    )


def zone_trip_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a weighted sample of up to 200 clean trips per pickup zone from ``raw_trips``."""
    return sample_zones(read_clean_trips(spark, data_dir), seed=seed)
