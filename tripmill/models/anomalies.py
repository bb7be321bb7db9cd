"""Detect anomalous trips whose values pass fixed range checks but are mutually inconsistent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    var_pop,
    when,
    xxhash64,
)

from tripmill.functions.clock import hour_number
from tripmill.models.features import day_slot, log_bucket, log_pace
from tripmill.operators.cleaning import trip_seconds
from tripmill.operators.joins import join_lookup
from tripmill.schemas import PICKUP, ROUTE, SOURCE_MONTH, TRIP_KEY
from tripmill.sources.tables import read_clean_trips
from tripmill.sources.workspace import checkpoint

# Each peer group's variance is shrunk toward the pooled variance, weighted as this many trips.
_PRIOR_TRIPS = 10
# Floor the standard deviation at 5 percent so that a few cents off a flat fare isn't an anomaly.
_MIN_VARIANCE = 0.05**2


def _build_anomaly_checks() -> dict[str, tuple[Column, Column]]:
    """Map each check name to its log-transformed value and peer group key."""
    miles = col("trip_distance")
    return {
        "distance": (log1p(miles), xxhash64(least(*ROUTE), greatest(*ROUTE))),
        "duration": (
            log_pace(),
            xxhash64(log_bucket(miles, 2), day_slot(hour_number(PICKUP))),
        ),
        "fare": (
            log1p("fare_amount"),
            xxhash64("ratecodeid", log_bucket(miles, 6), log_bucket(trip_seconds(), 3)),
        ),
    }


def compute_peer_group_stats(trips: DataFrame) -> DataFrame:
    """Compute baseline statistics for each check and peer group in a single scan of the trips.

    Each row has the group's ``size``, ``mean`` and sum of squared deviations (``squares``), plus
    the check's ``pooled`` within-group variance.
    """
    observations = array(
        *(
            struct(
                lit(name).alias("check"), peer_key.alias("peers"), value.alias("value")
            )
            for name, (value, peer_key) in _build_anomaly_checks().items()
        )
    )
    group_stats = checkpoint(
        trips.select(inline(observations))
        .groupBy("check", "peers")
        .agg(
            count("*").alias("size"),
            avg("value").alias("mean"),
            (var_pop("value") * count("*")).alias("squares"),
        )
        .filter("size > 1")
    )
    pooled_variance = (F.sum("squares") / F.sum(col("size") - 1)).alias("pooled")
    return group_stats.join(group_stats.groupBy("check").agg(pooled_variance), "check")


def score_trips(trips: DataFrame) -> DataFrame:
    """Score each clean trip by its deviation from its peer groups.

    Distance is compared with trips between the same zones, duration with trips of similar distance
    and hour, and fare with trips of the same rate code and similar distance and duration. Each
    ``*_deviation`` is a z-score, or 0 if the trip has no peers. ``anomaly_score`` is their
    Euclidean norm, and ``main_cause`` names the largest in magnitude. Scores above 5 merit review.
    """
    group_stats = compute_peer_group_stats(trips)
    checks = _build_anomaly_checks()
    scored = trips
    for name, (value, peer_key) in checks.items():
        check_stats = group_stats.filter(col("check") == name).drop("check")
        joined = join_lookup(
            scored.withColumn("peers", peer_key), check_stats, ["peers"], "left"
        )
        scored = joined.select(
            *scored.columns, _deviation(value).alias(f"{name}_deviation")
        )
    deviations = {name: col(f"{name}_deviation") for name in checks}
    max_deviation = greatest(*map(F.abs, deviations.values()))
    causes = (
        when(F.abs(value) == max_deviation, name) for name, value in deviations.items()
    )
    return scored.select(
        SOURCE_MONTH,
        *TRIP_KEY,
        "trip_distance",
        "fare_amount",
        trip_seconds().alias("duration_seconds"),
        *deviations.values(),
        sqrt(sum(value * value for value in deviations.values())).alias(
            "anomaly_score"
        ),
        coalesce(*causes).alias("main_cause"),
    )


def _deviation(value: Column) -> Column:
    """Return the leave-one-out z-score, so an outlier can't inflate its own baseline variance."""
    group_size = col("size")
    residual = value - col("mean")
    correction = group_size / (group_size - 1)
    sum_squares = col("squares") - residual * residual * correction
    variance = (sum_squares + _PRIOR_TRIPS * col("pooled")) / (
        group_size - 2 + _PRIOR_TRIPS
    )
    z_score = residual * sqrt(correction / greatest(variance, lit(_MIN_VARIANCE)))
    return coalesce(z_score, lit(0.0))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip in ``raw_trips`` with its anomaly score and main cause."""
    return score_trips(read_clean_trips(spark, data_dir))
