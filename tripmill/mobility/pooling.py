"""Count the trips that could have shared a cab.

Two trips can be pooled if they share a route, start within minutes of each other and fit in one
cab. The number of pairs is quadratic on busy routes, so they are counted without materializing them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    getbit,
    lit,
    sequence,
    when,
)

from tripmill.functions.clock import epoch_micros
from tripmill.functions.columns import sum_where
from tripmill.functions.exact import trunc_div
from tripmill.operators.cleaning import SEATS
from tripmill.operators.proximity import TimelinePartitioner
from tripmill.schemas import PICKUP, ROUTE
from tripmill.sources.tables import read_clean_trips

_DEPARTURE_COLUMNS = (*ROUTE, "micros", "party", "trips")
# Fixed-point scale used to compare the fractional parts of passenger counts as integers.
_FRACTION_SCALE = 10**18


def count_pooling_pairs(trips: DataFrame, wait_seconds: int = 300) -> DataFrame:
    """Count ``trips``, ``pairs`` and ``poolable_trips`` for each route with at least one pair."""
    parties = trips.withColumnRenamed("passenger_count", "party")
    is_fractional = col("party") != floor("party")
    any_fraction = bool_or(is_fractional).alias("any_fraction")
    partitioner = TimelinePartitioner.of(
        parties, ROUTE, PICKUP, wait_seconds, also_total=[any_fraction]
    )
    has_fractions = not partitioner.totals.filter("any_fraction").isEmpty()
    departures = parties.withColumn("trips", lit(1).cast("bigint"))
    if partitioner.crowded is not None or has_fractions:
        # Pre-aggregate duplicate departures: the partitioner can't split them, and the two match
        # counts below are merged on the departure key.
        departures = parties.groupBy(*ROUTE, PICKUP, "party").agg(
            count("*").alias("trips")
        )
    departures = departures.withColumn("micros", epoch_micros(PICKUP)).select(
        *_DEPARTURE_COLUMNS
    )
    match_counts = _count_whole_seat_matches(departures, partitioner)
    if has_fractions:
        fractional_counts = _count_fractional_seat_matches(
            departures.filter(is_fractional), partitioner
        )
        combined = match_counts.unionByName(fractional_counts)
        match_counts = combined.groupBy(*_DEPARTURE_COLUMNS).agg(
            F.sum("partners").alias("partners")
        )
    route_totals = match_counts.groupBy(*ROUTE).agg(
        F.sum("trips").alias("trips"),
        trunc_div(F.sum(col("trips") * col("partners")), 2).alias("pairs"),
        sum_where(col("partners") > 0, "trips").alias("poolable_trips"),
    )
    return route_totals.filter("pairs > 0")


def _count_whole_seat_matches(
    departures: DataFrame, partitioner: TimelinePartitioner
) -> DataFrame:
    """Count each departure's pooling partners, rounding party sizes up to whole seats."""
    party_size = col("party")
    free_seats = SEATS - ceil("party")
    trips_by_seat_limit = {
        f"up_to_{seats}": when(party_size <= seats, col("trips")).otherwise(0)
        for seats in range(1, SEATS)
    }
    nearby_matches = get(array(lit(0), *trips_by_seat_limit), free_seats.cast("int"))
    self_match = (party_size <= free_seats).cast("int")
    nearby_counts = partitioner.sum_nearby(departures, trips_by_seat_limit)
    return nearby_counts.select(
        *_DEPARTURE_COLUMNS, (nearby_matches - self_match).alias("partners")
    )


def _count_fractional_seat_matches(
    departures: DataFrame, partitioner: TimelinePartitioner
) -> DataFrame:
    """Count matches between fractional party sizes, such as 2.5 and 3.5, that rounding up misses.

    Each such pair has one small and one large party, and fits if the small party's fractional part
    is within the large party's spare capacity. This reduces to an integer comparison, and a < b
    exactly when a has the 0 at the highest bit where they differ. Each pair therefore matches in
    exactly one group of bit position and prefix.
    """
    party_size = col("party")
    is_small = col("party") < SEATS / 2
    fraction = (
        (party_size.cast("decimal(19,18)") % 1).cast("decimal(18,18)") * _FRACTION_SCALE
    ).cast("bigint")
    exploded_bits = departures.withColumns(
        {
            "small_seats": when(is_small, ceil(party_size)).otherwise(
                SEATS + 1 - ceil(party_size)
            ),
            "number": when(is_small, fraction).otherwise(
                _FRACTION_SCALE - fraction + 1
            ),
            "digit": explode(sequence(lit(0), lit(_FRACTION_SCALE.bit_length()))),
        }
    )
    candidates = exploded_bits.filter(
        (getbit("number", "digit") == 0) == is_small
    ).withColumn("prefix", expr("shiftright(number, digit + 1)"))
    small_party_trips = when(is_small, col("trips")).otherwise(0)
    trips_by_size = {
        "small": small_party_trips,
        "large": col("trips") - small_party_trips,
    }
    nearby_counts = partitioner.sum_nearby(
        candidates, trips_by_size, also_by=["small_seats", "digit", "prefix"]
    )
    partners = when(is_small, col("large")).otherwise(col("small"))
    return nearby_counts.select(*_DEPARTURE_COLUMNS, partners.alias("partners"))


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean trips in ``raw_trips`` that could have shared a cab, per route."""
    return count_pooling_pairs(read_clean_trips(spark, data_dir))
