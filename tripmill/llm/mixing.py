"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

The mixture is a sequence of slots, each holding a block of documents from one source. Block ``j``
of a source with share ``w`` is released at slot ``floor(j / w)`` and due before
``ceil((j + 1) / w)``. Earliest-deadline-first scheduling meets all deadlines (Baruah et al., 1996),
so in the first ``t`` slots each source's block count differs from ``w * t`` by less than one.

Blocks are represented as rows and assigned to slots in parallel, with the same result as sequential
scheduling. A document's block is computed directly from its rank.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tripmill.errors import ConfigurationError
from tripmill.functions.columns import quoted
from tripmill.functions.exact import trunc_div
from tripmill.llm.frames import (
    evaluate_once,
    get_shuffle_partitions,
    unique_column_name,
    stored,
    with_struct_fields,
)
from tripmill.operators.joins import join_materialized
from tripmill.operators.ranking import add_rank_offsets

_BUCKETS_PER_PARTITION = 8
_HASH_RANGE = 2**32
_SHARE_BITS = 62

# Performance tuning only; these don't affect the resulting schedule.
_MAX_FAN = 64
_BLOCKS_PER_FOLD = 2**18
_RUN = 4096


def compute_temperature_weights(
    docs: DataFrame, *, exponent: float = 0.7, total: int = 2000, source: str = "source"
) -> DataFrame:
    """Return a ``weight`` per ``source`` proportional to its document count raised to ``exponent``.

    An exponent of 1 preserves the current shares and 0 makes them uniform. Weights sum to
    ``total``. They aren't rounded, so ``total`` doesn't affect the shares.
    """
    source_counts = docs.groupBy(quoted(source).cast("string").alias("source")).count()
    raw_weights = stored(
        source_counts.select("source", F.pow("count", exponent).alias("mass"))
    )
    raw_total = (
        raw_weights.agg(F.sum(col("mass").cast("decimal(38,9)"))).first()[0] or 1
    )
    return raw_weights.select(
        "source", (col("mass") * total / float(raw_total)).alias("weight")
    )


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    *,
    length: int | None = None,
    block_size: int = 4,
    max_epochs: int | None = None,
    seed: int = 0,
    source: str = "source",
    id_column: str = "doc_id",
    keep_undrawn: bool = True,
) -> DataFrame:
    """Assign documents to positions in a mixture of ``length`` rows (default: the input row count).

    ``weights`` maps sources to finite numbers, or is a DataFrame with ``source`` and ``weight``
    columns. Weights are relative. Each source is read in an order shuffled by ``seed``. Exhausted
    sources repeat as needed, and the share of a source without documents is redistributed, so every
    position is filled. Gaps occur only if ``max_epochs`` is set: after that many epochs, a source's
    slots stay empty.

    Each input row is returned once, plus once per repeat, with these columns added or overwritten:
    ``share`` (the source's target), ``epoch``, ``block``, ``release``, ``deadline``, ``slot``,
    ``position`` (all zero-based), and ``in_mix`` (whether the position is below ``length``). The
    schedule extends past ``length`` until every document has a position. If ``keep_undrawn`` is
    false, it stops at ``length`` and only rows in the mix are returned.

    Null sources and ids are treated as ordinary values. Rows with the same id get consecutive ranks
    in arbitrary order. Deadline ties are broken by source sort order. A source without a positive
    weight gets nulls in the new columns and is not in the mix. The text column is not read, and
    empty input produces empty output.
    """
    if block_size < 1 or (max_epochs is not None and max_epochs < 1):
        raise ConfigurationError("block_size and max_epochs must be at least 1")
    if isinstance(weights, Mapping):
        weights = _weights_to_df(docs.sparkSession, weights)
    length = docs.count() if length is None else length
    source_name = quoted(source).cast("string")
    prefixes = ("place", "origin", "weight", "pass", "turn", "found")
    rank_col, source_col, weight_col, epoch_col, block_col, slot_col = (
        unique_column_name(docs, prefix) for prefix in prefixes
    )

    source_counts = docs.groupBy(source_name.alias("name")).agg(
        count("*").alias("documents")
    )
    source_weights, period = _scale_to_integer_weights(weights, source_counts)
    horizon = mix_slots = max(-(-length // block_size), 0)
    if keep_undrawn:
        last_deadline = _deadline_slot(
            trunc_div(col("documents") - 1, block_size), col("weight"), period
        )
        horizon = max(
            mix_slots, source_weights.agg(F.max(last_deadline)).first()[0] or 0
        )
    # The schedule is periodic, with a period equal to the sum of the integer weights.
    schedule = _schedule_earliest_deadline_first(
        source_weights, period, min(horizon, period)
    )

    ranked = _with_shuffled_rank(
        docs, rank_col, source_name, quoted(id_column), seed
    ).withColumn(source_col, source_name)
    weight_lookup = source_weights.select(
        col("source").alias(source_col), col("weight").alias(weight_col)
    )
    weighted = join_materialized(ranked, weight_lookup, [source_col], "left")
    weight = col(weight_col)
    rank = col(rank_col)["rank"]
    doc_count = col(rank_col)["documents"]
    num_draws = _count_released_blocks(mix_slots, weight, period) * block_size
    repeats = greatest(trunc_div(num_draws - 1 - rank, doc_count), lit(0))
    if max_epochs is not None:
        repeats = least(repeats, lit(max_epochs - 1))
    epoch_chunks = weighted.withColumn(epoch_col, _explode_chunk_starts(repeats))
    with_epochs = epoch_chunks.withColumn(
        epoch_col, _explode_chunk(col(epoch_col), repeats)
    )

    draw_index = rank + col(epoch_col) * doc_count
    block = when(weight.isNotNull(), trunc_div(draw_index, block_size))
    slot_lookup = schedule.select("source", "block", "slot").toDF(
        source_col, block_col, slot_col
    )
    scheduled = join_materialized(
        with_epochs.withColumn(block_col, block % weight),
        slot_lookup,
        [source_col, block_col],
        "left",
    )
    slot = trunc_div(block, weight) * period + col(slot_col)
    position = slot * block_size + draw_index % block_size
    in_mix = coalesce(position < length, lit(False))
    schedule_fields = struct(
        (weight / period).alias("share"),
        col(epoch_col).alias("epoch"),
        block.alias("block"),
        _release_slot(block, weight, period).alias("release"),
        _deadline_slot(block, weight, period).alias("deadline"),
        slot.alias("slot"),
        position.alias("position"),
        in_mix.alias("in_mix"),
    )
    filtered = scheduled.filter(
        in_mix | (col(epoch_col) == 0) if keep_undrawn else in_mix
    )
    return with_struct_fields(filtered, schedule_fields).drop(
        rank_col, source_col, weight_col, epoch_col, block_col, slot_col
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | DataFrame, **options
) -> DataFrame:
    """Return the rows from `schedule_sources` that are in the mix, sorted by position."""
    return schedule_sources(docs, weights, keep_undrawn=False, **options).orderBy(
        "position"
    )


def _release_slot(block: Column, weight: Column, period: int) -> Column:
    return trunc_div(block.cast("decimal(19,0)") * period, weight)


def _deadline_slot(block: Column, weight: Column, period: int) -> Column:
    return trunc_div((block + 1).cast("decimal(19,0)") * period + weight - 1, weight)


def _count_released_blocks(num_slots: int, weight: Column, period: int) -> Column:
    """Count the blocks of a source that are released within the first ``num_slots`` slots."""
    return trunc_div(weight.cast("decimal(19,0)") * num_slots + period - 1, period)


def _weights_to_df(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    sources = lit(list(weights)).cast("array<string>").alias("source")
    values = (
        lit(list(map(float, weights.values()))).cast("array<double>").alias("weight")
    )
    return spark.range(1).select(inline(arrays_zip(sources, values)))


def _scale_to_integer_weights(
    weights: DataFrame, source_counts: DataFrame
) -> tuple[DataFrame, int]:
    """Return ``documents`` and an integer ``weight`` per weighted ``source``, and the total weight.

    Fractional weights are scaled until their sum fills a long, which exceeds double precision.
    """
    weight = col("weight").cast("double")
    source = col("source").cast("string")
    positive = weights.filter(weight > 0)
    summed = positive.groupBy(source.alias("source")).agg(F.sum(weight).alias("weight"))
    source_weights = stored(
        summed.join(source_counts, source.eqNullSafe(col("name"))).drop("name")
    )
    total, num_fractional = source_weights.agg(
        zeroifnull(F.sum(weight)), count_if(weight % 1 != 0)
    ).first()
    if not math.isfinite(total):
        raise ConfigurationError("weights must be finite")
    spare_bits = _SHARE_BITS - math.frexp(total)[1]
    scale = 2.0**spare_bits if num_fractional or spare_bits < 0 else 1
    source_weights = source_weights.withColumn("weight", ceil(weight * scale))
    return source_weights, source_weights.agg(F.sum("weight")).first()[0] or 1


def _schedule_earliest_deadline_first(
    source_weights: DataFrame, period: int, horizon: int
) -> DataFrame:
    """Return the ``source`` and ``block`` assigned to each ``slot`` before the horizon.

    Each block starts at its release slot and can only be deferred (Dekel and Sahni, 1983). A
    bottom-up pass over increasingly long slot intervals defers the blocks that don't fit in their
    interval even in isolation. In the top-down pass, each interval's set of blocks is final and is
    distributed among its subintervals.
    """
    weight, block = col("weight"), col("block")
    last_block = _count_released_blocks(horizon, weight, period) - 1
    chunks = source_weights.filter(last_block >= 0).withColumn(
        "block", _explode_chunk_starts(last_block)
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(source_weights), "source", "block"
    )
    blocks = repartitioned.withColumn(
        "block", _explode_chunk(block, last_block)
    ).select(
        _deadline_slot(block, weight, period).alias("deadline"),
        "source",
        "block",
        _release_slot(block, weight, period).alias("slot"),
    )
    fanout = max(2, min(_MAX_FAN, _BLOCKS_PER_FOLD // max(source_weights.count(), 1)))
    spans = [1]
    while spans[-1] * fanout < horizon:
        spans.append(spans[-1] * fanout)
    for span in spans + spans[-2::-1]:
        blocks = stored(
            _defer_overflow_blocks(blocks, span, fanout).filter(col("slot") < horizon)
        )
    return blocks


def _defer_overflow_blocks(blocks: DataFrame, span: int, fanout: int) -> DataFrame:
    """Fill each group of ``fanout`` intervals of ``span`` slots in order, deferring any overflow.

    Blocks due within their interval can't be deferred, so they are counted rather than collected.
    Each interval therefore collects at most one block per source, regardless of its length.
    """
    interval_id = trunc_div(col("slot"), span)
    is_deferrable = col("deadline") > (interval_id + 1) * span
    entry = struct("deadline", "source", "block", "slot")
    intervals = blocks.groupBy(interval_id.alias("part")).agg(
        count_if(~is_deferrable).alias("taken"),
        collect_list(when(is_deferrable, entry)).alias("new"),
    )
    intervals_by_id = map_from_entries(
        collect_list(struct("part", struct("taken", "new")))
    )
    groups = (
        intervals.withColumn("first", trunc_div(col("part"), fanout) * fanout)
        .repartition(get_shuffle_partitions(blocks), "first")
        .groupBy("first")
        .agg(intervals_by_id.alias("parts"))
    )
    empty_queue = array().cast(f"array<{blocks.select(entry).dtypes[0][1]}>")

    def fill_interval(acc: Column, index: Column) -> Column:
        interval = try_element_at("parts", index)
        arrivals = coalesce(interval["new"], empty_queue)

        def split_queue(queue: Column) -> Column:
            num_scheduled = least(
                span - coalesce(interval["taken"], lit(0)), size(queue)
            ).cast("int")
            return struct(
                concat(acc["served"], array(F.slice(queue, 1, num_scheduled))).alias(
                    "served"
                ),
                F.slice(queue, num_scheduled + 1, size(queue) - num_scheduled).alias(
                    "waiting"
                ),
            )

        return evaluate_once(sort_array(concat(acc["waiting"], arrivals)), split_queue)

    assignments = aggregate(
        sequence("first", col("first") + fanout - 1),
        struct(
            array_repeat(empty_queue, 0).alias("served"), empty_queue.alias("waiting")
        ),
        fill_interval,
        lambda acc: concat(acc["served"], array(acc["waiting"])),
    )
    rescheduled = (
        groups.select("first", posexplode(assignments).alias("step", "entries"))
        .select(((col("first") + col("step")) * span).alias("start"), inline("entries"))
        .withColumn("slot", greatest("slot", "start"))
    )
    return blocks.filter(~is_deferrable).unionByName(rescheduled.drop("start"))


def _explode_chunk_starts(last: Column) -> Column:
    """Emit one row per chunk of the range 0 to ``last``, to avoid building one large array."""
    return explode(sequence(lit(0), last, lit(_RUN)))


def _explode_chunk(start: Column, last: Column) -> Column:
    return explode(sequence(start, least(start + _RUN - 1, last)))


def _with_shuffled_rank(
    docs: DataFrame, name: str, source: Column, doc_id: Column, seed: int
) -> DataFrame:
    """Add a struct of each row's shuffled ``rank`` in its source and the source's ``documents``.

    Rows are ranked within small hash-range buckets, so no task sorts an entire source. The number
    of buckets doesn't affect the ranks.
    """
    sort_hash = pmod(xxhash64(doc_id, lit(seed)), _HASH_RANGE)
    bucket = trunc_div(
        sort_hash * (_BUCKETS_PER_PARTITION * get_shuffle_partitions(docs)), _HASH_RANGE
    )
    key_col = unique_column_name(docs, "band")
    offset_col = unique_column_name(docs, "offset")
    bucketed = docs.withColumn(
        key_col, struct(source.alias("source"), bucket.alias("band"))
    )
    bucket_sizes = bucketed.groupBy(key_col).agg(count("*").alias("size"))
    offsets = add_rank_offsets(
        bucket_sizes, [f"{key_col}.source"], [f"{key_col}.band"]
    ).select(key_col, struct("before", "group_size").alias(offset_col))
    rank_in_bucket = (
        row_number().over(Window.partitionBy(key_col).orderBy(sort_hash, doc_id)) - 1
    )
    ranked = bucketed.withColumn(name, rank_in_bucket).join(
        offsets.hint("merge"), key_col
    )
    rank_struct = struct(
        (col(offset_col)["before"] + col(name)).alias("rank"),
        col(offset_col)["group_size"].alias("documents"),
    )
    return ranked.withColumn(name, rank_struct).drop(key_col, offset_col)
