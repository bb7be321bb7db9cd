"""Compute word shingles for a corpus and sort them globally by ascending document frequency.

Shingles that occur in exactly the same documents are interchangeable when computing overlap, so
they are merged into one *token* weighted by the number of merged shingles. A shingle unique to one
document counts toward its set size but cannot overlap, so it gets no token. This keeps token lists
short: a pair of near-duplicates shares a single token, regardless of document length.

A token is a 64-bit integer. Its top byte increases with document frequency, and the remaining bits
are a hash of the IDs of the documents that contain it, so sorting tokens gives the global order.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline

from tripmill.llm.batches import (
    lengths_to_offsets,
    flat_map_slices,
    find_run_starts,
    split_on_whitespace,
)
from tripmill.llm.frames import top_count_filter, get_shuffle_partitions, stored

MAX_HOT_SHINGLES = 2**18
BUCKET_SHINGLES = 2**20

_MIN_HOT_COUNT_PER_SLICE = 4
_RANK_SHIFT = 56
_HOT_RANK = 64

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class ShingleStats(NamedTuple):
    """Shingle statistics collected in a single pass over the corpus.

    ``sets`` has each document's ``id``, set ``size`` and set ``digest``. ``hot`` has a bounded
    number of high-frequency shingles, sorted by hash, with their document counts (``holders``)
    and a representative document ID (``leader``).
    """

    sets: DataFrame
    hot: dict[str, np.ndarray]
    shingles: int


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the count per text."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    lengths = np.diff(words.starts)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    offsets = lengths_to_offsets(counts)
    doc_indices = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(offsets[-1]) + (words.starts - offsets)[doc_indices]
    doc_lengths = lengths[doc_indices]

    shingles = np.zeros(len(starts), np.uint64)
    for step in range(width):
        next_hashes = hashes.take(starts + step, mode="clip") * (step < doc_lengths)
        shingles = shingles * np.uint64(_GAMMA) + next_hashes
    shingles = _mix_hash_bits(shingles).view(np.int64)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return shingles[is_first], np.bincount(doc_indices[is_first], minlength=len(texts))


def compute_shingle_stats(texts: DataFrame, width: int) -> ShingleStats:
    """Compute the shingle set size and digest per ``text`` and ``id``, and detect hot shingles."""

    def compute_slice_stats(slice_texts: pa.Array, ids: pa.Array) -> list[pa.Array]:
        shingles, sizes = shingle_sets(slice_texts, width)
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b])
            for a, b in pairwise(lengths_to_offsets(sizes))
        ]
        shingles, doc_ids, starts, doc_freqs = _group_by_shingle(
            shingles, np.repeat(ids.to_numpy(), sizes)
        )
        is_hot = doc_freqs >= _MIN_HOT_COUNT_PER_SLICE
        leader_ids = np.minimum.reduceat(doc_ids, starts)
        columns = (
            ids,
            sizes,
            digests,
            shingles[is_hot],
            doc_freqs[is_hot],
            leader_ids[is_hot],
        )
        return [
            pa.ListArray.from_arrays([0, len(column)], pa.array(column))
            for column in columns
        ]

    schema = (
        "id array<bigint>, size array<bigint>, digest array<binary>, "
        "shingle array<bigint>, holders array<bigint>, leader array<bigint>"
    )
    slice_stats_df = stored(
        flat_map_slices(texts.select("text", "id"), compute_slice_stats, schema)
    )
    sets_df = slice_stats_df.select(inline(arrays_zip("id", "size", "digest")))
    candidates_df = (
        slice_stats_df.select(inline(arrays_zip("shingle", "holders", "leader")))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("leader").alias("leader"))
    )
    hot_df = candidates_df.filter(
        top_count_filter(candidates_df, "holders", MAX_HOT_SHINGLES)
    )
    table = hot_df.toArrow().sort_by("shingle")
    hot = {name: table[name].to_numpy() for name in table.column_names}
    return ShingleStats(sets_df, hot, sets_df.agg(F.sum("size")).first()[0] or 0)


def ordered_tokens(texts: DataFrame, stats: ShingleStats, width: int) -> DataFrame:
    """Return one row for each ``id`` that may share a shingle with another document.

    ``tokens`` are in the global order, and ``remaining`` holds the inclusive suffix sums of their
    weights. ``home`` is the representative document (``leader``) with the largest total weight
    across those tokens, which tends to be the same for near-duplicates.

    Shingles are hash-partitioned into buckets of bounded size. A hot shingle would skew its
    bucket, so it gets its own token, sorts last, and is partitioned by document ID instead.
    """
    num_buckets = max(
        get_shuffle_partitions(texts), -(-stats.shingles // BUCKET_SHINGLES)
    )
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(stats.hot)

    def partition_shingles(slice_texts: pa.Array, ids: pa.Array) -> list[pa.Array]:
        shingles, sizes = shingle_sets(slice_texts, width)
        doc_ids = np.repeat(ids.to_numpy(), sizes)
        is_hot = _find_indices(hot_broadcast.value["shingle"], shingles) >= 0
        partition_keys = np.where(is_hot, doc_ids, shingles)
        return _pack_buckets(
            partition_keys, num_buckets, shingle=shingles, owner=doc_ids
        ).columns

    def merge_shingles(packed: pa.Table) -> pa.Table:
        postings = _build_token_postings(
            *_unpack_buckets(packed, "shingle", "owner"), hot_broadcast.value
        )
        return pa.table(_pack_buckets(postings["owner"], num_buckets, **postings))

    def aggregate_postings(packed: pa.Table) -> pa.Table:
        return _build_token_lists(
            *_unpack_buckets(packed, "owner", "token", "weight", "leader")
        )

    shingles_schema = "bucket int, shingle binary, owner binary"
    postings_schema = (
        "bucket int, owner binary, token binary, weight binary, leader binary"
    )
    token_lists_schema = (
        "id bigint, home bigint, tokens array<bigint>, remaining array<bigint>"
    )
    return (
        flat_map_slices(texts.select("text", "id"), partition_shingles, shingles_schema)
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_shingles, postings_schema)
        .groupBy("bucket")
        .applyInArrow(aggregate_postings, token_lists_schema)
    )


def _build_token_postings(
    shingles: np.ndarray, doc_ids: np.ndarray, hot: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Merge a bucket's shingles into weighted tokens, with one posting per token and document."""
    shingles, doc_ids, starts, doc_freqs = _group_by_shingle(shingles, doc_ids)
    signatures = np.add.reduceat(_mix_hash_bits(doc_ids), starts)
    leader_ids = np.minimum.reduceat(doc_ids, starts)
    ranks = np.minimum(3 * np.log2(doc_freqs), _HOT_RANK - 1).astype(np.int64)

    match_indices = _find_indices(hot["shingle"], shingles)
    is_hot = match_indices >= 0
    hot_indices = match_indices[match_indices >= 0]
    signatures[is_hot] = shingles[is_hot].view(np.uint64)
    leader_ids[is_hot] = hot["leader"][hot_indices]
    ranks[is_hot] = _HOT_RANK + np.log2(hot["holders"][hot_indices])

    shared_indices = np.flatnonzero((doc_freqs > 1) | is_hot)
    tokens = ranks << _RANK_SHIFT | (signatures >> np.uint64(64 - _RANK_SHIFT)).view(
        np.int64
    )
    _, first_indices, counts = np.unique(
        tokens[shared_indices], return_index=True, return_counts=True
    )
    weights = np.zeros(len(tokens), np.int64)
    weights[shared_indices[first_indices]] = counts
    shingle_indices = np.repeat(np.arange(len(tokens)), doc_freqs)
    has_weight = weights[shingle_indices] > 0
    token_indices = shingle_indices[has_weight]
    return {
        "owner": doc_ids[has_weight],
        "token": tokens[token_indices],
        "weight": weights[token_indices],
        "leader": leader_ids[token_indices],
    }


def _build_token_lists(
    doc_ids: np.ndarray, tokens: np.ndarray, weights: np.ndarray, leader_ids: np.ndarray
) -> pa.Table:
    """Aggregate the given documents' postings from all buckets into one row per document."""
    pair_doc_ids, pair_leader_ids, pair_weights = _sum_weights_by_owner_and_key(
        doc_ids, leader_ids, weights
    )
    max_weight_indices = np.lexsort((-pair_weights, pair_doc_ids))[
        find_run_starts(pair_doc_ids)
    ]
    doc_ids, tokens, weights = _sum_weights_by_owner_and_key(doc_ids, tokens, weights)
    offsets = np.r_[find_run_starts(doc_ids), len(doc_ids)]
    prefix_sums = lengths_to_offsets(weights)
    suffix_sums = (
        np.repeat(prefix_sums[offsets[1:]], np.diff(offsets)) - prefix_sums[:-1]
    )
    return pa.table(
        {
            "id": pair_doc_ids[max_weight_indices],
            "home": pair_leader_ids[max_weight_indices],
            "tokens": pa.ListArray.from_arrays(offsets, tokens),
            "remaining": pa.ListArray.from_arrays(offsets, suffix_sums),
        }
    )


def _sum_weights_by_owner_and_key(
    doc_ids: np.ndarray, keys: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Return the sorted distinct (document ID, key) pairs and the total weight of each."""
    table = pa.table({"owner": doc_ids, "key": keys, "weight": weights})
    sums = table.group_by(["owner", "key"], use_threads=False).aggregate(
        [("weight", "sum")]
    )
    sorted_sums = sums.sort_by([("owner", "ascending"), ("key", "ascending")])
    return [sorted_sums[name].to_numpy() for name in ("owner", "key", "weight_sum")]


def _group_by_shingle(
    shingles: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return distinct shingles, document IDs sorted by shingle, and group offsets and sizes."""
    order = np.argsort(shingles)
    starts = find_run_starts(shingles[order])
    return (
        shingles[order[starts]],
        doc_ids[order],
        starts,
        np.diff(starts, append=len(order)),
    )


def _find_indices(lookup: np.ndarray, values: np.ndarray) -> np.ndarray:
    return pc.index_in(values, pa.array(lookup)).fill_null(-1).to_numpy()


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    bits = values.view(np.uint64) + np.uint64(_GAMMA)
    bits = (bits ^ bits >> np.uint64(30)) * np.uint64(_MIX_1)
    bits = (bits ^ bits >> np.uint64(27)) * np.uint64(_MIX_2)
    return bits ^ bits >> np.uint64(31)


def _pack_buckets(
    route: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition columns by ``route`` into one row per bucket to avoid a row per shingle."""
    bucket_ids = (_mix_hash_bits(route) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    packed = {"bucket": pa.array(bucket_ids[order[starts]], pa.int32())}
    for name, values in columns.items():
        chunks = (
            values[order[start:end]] for start, end in pairwise([*starts, len(order)])
        )
        packed[name] = pa.array([chunk.tobytes() for chunk in chunks], pa.binary())
    return pa.record_batch(packed)


def _unpack_buckets(packed: pa.Table, *names: str) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(packed[name].to_pylist()), np.int64) for name in names
    ]
