"""Byte-level BPE merging: vectorized for short words, one word at a time for long ones."""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tripmill.llm.batches import lengths_to_offsets, find_run_starts

# The vectorized path rescans the whole word for each merge, so it only suits short words.
_MAX_SHORT_WORD_BYTES = 48
# Two integers are packed into one, with the first in the high bits.
_PAIR_SHIFT_BITS = 32
_NO_MERGE, _OUTDATED = 2**31 - 1, -1


def build_pair_ranks(ranks: Mapping[bytes, int]) -> pd.Series:
    """Return each token's rank, indexed by every packed token pair that merges into it."""
    pair_ranks = {
        ranks[token[:split]] << _PAIR_SHIFT_BITS | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    return pd.Series(
        list(pair_ranks.values()), pd.Index(list(pair_ranks), "int64"), "int64"
    )


def encode_words(
    words: Sequence[bytes], ranks: Mapping[bytes, int], pair_ranks: pd.Series
) -> pa.Array:
    """Encode a batch of words into token ids, with the same results as `encode_word`."""
    use_scalar = np.array(
        [word in ranks or len(word) > _MAX_SHORT_WORD_BYTES for word in words], bool
    )
    vectorized_ids = _merge_vectorized(
        [words[i] for i in np.flatnonzero(~use_scalar)], ranks, pair_ranks
    )
    scalar_ids = pa.array(
        [encode_word(words[i], ranks) for i in np.flatnonzero(use_scalar)],
        vectorized_ids.type,
    )
    return pa.concat_arrays([vectorized_ids, scalar_ids]).take(
        np.argsort(np.argsort(use_scalar, kind="stable"))
    )


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = ((ranks.get(word[start : start + 2]), start) for start in range(size - 1))
    candidates = [
        (rank, start, start + 1, start + 2) for rank, start in pairs if rank is not None
    ]
    heapq.heapify(candidates)
    while candidates:
        _, start, middle, end = heapq.heappop(candidates)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, None, start
        prev_start = prev_starts[start]
        next_end = ends[end]
        if prev_start >= 0 and (rank := ranks.get(word[prev_start:end])) is not None:
            heapq.heappush(candidates, (rank, prev_start, start, end))
        if next_end <= size and (rank := ranks.get(word[start:next_end])) is not None:
            heapq.heappush(candidates, (rank, start, end, next_end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return ids


def _merge_vectorized(
    words: Sequence[bytes], ranks: Mapping[bytes, int], pair_ranks: pd.Series
) -> pa.Array:
    """Apply each word's lowest-ranked merge per iteration, emitting words with no merges left."""
    byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
    ids = byte_ranks[np.frombuffer(b"".join(words), np.uint8)]
    word_indices = np.repeat(
        np.arange(len(words)), np.fromiter(map(len, words), np.int64)
    )
    # merge_ranks[i] is the rank of token i merged with token i + 1.
    merge_ranks = np.full(len(ids), _OUTDATED)
    finished = [(word_indices[:0], ids[:0])]
    while len(ids):
        starts = find_run_starts(word_indices)
        stale = np.flatnonzero(merge_ranks[:-1] == _OUTDATED)
        merge_ranks[stale] = pair_ranks.reindex(
            ids[stale] << _PAIR_SHIFT_BITS | ids[stale + 1], fill_value=_NO_MERGE
        )
        merge_ranks[starts - 1] = _NO_MERGE
        best = (
            np.minimum.reduceat(
                merge_ranks << _PAIR_SHIFT_BITS | np.arange(len(ids)), starts
            )
            % 2**_PAIR_SHIFT_BITS
        )
        can_merge = merge_ranks[best] != _NO_MERGE
        active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
        merge_at = best[can_merge]
        finished.append((word_indices[~active], ids[~active]))
        ids[merge_at], active[merge_at + 1] = merge_ranks[merge_at], False
        merge_ranks[merge_at] = merge_ranks[merge_at - 1] = _OUTDATED
        ids = ids[active]
        word_indices = word_indices[active]
        merge_ranks = merge_ranks[active]
    word_indices, ids = map(np.concatenate, zip(*finished, strict=True))
    offsets = lengths_to_offsets(np.bincount(word_indices, minlength=len(words)))
    return pa.ListArray.from_arrays(
        offsets, ids[np.argsort(word_indices, kind="stable")].astype("i4")
    )
