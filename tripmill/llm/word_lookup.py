"""Look up a slice's words in a large vocabulary. Cost scales with the slice, not the vocabulary."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.batches import lengths_to_offsets, sum_runs

# One multiplier per byte position. Longer words reuse the last one for their remaining bytes.
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(2**64, size=32, dtype=np.uint64)


def word_digests(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit digest of each word."""
    lengths = pc.binary_length(words).to_numpy()
    offsets = lengths_to_offsets(lengths)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0]
    terms = _HASH_MULTIPLIERS.take(
        np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths), mode="clip"
    )
    terms *= ~np.frombuffer(joined.as_buffer(), np.uint8)
    return sum_runs(terms, offsets)


def find_words(
    words: pa.Array, digests: np.ndarray, vocabulary: pa.Array
) -> np.ndarray:
    """Return each word's index in a vocabulary sorted by ``digests``, or -1 if it is absent.

    Digest matches are verified by string comparison. A hash collision triggers a fallback search of
    the full vocabulary.
    """
    query_digests = word_digests(words)
    indices = np.full(len(words), -1)
    if len(vocabulary):
        order = np.argsort(query_digests)
        positions = np.searchsorted(digests, query_digests[order])
        is_match = digests.take(positions, mode="clip") == query_digests[order]
        if not vocabulary.take(positions[is_match]).equals(words.take(order[is_match])):
            return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
        indices[order[is_match]] = positions[is_match]
    return indices
