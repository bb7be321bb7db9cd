"""Additive fingerprints: a homomorphic hash of the multiset of a text's paragraphs.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the lane-wise sum of these
vectors modulo 2**32. As a result, paragraph order doesn't matter, an update only hashes the changed
paragraphs, and the fingerprints of multiple texts sum to the fingerprint of the collection.

A paragraph hash uses only the lower half of each lane, so sums rarely overflow and the angle
between two fingerprints indicates how many paragraphs they share. Accidental collisions are
negligible, but the hash is not designed to resist adversarial input.
"""

import hashlib
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    substring,
    transform,
    when,
    zip_with,
)

from tripmill.functions.columns import quoted
from tripmill.llm.batches import map_slices, map_texts
from tripmill.llm.frames import evaluate_once, sanitize_text

NUM_LANES = 64

_LANE_DTYPE = np.dtype(">i4")
_LANE_HEX_DIGITS = 2 * _LANE_DTYPE.itemsize
_MODULUS = 2**32


def fingerprint(text: str = "text") -> Column:
    """Compute the fingerprint of a text column as 512 lowercase hex digits.

    A paragraph is a line stripped of surrounding whitespace, and every occurrence counts. Blank
    lines are ignored, so null, empty and blank texts have an all-zero fingerprint. Each row is
    hashed independently, regardless of length, and no shuffle is needed.
    """
    return map_texts(
        lambda value: _apply_paragraph_diff(None, _count_paragraphs(value)),
        "string",
        sanitize_text(text),
    )


def update_fingerprint(current: str, removed: str, inserted: str) -> Column:
    """Incrementally update the ``current`` fingerprint with removed and inserted paragraphs.

    The rest of the text isn't needed. Paragraphs on both sides cancel out before hashing, so the
    full old and new texts may be passed. A null in any column is treated as no paragraphs.
    """

    def update(
        old_texts: pa.Array, new_texts: pa.Array, fingerprints: pa.Array
    ) -> list[str]:
        rows = zip(
            old_texts.to_pylist(),
            new_texts.to_pylist(),
            fingerprints.to_pylist(),
            strict=True,
        )
        return [
            _apply_paragraph_diff(hex_digest, _diff_paragraphs(old, new))
            for old, new, hex_digest in rows
        ]

    return map_slices(
        update,
        "string",
        sanitize_text(removed),
        sanitize_text(inserted),
        quoted(current),
    )


def estimate_similarity(first: str, second: str) -> Column:
    """Estimate the fraction of paragraphs two texts share from their fingerprints.

    Uses the Tanimoto coefficient, clamped at 0, with a standard error of up to about 0.08. The
    result is 1 if and only if the fingerprints are equal. Null is treated as an empty text.
    """

    def dot_product(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    def tanimoto(left: Column, right: Column) -> Column:
        squared_distance = evaluate_once(
            zip_with(left, right, lambda x, y: x - y),
            lambda diff: dot_product(diff, diff),
        )
        clamped_dot = greatest(dot_product(left, right), lit(0.0))
        return when(left == right, 1.0).otherwise(
            evaluate_once(clamped_dot, lambda dot: dot / (dot + squared_distance))
        )

    return evaluate_once(
        _decode_lanes(first),
        lambda left: evaluate_once(
            _decode_lanes(second), lambda right: tanimoto(left, right)
        ),
    )


def combine_fingerprints(
    df: DataFrame, keys: Sequence[str] = (), column: str = "fingerprint"
) -> DataFrame:
    """Aggregate fingerprints per group, independent of how the texts are ordered or split.

    Two copies of a corpus can then be compared using one value each. Partial aggregation keeps
    large groups cheap. With no keys, an empty DataFrame produces the all-zero fingerprint.
    """
    lane_sums = (
        F.sum(_decode_lane(column, lit(lane)).cast("decimal(20)"))
        for lane in range(NUM_LANES)
    )
    wrapped_sums = (
        coalesce(pmod(total, _MODULUS).cast("bigint"), lit(0)) for total in lane_sums
    )
    hex_digest = lower(
        concat(*(lpad(F.hex(total), _LANE_HEX_DIGITS, "0") for total in wrapped_sums))
    )
    return df.groupBy(*map(quoted, keys)).agg(hex_digest.alias(column))


def _decode_lane(column: str, lane: Column) -> Column:
    lane_hex = substring(quoted(column), lane * _LANE_HEX_DIGITS + 1, _LANE_HEX_DIGITS)
    unsigned = coalesce(conv(lane_hex, 16, 10).cast("bigint"), lit(0))
    return pmod(unsigned + _MODULUS // 2, _MODULUS) - _MODULUS // 2


def _decode_lanes(column: str) -> Column:
    return transform(
        sequence(lit(0), lit(NUM_LANES - 1)), lambda lane: _decode_lane(column, lane)
    )


def _count_paragraphs(text: str) -> Counter:
    return Counter(filter(None, map(str.strip, text.split("\n"))))


def _diff_paragraphs(old: str, new: str) -> Counter:
    deltas = _count_paragraphs(new)
    deltas.subtract(_count_paragraphs(old))
    return deltas


def _apply_paragraph_diff(hex_digest: str | None, deltas: Mapping[str, int]) -> str:
    lane_sums = np.zeros(NUM_LANES, np.int64)
    if hex_digest:
        lane_sums += np.frombuffer(bytes.fromhex(hex_digest), _LANE_DTYPE)
    for paragraph, delta in deltas.items():
        if delta:
            paragraph_hash = hashlib.shake_128(paragraph.encode()).digest(2 * NUM_LANES)
            lane_sums += np.frombuffer(paragraph_hash, ">i2") * np.int64(delta)
    return lane_sums.astype(_LANE_DTYPE).tobytes().hex()
