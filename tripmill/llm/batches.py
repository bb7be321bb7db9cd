"""Helpers for passing text to Python UDFs in size-bounded Arrow slices and tokenizing it."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 4 * 2**20


def iter_slices(columns: Sequence[pa.Array], limit: int) -> Iterator[list[pa.Array]]:
    """Yield row slices of the columns, each with about ``limit`` bytes or items in the first column.

    Spark sizes batches by row count, which is a poor proxy for memory use when texts are long.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_func(columns[0]).fill_null(0).to_numpy()) // limit
    for start, end in pairwise([*find_run_starts(slice_ids), len(slice_ids)]):
        yield [column[start:end] for column in columns]
    # Spark reuses Python workers across tasks, so each would otherwise retain its peak memory.
    pa.default_memory_pool().release_unused()


def map_slices(
    func: Callable[..., Any],
    return_type: str,
    *columns: Column,
    limit: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to Arrow slices of the given columns, producing a ``return_type`` column."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for arrays in iter_slices(
                batch if isinstance(batch, tuple) else [batch], limit
            ):
                yield pa.array(func(*arrays), arrow_type)

    # Mark the UDF nondeterministic so that filter pushdown doesn't evaluate it twice.
    return arrow_udf(process_batches, spark_type).asNondeterministic()(*columns)


def map_texts(func: Callable[[str], Any], return_type: str, text: Column) -> Column:
    """Apply ``func`` to each text, producing a ``return_type`` column."""
    return map_slices(
        lambda texts: [func(item) for item in texts.to_pylist()], return_type, text
    )


def flat_map_slices(
    df: DataFrame, func: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow slice of ``df``; it returns columns with any number of rows."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    limit = SLICE_BYTES

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for arrays in iter_slices(batch.columns, limit):
                yield pa.record_batch(list(func(*arrays)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the total length."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of values delimited by ``offsets``; empty runs sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def concat_list_runs(lists: pa.Array, starts: np.ndarray) -> pa.ListArray:
    """Concatenate each run of lists into a single list."""
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    return pa.ListArray.from_arrays(offsets[starts], lists.flatten())


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed once.

    Text ``i`` consists of the words ``distinct[codes[starts[i]:starts[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word occurrence."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct word, over the words of each text."""
        return sum_runs(values[self.codes], self.starts)

    def split(self, tokenize: Callable[[str], list[str]]) -> "Words":
        """Return the same texts with each word replaced by its tokens."""
        tokens = [tokenize(word) for word in self.distinct.to_pylist()]
        token_lists = pa.array(tokens, pa.list_(pa.string()))
        encoded = token_lists.flatten().dictionary_encode()
        codes = pa.ListArray.from_arrays(token_lists.offsets, encoded.indices)
        texts = concat_list_runs(codes.take(self.codes), self.starts)
        return self._make(
            [encoded.dictionary, texts.values.to_numpy(), texts.offsets.to_numpy()]
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(non_empty).dictionary_encode()
    starts = lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), starts)
