"""Corpus-level byte-level BPE tokenization that encodes each distinct word only once.

Texts are split into pre-tokens, referred to here as words. A single shuffle deduplicates the words
across all texts, and each is encoded. The token ids are then joined back and ordered by position.

The most frequent words are the hot keys of that join and account for nearly all of its rows, so a
bounded number of them are broadcast and joined map-side. Only the remaining words are exploded
into rows with their positions and go through a shuffle join, where adaptive query execution
handles any remaining skew.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, octet_length, struct

from tripmill.errors import ConfigurationError
from tripmill.functions.columns import quoted
from tripmill.llm.batches import (
    Words,
    concat_list_runs,
    lengths_to_offsets,
    map_slices,
    flat_map_slices,
)
from tripmill.llm.frames import (
    top_count_filter,
    row_key,
    unique_column_name,
    stored,
    sanitize_text,
)
from tripmill.llm.merges import encode_words, build_pair_ranks
from tripmill.llm.pre_tokens import pre_tokenize
from tripmill.llm.vocabularies import require_broadcastable
from tripmill.llm.word_lookup import find_words, word_digests

_MAX_BROADCAST_WORD_BYTES = 24
# Bytes or ids per slice, for steps whose memory usage is many times their input size.
_SLICE_ITEMS = 2**19


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    broadcast_words: int = 2**20,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Replace the text column with ``token_ids``. Special tokens are encoded as ordinary text.

    Up to ``broadcast_words`` repeated words of at most 24 bytes are broadcast; this only affects
    performance. Texts are compressed and shuffled once to join with the ids of the remaining words.

    All rows and other columns are preserved, including duplicate rows and null or duplicate ids.
    Null and empty texts produce no tokens. An existing ``token_ids`` column is overwritten.
    """
    text_col = sanitize_text(text)
    keyed_df = docs.select(
        text_col.alias("text"), row_key(id_column, text_col).alias("key")
    )
    lexicon_df = encode_distinct_words(keyed_df.select("text"), ranks)
    is_eligible = (col("count") > 1) & (
        octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    )
    is_common = is_eligible & top_count_filter(
        lexicon_df.filter(is_eligible), "count", broadcast_words
    )
    common_words_bc = docs.sparkSession.sparkContext.broadcast(
        _collect_sorted_by_digest(lexicon_df.filter(is_common))
    )

    def explode_rare_words(texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
        (*lookup, _), words = common_words_bc.value, pre_tokenize(texts)
        rare_indices = np.flatnonzero(
            (find_words(words.distinct, *lookup) < 0)[words.codes]
        )
        doc_indices = np.searchsorted(words.starts, rare_indices, side="right") - 1
        positions = pa.array(rare_indices - words.starts[doc_indices], pa.int32())
        return [
            keys.take(doc_indices),
            positions,
            words.distinct.take(words.codes[rare_indices]),
        ]

    def assemble_token_ids(
        compressed_texts: pa.Array, rare_lists: pa.Array
    ) -> pa.Array:
        (*lookup, common_ids), words = common_words_bc.value, pre_tokenize(
            _decompress_texts(compressed_texts)
        )
        lookup_indices = find_words(words.distinct, *lookup)
        codes = words.codes.copy()
        rare_entries = rare_lists.flatten()
        matched_ids = common_ids.take(pa.array(lookup_indices, mask=lookup_indices < 0))
        doc_offsets = np.repeat(
            words.starts[:-1], pc.list_value_length(rare_lists).fill_null(0).to_numpy()
        )
        codes[doc_offsets + rare_entries.field("position").to_numpy()] = len(
            matched_ids
        ) + np.arange(len(rare_entries))
        ids = pa.concat_arrays(
            [matched_ids, rare_entries.field("ids").cast(matched_ids.type)]
        )
        return concat_list_runs(ids.take(codes), words.starts)

    key_column, compressed_column, rare_column = (
        unique_column_name(docs, name) for name in ("row_key", "packed", "rare")
    )
    schema = f"key {keyed_df.schema['key'].dataType.simpleString()}, position int, word string"
    # Materialize to free the upstream shuffle files before the text shuffle needs the space.
    rare_ids_df = stored(
        flat_map_slices(keyed_df, explode_rare_words, schema)
        .join(lexicon_df.filter(~is_common).hint("merge"), "word")
        .groupBy(col("key").alias(key_column))
        .agg(collect_set(struct("position", "ids")).alias(rare_column))
    )
    compressed_df = docs.withColumns(
        {
            key_column: row_key(id_column, text_col),
            compressed_column: _compress_text(text_col),
        }
    )
    token_ids = map_slices(
        assemble_token_ids,
        "array<int>",
        col(compressed_column),
        col(rare_column),
        limit=_SLICE_ITEMS,
    )
    return (
        compressed_df.drop(text)
        .join(rare_ids_df.hint("merge"), key_column, "left")
        .withColumn("token_ids", token_ids)
        .drop(key_column, compressed_column, rare_column)
    )


def decode_tokens(
    df: DataFrame, ranks: Mapping[bytes, int], *, ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, overwriting it if it exists.

    Ids are looked up in a broadcast array of token bytes indexed by id, so no shuffle is needed.
    The result is null if the list is null or contains a null or unknown id. All rows are
    preserved, including duplicates, and an empty list decodes to empty bytes.
    """
    require_broadcastable(range(max(ranks.values())))
    tokens_by_id = dict(zip(ranks.values(), ranks, strict=True))
    token_table = pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)], pa.binary()
    )
    token_table_bc = df.sparkSession.sparkContext.broadcast(token_table)

    def decode(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_table_bc.value))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        token_bytes = pa.ListArray.from_arrays(
            offsets, token_table_bc.value.take(valid_ids), mask=id_lists.is_null()
        )
        return pc.binary_join(token_bytes, b"")

    return df.withColumn(
        "decoded", map_slices(decode, "binary", quoted(ids), limit=_SLICE_ITEMS)
    )


def encode_distinct_words(texts_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return a materialized DataFrame of each distinct ``word`` with its ``count`` and ``ids``."""
    require_broadcastable(ranks)
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ConfigurationError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    ranks_bc = texts_df.sparkSession.sparkContext.broadcast(
        (dict(ranks), build_pair_ranks(ranks))
    )

    def count_words(texts: pa.Array) -> list:
        words = pre_tokenize(texts)
        return [words.distinct, np.bincount(words.codes)]

    def encode(words: pa.Array) -> pa.Array:
        return encode_words(words.to_pylist(), *ranks_bc.value)

    partial_counts_df = flat_map_slices(
        texts_df, count_words, "word string, count bigint"
    )
    word_counts_df = partial_counts_df.groupBy("word").agg(
        F.sum("count").alias("count")
    )
    token_ids = map_slices(
        encode, "array<int>", col("word").cast("binary"), limit=_SLICE_ITEMS
    )
    return stored(word_counts_df.withColumn("ids", token_ids))


def _collect_sorted_by_digest(
    lexicon_df: DataFrame,
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Collect the digests, words and ids of a bounded lexicon subset, sorted for `find_words`."""
    words, ids = lexicon_df.select("word", "ids").toArrow().columns
    digests = pa.chunked_array(map(word_digests, words.chunks), pa.uint64()).to_numpy()
    order = np.argsort(digests)
    return (
        digests[order],
        words.combine_chunks().take(order),
        ids.combine_chunks().take(order),
    )


def _compress_text(text: Column) -> Column:
    """Compress text with zstd, to about two thirds of the size the fast shuffle codec achieves."""

    def compress(texts: pa.Array) -> list[bytes]:
        return list(map(zstandard.ZstdCompressor().compress, texts.to_pylist()))

    return map_slices(compress, "binary", text.cast("binary"))


def _decompress_texts(compressed: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist()),
        pa.string(),
    )
