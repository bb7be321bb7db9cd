"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word backs off to its longest character n-grams found in the model, down to
unigrams. Features unseen in a language get a default frequency somewhat below the frequency cutoff.
"""

from collections import Counter
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, octet_length, pmod, xxhash64

from tripmill.errors import ConfigurationError
from tripmill.functions.columns import quoted
from tripmill.llm.batches import (
    Words,
    lengths_to_offsets,
    map_slices,
    flat_map_slices,
    sum_runs,
    split_on_whitespace,
)
from tripmill.llm.frames import stored, sanitize_text, with_struct_fields
from tripmill.operators.joins import join_lookup

UNDETERMINED = "und"
MAX_MODEL_BYTES = 128 * 2**20

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_WHOLE_WORD = 0
_ROW_BYTES = 24


class LanguageScorer(NamedTuple):
    """In-memory language model used for scoring on executors.

    ``words`` and ``grams`` map features to ids. ``gains`` maps each language to its feature ids and
    their log-likelihood ratios relative to an unseen feature.
    """

    words: dict[str, int]
    grams: dict[str, int]
    longest_gram: int
    gains: dict[str, tuple[np.ndarray, np.ndarray]]


def train_language_model(
    docs: DataFrame,
    *,
    documents_per_language: int = 10_000,
    longest_gram: int = 5,
    min_frequency: float = 1e-5,
    text: str = "text",
    label: str = "lang",
) -> DataFrame:
    """Train per-language word and character n-gram frequencies on the labelled rows.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by
    text hash. Features with a relative frequency below ``min_frequency`` within their language and
    length are pruned, so each such group has at most ``1 / min_frequency`` entries.

    Return the model as a DataFrame that can be saved: ``lang``, ``length`` (0 for a whole word),
    ``feature`` and ``gain``, the log ratio of its frequency to that of an unseen feature. Texts
    without letters contribute no features; if there are no other texts, the model is empty.
    """
    labelled = docs.select(
        sanitize_text(text).alias("text"), quoted(label).cast("string").alias("lang")
    )
    labelled = labelled.dropna(subset="lang")
    sample_bucket = pmod(xxhash64("text"), col("count"))
    sample = join_lookup(labelled, labelled.groupBy("lang").count(), ["lang"])
    sample = sample.filter(sample_bucket < documents_per_language).select(
        "text", "lang"
    )

    def count_words(texts: pa.Array, languages: pa.Array) -> list[pa.Array]:
        words = _tokenize_words(texts)
        occurrences = pa.table(
            {"code": words.codes, "lang": languages.take(words.owners())}
        )
        counts = occurrences.group_by(["code", "lang"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        codes, *rest = (
            counts[name].combine_chunks() for name in ("code", "lang", "count_all")
        )
        return [words.distinct.take(codes), *rest]

    def count_ngrams(*columns: pa.Array) -> list[list]:
        counts = Counter()
        for word, language, count in zip(
            *(column.to_pylist() for column in columns), strict=True
        ):
            for length in range(1, longest_gram + 1):
                for ngram in _char_ngrams(word, length):
                    counts[ngram, language] += count
        return [
            [key[0] for key in counts],
            [key[1] for key in counts],
            list(counts.values()),
        ]

    def aggregate_counts(df: DataFrame, count_fn) -> DataFrame:
        partial_counts = flat_map_slices(
            df, count_fn, "feature string, lang string, count bigint"
        )
        return stored(
            partial_counts.groupBy("feature", "lang").agg(F.sum("count").alias("count"))
        )

    word_counts = aggregate_counts(sample, count_words)
    ngram_counts = aggregate_counts(word_counts, count_ngrams).withColumn(
        "length", F.length("feature")
    )
    features = word_counts.withColumn("length", lit(_WHOLE_WORD)).unionByName(
        ngram_counts
    )
    totals = features.groupBy("lang", "length").agg(F.sum("count").alias("total"))
    frequency = col("count") / col("total")
    return stored(
        join_lookup(features, totals, ["lang", "length"])
        .filter(frequency >= min_frequency)
        .select(
            "lang",
            "length",
            "feature",
            log(frequency / (min_frequency / 10)).alias("gain"),
        )
    )


def identify_languages(
    docs: DataFrame, model: DataFrame, *, text: str = "text"
) -> DataFrame:
    """Add each document's predicted language as ``lang_pred``, with a ``score`` from 0 to 1.

    The score is the softmax of the mean per-word log-likelihood, taken over all languages plus a
    baseline with no features. Mixed-language texts and unsupported languages therefore score low.
    Ties are broken by language sort order. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if the model is empty.

    All rows are preserved, including duplicates, without a shuffle. Existing columns with the same
    names are overwritten. The model's size is checked before broadcasting, and a model that is too
    large raises `ConfigurationError`.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(_load(model)))

    def predict(texts: pa.Array) -> pa.StructArray:
        scorer = LanguageScorer(*broadcast_model.value)
        words = _tokenize_words(texts)
        word_features = [
            _get_word_features(scorer, word) for word in words.distinct.to_pylist()
        ]
        feature_counts = np.array([len(ids) for ids in word_features], np.int64)
        word_counts = np.diff(words.starts)
        feature_ids = np.fromiter(chain.from_iterable(word_features), np.int64)
        mean_gains = np.zeros((len(scorer.gains) + 1, len(texts)))
        for mean_gain, (lang_feature_ids, gains) in zip(
            mean_gains, scorer.gains.values(), strict=False
        ):
            feature_gains = np.zeros(len(scorer.words) + len(scorer.grams))
            feature_gains[lang_feature_ids] = gains
            word_gains = sum_runs(
                feature_gains[feature_ids], lengths_to_offsets(feature_counts)
            ) / np.maximum(feature_counts, 1)
            mean_gain += words.totals(word_gains) / np.maximum(word_counts, 1)
        best = np.where(word_counts > 0, mean_gains.argmax(axis=0), len(scorer.gains))
        score = (best < len(scorer.gains)) / np.exp(
            mean_gains - mean_gains.max(axis=0)
        ).sum(axis=0)
        predictions = pa.array([*scorer.gains, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays([predictions, score], ["lang_pred", "score"])

    return with_struct_fields(
        docs, map_slices(predict, "lang_pred string, score double", sanitize_text(text))
    )


def _tokenize_words(texts: pa.Array) -> Words:
    return split_on_whitespace(texts).split(lambda token: _WORD.findall(token.lower()))


def _char_ngrams(word: str, length: int) -> list[str]:
    padded = f" {word} " if length > 1 else word
    return [padded[start : start + length] for start in range(len(padded) - length + 1)]


def _get_word_features(scorer: LanguageScorer, word: str) -> list[int]:
    """Return the word's feature id, backing off to the ids of its longest in-vocabulary n-grams."""
    if word in scorer.words:
        return [scorer.words[word]]
    ngram_vocab = scorer.grams
    for length in range(scorer.longest_gram, 0, -1):
        if feature_ids := [
            ngram_vocab[ngram]
            for ngram in _char_ngrams(word, length)
            if ngram in ngram_vocab
        ]:
            return feature_ids
    return []


def _load(model: DataFrame) -> LanguageScorer:
    size_bytes = F.sum(octet_length("feature") + octet_length("lang") + _ROW_BYTES)
    if (model.agg(size_bytes).first()[0] or 0) > MAX_MODEL_BYTES:
        raise ConfigurationError(
            "the language model is too large; raise its min_frequency"
        )
    table = model.select("lang", "length", "feature", "gain").toArrow()
    word_vocab, ngram_vocab, feature_ids = {}, {}, []
    lengths = table["length"].to_pylist()
    features = table["feature"].to_pylist()
    for length, feature in zip(lengths, features, strict=True):
        vocab = word_vocab if length == _WHOLE_WORD else ngram_vocab
        feature_ids.append(
            vocab.setdefault(feature, len(word_vocab) + len(ngram_vocab))
        )
    table = table.append_column("number", pa.array(feature_ids, pa.int64()))
    gains = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        lang_rows = table.filter(pc.equal(table["lang"], language))
        gains[language] = lang_rows["number"].to_numpy(), lang_rows["gain"].to_numpy()
    return LanguageScorer(
        word_vocab, ngram_vocab, max(map(len, ngram_vocab), default=0), gains
    )
