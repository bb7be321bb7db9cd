"""Tests for language identification: held-out accuracy and hand-computed backoff cases."""

import math
import zlib

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    documents,
    collect_sorted,
    preserves_conflicting_columns,
    random_text,
    table,
    with_conflicting_columns,
)
from tripmill.errors import ConfigurationError
from tripmill.llm import language
from tripmill.llm.language import identify_languages, train_language_model
from tripmill.llm.queries import document_languages


@pytest.fixture(scope="module")
def model(spark):
    features = [
        ("x", 0, "abc", 2.0),
        ("y", 3, "abc", 3.0),
        ("z", 2, "ab", 9.0),
        ("x", 1, "q", 1.0),
    ]
    return table(
        spark, features, "lang string, length int, feature string, gain double"
    )


def test_held_out_accuracy_meets_threshold(spark, typical_dir):
    labels = (
        pq.read_table(f"{typical_dir}/documents.parquet")
        .sort_by("doc_id")["lang"]
        .to_pylist()
    )
    rows = collect_sorted(document_languages(spark, typical_dir))

    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_backs_off_from_known_words_to_shorter_ngrams(spark, model):
    docs = documents(spark, ["ABC!", "abcd", "abd", "qq", "abc abc abcd", "汉字"])
    rows = collect_sorted(identify_languages(docs, model))

    assert [row["lang_pred"] for row in rows] == ["x", "y", "z", "x", "x", "x"]
    assert rows[0]["score"] == pytest.approx(math.e**2 / (math.e**2 + 3))
    assert rows[-1]["score"] == pytest.approx(1 / 4)


def test_handles_edge_case_rows(spark, model):
    texts = [None, "", "12 + 3 …", "abc", "abc", "abc " * 200_000 + "abd " * 50_000]
    docs = with_conflicting_columns(documents(spark, texts), "score")
    rows = collect_sorted(identify_languages(docs, model))

    assert [row["lang_pred"] for row in rows] == ["und", "und", "und", "x", "x", "z"]
    assert [row["score"] for row in rows[:3]] == [0, 0, 0]
    assert preserves_conflicting_columns(rows)


def test_training_counts_labelled_words_and_drops_rare_features(spark):
    docs = documents(
        spark, ["Aa, aa b", "aa", None, "cc", "7"], lang=["x", "x", "x", None, "y"]
    )
    model_df = train_language_model(
        with_conflicting_columns(docs), longest_gram=1, min_frequency=0.3
    )
    assert sorted(map(tuple, model_df.collect())) == [
        ("x", 0, "aa", pytest.approx(math.log(3 / 4 / 0.03))),
        ("x", 1, "a", pytest.approx(math.log(6 / 7 / 0.03))),
    ]


def test_only_languages_above_document_limit_are_downsampled(spark):
    docs = documents(
        spark, [random_text(n, 1) for n in range(420)], lang=["x"] * 400 + ["y"] * 20
    )
    words = train_language_model(docs, documents_per_language=40).filter("length = 0")
    word_counts = dict(words.groupBy("lang").count().collect())
    assert 20 <= word_counts["x"] <= 60 and word_counts["y"] == 20


def test_empty_training_set_predicts_undetermined(spark):
    model_df = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, ["words"]), model_df).first()[-2:] == (
        "und",
        0.0,
    )
    assert identify_languages(documents(spark, []), model_df).collect() == []


def test_rejects_model_too_large_to_broadcast(spark, model, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 10)
    with pytest.raises(ConfigurationError):
        identify_languages(documents(spark, ["words"]), model)
