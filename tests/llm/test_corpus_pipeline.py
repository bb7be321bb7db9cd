"""Tests for each stage of the corpus pipeline, using a synthetic corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    collect_sorted,
    random_text,
    with_conflicting_columns,
)
from tripmill.llm.frames import stored
from tripmill.llm.mixing import mix_sources, compute_temperature_weights
from tripmill.llm.queries import DOCUMENTS

NORTH, SOUTH = "abcdefgh", "stuvwxyz"
# Dummy password, for testing only.
TEXT_WITH_SECRET = f"{random_text(90, 60, NORTH)} password=made-up-1"
ROWS = [
    *((n, random_text(n, 80, NORTH), "north", "large") for n in range(40)),
    *((n, random_text(n, 80, SOUTH), "south", "small") for n in range(40, 44)),
    (44, TEXT_WITH_SECRET, None, "small"),
    (45, random_text(45, 50_000, SOUTH), "south", None),
    (None, random_text(46, 80, SOUTH), "south", None),
    (40, random_text(40, 80, SOUTH), "south", "small"),
    (50, random_text(0, 80, NORTH).upper(), "north", "large"),
    (51, random_text(1, 84, NORTH), "north", "small"),
    *((60 + n, text, "north", "large") for n, text in enumerate([None, "", "12 34"])),
    (63, "汉字 文本", None, "large"),
]


@pytest.fixture(scope="module")
def results(spark):
    ids, texts, langs, sources = zip(*ROWS, strict=True)
    docs = documents(spark, texts, doc_id=ids, lang=langs, source=sources)
    stage_outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = stored(
            stage(spark, with_conflicting_columns(docs, "score", "position"), "")
        )
        stage_outputs[name] = collect_sorted(docs)
    return stage_outputs


def test_intermediate_stages_return_document_columns(results):
    assert [list(rows[0]) for rows in results.values()][:-1] == [list(DOCUMENTS)] * 4


def test_drops_unknown_languages_and_labels_remaining_documents(results):
    labels = {row["doc_id"]: row["lang"] for row in results["language_id"]}
    assert labels.keys() == {None, *range(46), 50, 51}
    assert labels[44] == "north"


def test_removes_exact_and_near_duplicates(results):
    assert [row["doc_id"] for row in results["jaccard_join"]] == [None, *range(46)]


def test_redaction_changes_only_the_secret(results):
    changed = [
        row for row in results["secret_scan"] if row not in results["jaccard_join"]
    ]
    masked = TEXT_WITH_SECRET.replace("made-up-1", "<SECRET>")
    assert [(row["text"], row["n_chars"]) for row in changed] == [(masked, len(masked))]
    assert len(results["secret_scan"]) == 47


def test_source_proportions_match_temperature_weights(results):
    source_counts = Counter(row["source"] for row in results["source_mixing"])
    weights = {"large": 40**0.7, "small": 5**0.7, None: 2**0.7}
    assert source_counts.total() == 47
    assert all(
        abs(source_counts[name] - 47 * weights[name] / sum(weights.values())) < 4
        for name in weights
    )


def test_encodes_every_sampled_document(results, library_encoding):
    expected = library_encoding.encode_ordinary_batch(
        [r["text"] for r in results["source_mixing"]]
    )
    assert [row["token_ids"] for row in results["bpe_encoding"]] == expected


def test_position_preserves_mixing_order_after_encoding(spark):
    docs = documents(spark, map(str, range(60)), source=["large"] * 50 + ["small"] * 10)
    expected = collect_sorted(
        mix_sources(docs, compute_temperature_weights(docs)), "position"
    )
    mixed_df = stored(corpus_pipeline.balance_sources(spark, docs, ""))
    encoded = collect_sorted(
        corpus_pipeline.encode_to_tokens(spark, mixed_df, ""), "position"
    )
    assert [row["doc_id"] for row in encoded] == [row["doc_id"] for row in expected]
    assert [row["position"] for row in encoded] == list(range(60))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and "token_ids" in result.columns
