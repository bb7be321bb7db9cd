"""Tests for fingerprints: order independence, incremental updates, aggregation and similarity."""

import statistics

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    documents,
    collect_sorted,
    preserves_conflicting_columns,
    random_text,
    table,
    with_conflicting_columns,
)
from tripmill.llm.fingerprints import (
    combine_fingerprints,
    fingerprint,
    estimate_similarity,
    update_fingerprint,
)

EMPTY_FINGERPRINT = "0" * 512


def make_paragraphs(seeds):
    return "\n".join(random_text(seed, 8) for seed in seeds)


def versions(spark, pairs):
    indexed_pairs = ((n, *pair) for n, pair in enumerate(pairs))
    df = table(spark, indexed_pairs, "n int, old string, new string")
    return df.withColumns({"before": fingerprint("old"), "after": fingerprint("new")})


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    same = ["one\ntwo\none", "one\ntwo\none", "two\r\n\n one\none\n"]
    different = [
        "one\ntwo",
        "one two one",
        "One\ntwo\none",
        "one\n" * 2**16,
        "é" * 10**6,
    ]
    docs = with_conflicting_columns(
        documents(spark, [None, "", " \n", *same, *different])
    )
    rows = collect_sorted(docs.withColumn("fingerprint", fingerprint()))

    fingerprints = [row["fingerprint"] for row in rows]
    assert fingerprints[:3] == [EMPTY_FINGERPRINT] * 3
    assert len(set(fingerprints[3:6])) == 1
    assert len(set(fingerprints)) == 2 + len(different)
    assert preserves_conflicting_columns(rows)


def test_incremental_update_matches_full_recompute(spark):
    pairs = [
        ("a\nb\nc", "c\nx\na"),
        ("a\na", "a"),
        (None, "a"),
        ("a", None),
        ("a\nb", "a\nb"),
    ]
    df = versions(spark, pairs).withColumn(
        "updated", update_fingerprint("before", "old", "new")
    )
    assert all(row["updated"] == row["after"] for row in df.collect())


def test_incremental_update_requires_only_changed_paragraphs(spark):
    df = versions(spark, [(make_paragraphs(range(50)), make_paragraphs(range(1, 51)))])
    df = df.withColumns(
        {"gone": lit(random_text(0, 8)), "added": lit(random_text(50, 8))}
    )
    row = df.withColumn(
        "updated", update_fingerprint("before", "gone", "added")
    ).first()
    assert row.updated == row.after != row.before


def test_combined_fingerprints_match_full_text_fingerprint(spark):
    texts = ["a\nb", "c\n" * 200_000, None, "c\n" * 200_000 + "b\na"]
    df = documents(spark, texts, source=[None, None, None, "whole"])
    df = df.withColumn("fingerprint", fingerprint())
    expected = collect_sorted(df)[-1]["fingerprint"]
    assert dict(combine_fingerprints(df, ["source"]).collect()) == {
        None: expected,
        "whole": expected,
    }
    assert combine_fingerprints(df.limit(0)).first().fingerprint == EMPTY_FINGERPRINT


def test_similarity_approximates_paragraph_overlap(spark):
    pairs = [
        (
            make_paragraphs(range(start, start + 12)),
            make_paragraphs(range(start + shift, start + shift + 12)),
        )
        for shift in (0, 4, 12)
        for start in range(0, 900, 30)
    ]
    df = versions(spark, [*pairs, (None, ""), ("", "a"), ("a", "a\na")])
    similarities = [
        r["near"]
        for r in collect_sorted(
            df.withColumn("near", estimate_similarity("before", "after")), "n"
        )
    ]

    assert similarities[:30] == [1.0] * 30
    assert statistics.mean(similarities[30:60]) == pytest.approx(8 / 16, abs=0.05)
    assert min(similarities) == 0 and statistics.mean(similarities[60:90]) < 0.06
    assert similarities[90:] == [1.0, 0.0, pytest.approx(2 / 3)]
