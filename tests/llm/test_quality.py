"""Tests for quality rules against brute force, handwritten per-host cases and reference SQL."""

import random
import re
from collections import Counter

from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import (
    documents,
    collect_sorted,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.plans import get_final_plan
from tripmill.llm.quality import (
    apply_quality_rules,
    add_text_metrics,
    remove_frequent_lines,
)
from tripmill.llm.queries import DOCUMENT_QUALITY_SQL, document_quality
from tripmill.operators.joins import BROADCAST_SETTING


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "b ",
        "A\n",
        "a\n",
        "\n",
        " \t",
        "#|",
        "😀 ",
        "\xa0",
        "\r\n",
        "\v",
        "\x1c",
    ]
    texts = ["".join(rng.choices(parts, k=size)) for size in range(150)]
    texts += [
        None,
        "a a a",
        "a a a a",
        random_text(1, 49),
        random_text(1, 50),
        random_text(2, 60_000) + " x y z" * 2,
    ]
    texts += [
        f"{random_text(3, 15)} {random_text(4, size)} {random_text(3, 15)}"
        for size in (29, 30)
    ]
    rows = collect_sorted(add_text_metrics(documents(spark, texts)))
    for text, row in zip(texts, rows, strict=True):
        assert reference_quality_metrics(text or "").items() <= row.items()
    assert [row["base_failed"] for row in rows[-2:]] == [True, False]


def test_removes_only_lines_above_per_host_frequency_limit(spark, setting):
    setting(BROADCAST_SETTING, "0")
    paged = [
        "one\nPage 1 of 9\n\nshared",
        "page  22 OF 9 \ntwo\nshared",
        "\tPage 3 of 10\r\nthree",
    ]
    hosts = {
        "a": paged,
        "b": ["Page 1 of 9\nPage 2 of 9\nPage 3 of 9", "copy", "copy", "copy"],
        None: ["menu\nx", "menu\ny", "menu", None],
    }
    texts = [text for pages in hosts.values() for text in pages]
    docs = documents(
        spark, texts, source=[host for host, pages in hosts.items() for _ in pages]
    )
    rows = collect_sorted(remove_frequent_lines(docs, max_documents=2, min_words=1))

    expected = ["one\n\nshared", "two\nshared", "three", *hosts["b"], "x", "y", "", ""]
    assert [row["clean_text"] for row in rows] == expected
    assert [row["n_removed_words"] for row in rows] == [4, 4, 4, 0, 0, 0, 0, 1, 1, 1, 0]
    assert [row["doc_id"] for row in rows if row["depleted"]] == [2, 9]


def test_small_hosts_use_relative_document_frequency_threshold(spark):
    # Per host: (distinct documents with the menu line, distinct documents without, copies of each).
    hosts = {"pair": (2, 0, 3), None: (3, 7, 1), "above": (3, 56, 2), "at": (3, 57, 1)}
    hosts |= {"ten": (10, 290, 1), "eleven": (11, 289, 1)}
    pages = [
        (host, "menu\n" * (i < n_with_menu) + random_text(i, 5))
        for host, (n_with_menu, n_without_menu, copies) in hosts.items()
        for i in list(range(n_with_menu + n_without_menu)) * copies
    ]
    sources, texts = zip(*pages, strict=True)
    rows = collect_sorted(
        remove_frequent_lines(documents(spark, texts, source=sources))
    )

    cleaned_counts = Counter(
        row["source"] for row in rows if row["clean_text"] != row["text"]
    )
    assert cleaned_counts == {None: 3, "above": 6, "eleven": 11}


def test_rejects_depleted_documents_regardless_of_ids_and_conflicting_columns(spark):
    boilerplate = random_text(0, 180)
    texts = [
        f"{boilerplate}\n{random_text(size, size)}" for size in (59, 60, 300, 300)
    ] + [random_text(9, 50), ""]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[None, None, 1, 1, 1, 2]), "kept"
    )
    rows = collect_sorted(apply_quality_rules(docs, max_documents=2), "n_words")

    actual = [(row["n_words"] - row["n_removed_words"], row["kept"]) for row in rows]
    assert actual == [
        (0, False),
        (50, True),
        (59, False),
        (60, True),
        (300, True),
        (300, True),
    ]
    assert preserves_conflicting_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_report_matches_reference_sql_without_python_udfs(spark, typical_dir):
    report = document_quality(spark, typical_dir)
    assert_same_table(report, run_sql(typical_dir, DOCUMENT_QUALITY_SQL))
    assert not any(
        node in get_final_plan(report) for node in ("Python", "Arrow", "Cartesian")
    )
