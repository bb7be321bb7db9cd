"""Tests for the Jaccard join against a brute-force pairwise comparison of shingle sets."""

import random
import re
import string
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    documents,
    collect_sorted,
    preserves_conflicting_columns,
    random_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tripmill.llm import forest, shingles
from tripmill.llm.components import find_component_roots
from tripmill.llm.jaccard import drop_near_duplicates, jaccard_join
from tripmill.llm.queries import near_duplicate_groups

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard_join(texts, percent=75, width=5):
    sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        sets.append({" ".join(words[start : start + width]) for start in starts})
    component, links = list(range(len(sets))), [0] * len(sets)
    for (i, first), (j, second) in combinations(enumerate(sets), 2):
        if first.isdisjoint(second) or 100 * len(first & second) < percent * len(
            first | second
        ):
            continue
        links[i], links[j] = links[i] + 1, links[j] + 1
        low, high = sorted((component[i], component[j]))
        component = [low if label == high else label for label in component]
    return [
        {
            "doc_id": n,
            "n_shingles": len(sets[n]),
            "component_id": component[n],
            "n_links": links[n],
        }
        for n in range(len(sets))
    ]


def make_near_duplicate_corpus(seed):
    """Generate near-threshold duplicates, chains, shared passages and small-vocabulary texts."""
    rng, texts = random.Random(seed), []
    passages = [random_words(rng, size) for size in (8, 20, 60)]
    for size, copies in ((30, 6), (100, 70), (400, 10)):
        base = random_words(rng, size) + rng.choice(passages)
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, size // 25)):
                i = rng.randrange(len(words))
                words[i : i + rng.randint(0, 2)] = rng.choices(
                    ["the", "of"], k=rng.randint(0, 2)
                )
            texts.append(words)
    chain = random_words(rng, 500)
    texts += [chain[start : start + 80] for start in range(0, 400, 9)]
    texts += [
        rng.choice(passages) + random_words(rng, rng.randint(0, 14)) for _ in range(70)
    ]
    texts += [rng.choice(passages) + rng.choice(passages) for _ in range(12)]
    texts += [rng.choices("ab", k=rng.randint(0, 60)) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("percent", "width", "tree_sets", "hot_shingles"),
    [(75, 5, 512, 2**18), (75, 5, 8, 0), (50, 2, 16, 60)],
)
def test_join_matches_brute_force_regardless_of_partitioning(
    spark, monkeypatch, percent, width, tree_sets, hot_shingles
):
    monkeypatch.setattr(forest, "TREE_SETS", tree_sets)
    monkeypatch.setattr(shingles, "MAX_HOT_SHINGLES", hot_shingles)
    monkeypatch.setattr(shingles, "BUCKET_SHINGLES", 1000)
    texts = make_near_duplicate_corpus(tree_sets)
    joined = jaccard_join(documents(spark, texts), percent=percent, width=width)
    assert collect_sorted(joined) == brute_force_jaccard_join(texts, percent, width)


def test_disabling_link_counts_gives_same_components(spark, monkeypatch):
    monkeypatch.setattr(forest, "TREE_SETS", 4)
    texts = make_near_duplicate_corpus(3)
    joined = jaccard_join(documents(spark, texts), count_links=False)
    expected = [
        {name: row[name] for name in joined.columns}
        for row in brute_force_jaccard_join(texts)
    ]
    assert collect_sorted(joined) == expected and "n_links" not in joined.columns


def test_handles_edge_case_texts_and_exact_threshold(spark):
    words = random_text(1, 104).split()
    long_text = random_text(2, 200_000)
    texts = [" ".join(words[:size]) for size in (104, 79)] + [" ".join(words[26:])]
    texts += [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    rows = collect_sorted(
        jaccard_join(with_conflicting_columns(documents(spark, texts), "component_id"))
    )

    assert [row["component_id"] for row in rows] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
        10,
        11,
        12,
        12,
    ]
    assert rows == brute_force_jaccard_join(texts)


def test_deduplication_keeps_one_document_per_group(spark):
    original = random_text(1, 100)
    other = random_text(2, 100)
    columns = {
        "doc_id": [-(2**63), 2**63 - 1, 5, 5, 6, 6, None, 7, 8],
        "texts": [
            original,
            f"{original} x",
            other,
            other,
            "a",
            "b",
            original,
            None,
            None,
        ],
    }
    deduplicated = collect_sorted(
        drop_near_duplicates(with_conflicting_columns(documents(spark, **columns)))
    )

    expected = [
        (None, original),
        (-(2**63), original),
        (5, other),
        (6, "b"),
        (7, None),
        (8, None),
    ]
    assert [(row["doc_id"], row["text"]) for row in deduplicated] == expected
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_component_root_is_min_node_for_chain_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:], strict=False)]
    edges += [(2000, leaf) for leaf in range(1000, 2000)]
    roots = dict(
        find_component_roots(
            table(spark, edges, "node bigint, parent bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        range(1001, 2001), 1000
    )


def test_report_matches_brute_force(spark, typical_dir):
    texts = (
        pq.read_table(f"{typical_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_sorted(
        near_duplicate_groups(spark, typical_dir)
    ) == brute_force_jaccard_join(texts)
