"""Tests for URL filtering against brute-force matching of every rule to every URL."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import (
    collect_sorted,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tripmill.errors import ConfigurationError, MissingInputError
from tripmill.llm.queries import URL_VERDICTS_SQL, url_verdicts
from tripmill.llm.urls import build_rule_index, filter_urls, find_rules

RULES = "host string, path string, verdict string"
PAGES = "page_id bigint, url string"


def run_url_filter(spark, rules, urls, **options):
    index = build_rule_index(table(spark, rules, RULES), rules_per_file=40)
    pages = with_conflicting_columns(
        table(spark, enumerate(urls), PAGES), "host", "rule"
    )
    return collect_sorted(filter_urls(pages, index, **options), "page_id")


def test_selects_longest_matching_rule_across_index_files(spark):
    rng = random.Random(0)

    def random_host_and_path(max_labels, max_path_chars):
        host = ".".join(
            rng.choices(["a", "b", "ab", "ba", "c"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = {
        random_host_and_path(3, 3): rng.choice(["allow", "block"]) for _ in range(300)
    }
    url_parts = [random_host_and_path(5, 5) for _ in range(500)]
    rows = run_url_filter(
        spark,
        [(*k, v) for k, v in rules.items()],
        [f"x://{h}{p}" for h, p in url_parts],
    )

    for (host, path), row in zip(url_parts, rows, strict=True):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        assert (row["rule"], row["verdict"]) == (
            best and "".join(best),
            rules.get(best, "allow"),
        )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Example.COM", None, "allow"),
        ("example.com", "x", None),
        (None, "/", "allow"),
    ]
    rules += [("both.example", "/", "allow"), ("both.example", "/", "block")]
    long_host = "a." * 10**5 + "example.com"
    long_path = "/x" * 10**5
    cases = {
        None: ("", "", None, "unlisted"),
        "": ("", "", None, "unlisted"),
        "example.com/x": ("", "", None, "unlisted"),
        "HTTP://É.EXAMPLE.com?/x": ("É.example.com", "", "example.com", "allow"),
        "h://example.com/X\n#/x": ("example.com", "/X\n", "example.com", "allow"),
        "h://example.com/xy?u=h://b/": ("example.com", "/xy", "example.com/x", "block"),
        "h://notexample.com/x": ("notexample.com", "/x", None, "unlisted"),
        "h://both.example/": ("both.example", "/", "both.example/", "block"),
        f"h://{long_host}{long_path}": (long_host, long_path, "example.com/x", "block"),
    }
    rows = run_url_filter(spark, rules * 2, [*cases] * 2, otherwise="unlisted")

    actual = [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]
    assert actual == [*cases.values()] * 2
    assert preserves_conflicting_columns(rows)


def test_resolves_hash_collisions_by_rule_text():
    shard = pa.record_batch({"digest": [-5, 7, 7, 7], "rule": ["a/", "b/", "c/", "d/"]})
    lookup_keys = pa.array(["d/", "b/", "z/", "a/", "a/"])
    assert find_rules(shard, np.array([7, 7, 7, 9, -5]), lookup_keys).tolist() == [
        3,
        1,
        -1,
        -1,
        0,
    ]


def test_handles_empty_inputs_and_rejects_invalid_index_paths(spark, tmp_path):
    rules = table(spark, [("com", "/", "block")], RULES)
    index_dir = str(tmp_path / "an index")
    assert run_url_filter(spark, [], ["h://a.com/"])[0]["verdict"] == "allow"
    with pytest.raises(MissingInputError):
        filter_urls(table(spark, [], PAGES), index_dir)
    assert (
        filter_urls(
            table(spark, [], PAGES), build_rule_index(rules, index_dir)
        ).collect()
        == []
    )
    with pytest.raises(ConfigurationError):
        build_rule_index(rules, index_dir)


def test_report_matches_reference_sql(spark, typical_dir):
    expected = run_sql(typical_dir, URL_VERDICTS_SQL)
    assert_same_table(url_verdicts(spark, typical_dir), expected)
