"""Tests that mixing matches a sequential schedule and keeps share deviation below one block."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from tests.llm.corpora import (
    documents,
    collect_sorted,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.plans import get_final_plan
from tripmill.errors import ConfigurationError
from tripmill.llm import mixing
from tripmill.llm.mixing import (
    mix_sources,
    schedule_sources,
    compute_temperature_weights,
)
from tripmill.llm.queries import source_schedule


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(spark, [None] * len(sources), source=sources)


def reference_schedule(weights, n_slots):
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    counts, order = Counter(), []
    for slot in range(n_slots):
        released = (
            name
            for name in sorted(shares)
            if floor(counts[name] / shares[name]) <= slot
        )
        order.append(
            min(released, key=lambda name: ceil((counts[name] + 1) / shares[name]))
        )
        counts[order[-1]] += 1
    return order


@pytest.mark.parametrize(
    "weights",
    [{"a": 7, "b": 5, "c": 3, "d": 2}, {"big": 10, **{f"s{n}": 1 for n in range(10)}}],
)
def test_schedules_earliest_deadline_first_within_one_block_of_share(spark, weights):
    docs = make_corpus(spark, dict.fromkeys(weights, 100))
    mixed = mix_sources(docs, weights, length=180, block_size=3).toArrow().to_pylist()

    assert [row["position"] for row in mixed] == list(range(180))
    assert [row["source"] for row in mixed] == [
        s for s in reference_schedule(weights, 60) for _ in "abc"
    ]
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in mixed)
    for n_slots in range(1, 61):
        counts = Counter(row["source"] for row in mixed[: 3 * n_slots : 3])
        for name, weight in weights.items():
            assert (
                abs(counts[name] - Fraction(weight * n_slots, sum(weights.values())))
                < 1
            )


@pytest.mark.parametrize("fan", [5, 64])
def test_partitioned_schedule_matches_sequential_reference(spark, monkeypatch, fan):
    monkeypatch.setattr(mixing, "_MAX_FAN", fan)
    monkeypatch.setattr(mixing, "_RUN", 7)
    weights = {
        "hot": 400_009,
        "warm": 90_001,
        **{f"s{n}": 2003 + 37 * n * n for n in range(30)},
    }
    docs = make_corpus(
        spark, {name: weight // 1500 + 1 for name, weight in weights.items()}
    )
    rows = collect_sorted(
        schedule_sources(docs, weights, length=500, block_size=1), "position"
    )

    expected = reference_schedule(weights, rows[-1]["slot"] + 1)
    assert [row["position"] for row in rows if row["in_mix"]] == list(range(500))
    assert [row["source"] for row in rows] == [expected[row["slot"]] for row in rows]
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)


def test_long_tail_sources_do_not_exceed_their_share(spark):
    sizes = {"hot": 20_000, **{f"s{n}": 1 for n in range(3000)}}
    docs = make_corpus(spark, sizes)
    rows = collect_sorted(
        mix_sources(docs, compute_temperature_weights(docs), length=8000), "position"
    )

    share = 20_000**0.7 / (20_000**0.7 + 3000)
    hot_rows = [row for row in rows if row["source"] == "hot"]
    assert hot_rows[0]["share"] == pytest.approx(share, rel=1e-12)
    assert abs(len(hot_rows) - 8000 * share) < 4
    assert all(
        abs(n_drawn - row["position"] * share) < 4
        for n_drawn, row in enumerate(hot_rows)
    )


def test_skewed_sources_fill_all_positions(spark):
    sizes = {"hot": 5000, "one": 1, "two": 2, None: 4}
    docs = make_corpus(spark, sizes)
    rows = collect_sorted(
        mix_sources(docs, compute_temperature_weights(docs)), "position"
    )

    assert [row["position"] for row in rows] == list(range(5007))
    counts = Counter(row["source"] for row in rows)
    total_weight = sum(n**0.7 for n in sizes.values())
    assert all(
        abs(counts[name] - 5007 * size**0.7 / total_weight) < 4
        for name, size in sizes.items()
    )


def test_empty_source_positions_are_reassigned(spark):
    mixed = mix_sources(
        make_corpus(spark, {"a": 2}), {"a": 1, "absent": 3}, length=9001
    )
    actual = [
        (row["position"], row["epoch"]) for row in collect_sorted(mixed, "position")
    ]
    assert actual == [(position, position // 2) for position in range(9001)]


def test_small_sources_repeat_up_to_max_epochs_and_large_sources_are_truncated(spark):
    docs = make_corpus(spark, {"long": 30, "short": 4, "tiny": 1, "unweighted": 1})
    weights = {"long": 1, "short": 1, "tiny": 1, "unweighted": 0}
    rows = collect_sorted(schedule_sources(docs, weights, block_size=1, max_epochs=4))

    draws = Counter(row["doc_id"] for row in rows if row["in_mix"])
    assert sorted(draws[doc_id] for doc_id in range(30)) == [0] * 18 + [1] * 12
    assert [draws[doc_id] for doc_id in range(30, 36)] == [3, 3, 3, 3, 4, 0]
    assert [row["doc_id"] for row in rows if row["epoch"] == 0] == list(range(36))
    assert rows[-1]["position"] is None


def test_positions_depend_on_seed_but_not_partitioning(spark, setting):
    docs = make_corpus(spark, {"a": 40, "b": 20})
    weights = {"a": 2, "b": 1}
    baseline = collect_sorted(schedule_sources(docs, weights))
    setting("spark.sql.shuffle.partitions", "7")
    assert collect_sorted(schedule_sources(docs.repartition(5), weights)) == baseline
    assert collect_sorted(schedule_sources(docs, weights, seed=1)) != baseline


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    texts = ["", None, "x" * 10**6, "same", "same", None]
    docs = documents(
        spark, texts, doc_id=[None, None, 1, 2, 2, 3], source=[None] * 3 + ["a"] * 3
    )
    docs = with_conflicting_columns(docs, "position", "weight")
    rows = collect_sorted(
        mix_sources(docs, compute_temperature_weights(docs, total=2), block_size=1),
        "position",
    )

    assert [row["source"] for row in rows] == [None, "a"] * 3
    assert Counter(row["text"] for row in rows) == Counter(texts)
    assert preserves_conflicting_columns(rows)


def test_temperature_weights_flatten_source_distribution(spark):
    weights = compute_temperature_weights(
        make_corpus(spark, {"a": 81, "b": 1}), exponent=0.5, total=100
    )
    assert dict(weights.collect()) == {"a": 90, "b": 10}


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus(spark, {})
    assert mix_sources(docs, compute_temperature_weights(docs)).count() == 0


@pytest.mark.parametrize(
    "weights", [{"a": 0.5, "b": 0.5}, {"a": 10**6}, {"a": 1e30, "b": 1e30}]
)
def test_accepts_fractional_and_large_weights(spark, weights):
    mixed = mix_sources(
        make_corpus(spark, dict.fromkeys(weights, 3)), weights, block_size=1
    )
    assert [row["source"] for row in collect_sorted(mixed, "position")] == list(
        weights
    ) * 3


@pytest.mark.parametrize("weights", [{"a": float("nan")}, {"a": float("inf")}])
def test_rejects_non_finite_weights(spark, weights):
    with pytest.raises(ConfigurationError):
        schedule_sources(make_corpus(spark, {"a": 1}), weights)


def test_schedules_all_documents_without_python_udfs(spark, typical_dir):
    schedule = source_schedule(spark, typical_dir)
    assert not any(
        node in get_final_plan(schedule)
        for node in ("Python", "Arrow", "RDD", "Cartesian")
    )
    rows = collect_sorted(schedule, "position")
    assert len({row["doc_id"] for row in rows}) == 1000
    assert [row["position"] for row in rows if row["in_mix"]] == list(range(1000))
