"""Tests that multi-pass operators stay correct when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext

from tests.llm.corpora import documents, collect_sorted, random_text
from tripmill.llm.bpe import encode_texts
from tripmill.llm.jaccard import jaccard_join
from tripmill.llm.mixing import schedule_sources
from tripmill.llm.quality import remove_frequent_lines

TEXTS = [f"{random_text(i // 3, 60)}\n{random_text(100 + i, 2)}" for i in range(30)]


@pytest.fixture(scope="module")
def unsteady(spark):
    """Return ten groups of three near-duplicates. Each task reading them fails once, mid-batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("the executor is gone")
            yield batch

    docs = documents(spark, TEXTS)
    return docs.mapInArrow(fail_first_attempt, docs.schema)


def test_retries_do_not_double_count_links(unsteady):
    actual = [
        (row["component_id"], row["n_links"])
        for row in collect_sorted(jaccard_join(unsteady))
    ]
    assert actual == [(i - i % 3, 2) for i in range(30)]


def test_retries_preserve_token_order(unsteady, ranks, library_encoding):
    rows = collect_sorted(encode_texts(unsteady, ranks, broadcast_words=0))
    assert [row["token_ids"] for row in rows] == library_encoding.encode_ordinary_batch(
        TEXTS
    )


def test_retries_do_not_double_count_lines(unsteady):
    rows = collect_sorted(remove_frequent_lines(unsteady, max_documents=1))
    assert [row["clean_text"] for row in rows] == [
        text.split("\n")[1] for text in TEXTS
    ]


def test_retries_do_not_skip_or_duplicate_schedule_positions(unsteady):
    rows = collect_sorted(schedule_sources(unsteady, {"site": 1}), "position")
    assert [row["position"] for row in rows] == list(range(30))
