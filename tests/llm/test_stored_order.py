"""Tests for recovering the row order of a sorted table from its files."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    collect_sorted,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tripmill.llm.frames import with_file_order_index


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_index_follows_file_name_order_across_splits(
    spark, setting, tmp_path, broadcast_bytes
):
    setting("spark.tripmill.broadcastBytes", broadcast_bytes)
    setting("spark.sql.files.maxPartitionBytes", "2000")
    for name, numbers in {
        "a": range(3),
        "b": [],
        "c": range(3, 900),
        "d": range(900, 950),
    }.items():
        part = pa.table({"n": pa.array(numbers, pa.int64())})
        pq.write_table(part, tmp_path / f"{name}.parquet", row_group_size=100)
    rows = with_file_order_index(
        spark.read.parquet(str(tmp_path)), "position"
    ).collect()
    assert sorted(map(tuple, rows)) == [(n, n) for n in range(950)]


def test_preserves_order_and_columns_of_in_memory_input(spark):
    df = with_conflicting_columns(
        spark.range(20, numPartitions=3), "position", "_metadata"
    )
    rows = collect_sorted(
        with_file_order_index(df.toDF("n", *df.columns[1:]), "position"), "n"
    )
    assert [(row["position"], row["_metadata"]) for row in rows] == [
        (n, "mine") for n in range(20)
    ]
    assert preserves_conflicting_columns(rows)
