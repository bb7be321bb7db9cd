"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.definitions import with_shared_views


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run the query in DuckDB, registering the tables it references in ``data_dir`` as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        return connection.sql(sql).to_arrow_table()


def clean_trips_by_sql(data_dir: str) -> pd.DataFrame:
    """Compute the cleaned trips in DuckDB, including ``seconds`` and ``pickup_hour``."""
    columns = "COLUMNS(lambda c: NOT regexp_matches(c, '^exact_|_units$|_to_cents$'))"
    return run_sql(
        data_dir, with_shared_views(f"SELECT {columns} FROM clean_trips")
    ).to_pandas()


def _is_double(field: pa.Field) -> bool:
    return pa.types.is_floating(field.type)


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = ", ".join(
        f'"{field.name}"' for field in sorted(table.schema, key=_is_double)
    )
    with duckdb.connect() as connection:
        connection.register("result", table)
        return connection.sql(
            f"SELECT * FROM result ORDER BY {sort_keys}"
        ).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for field in expected.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if _is_double(field):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            mismatch = next(
                pair for pair in row_pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs:\n{mismatch[0]}\ninstead of\n{mismatch[1]}"
            )
