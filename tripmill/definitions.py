"""Reference DuckDB queries that define the expected output of each job.

Each package stores its queries in its ``sql`` folder. They favour obvious correctness over
performance, and the tests compare the Spark jobs against them.
"""

import re
from importlib.resources import files

# Shared views in operators/sql, in dependency order: each may reference earlier ones.
_SHARED_VIEWS = (
    "rule_results",
    "clean_trips",
    "usable_hours",
    "hour_figures",
    "typed_hour_figures",
    "loaded_warehouse",
    "admissions",
    "zone_polygons",
)


def _read_sql_file(package: str, name: str) -> str:
    return (files("tripmill") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def with_shared_views(sql: str) -> str:
    """Prepend the shared views that the query depends on as CTEs."""
    ctes: list[str] = []
    for name in reversed(_SHARED_VIEWS):
        if re.search(rf"\b{name}\b", "\n".join([sql, *ctes])):
            ctes.insert(0, f"{name} AS (\n{_read_sql_file('operators', name)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_sql_definition(package: str, name: str) -> str:
    """Load a job's reference query as a self-contained statement over the input tables."""
    return with_shared_views(_read_sql_file(package, name))
