"""Parity tests between jobs and their SQL definitions."""

import importlib
import pkgutil
from pathlib import Path

import pytest

import tripmill
from tests.ahead import precompute_results
from tests.comparison import assert_same_table, run_sql
from tripmill.definitions import load_sql_definition

SQL_DEFINED_JOBS = sorted(
    (path.parent.parent.name, path.stem)
    for path in Path(tripmill.__file__).parent.glob("*/sql/*.sql")
    if path.parent.parent.name != "operators"
)


def find_job(package: str, name: str):
    path = importlib.import_module(f"tripmill.{package}").__path__
    modules = (
        importlib.import_module(f"tripmill.{package}.{module.name}")
        for module in pkgutil.iter_modules(path)
    )
    return next(getattr(module, name) for module in modules if hasattr(module, name))


@pytest.fixture(scope="module")
def folders(typical_dir, awkward_dir, empty_dir):
    return {"typical": typical_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def job_result(request, spark, folders):
    def run_job(package, name, tables):
        return find_job(package, name)(spark, folders[tables]).toArrow()

    yield from precompute_results(request, run_job)


@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
@pytest.mark.parametrize(("package", "name"), SQL_DEFINED_JOBS)
def test_job_matches_sql_definition(job_result, folders, package, name, tables):
    expected = run_sql(folders[tables], load_sql_definition(package, name))
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_table(job_result(package=package, name=name, tables=tables), expected)
