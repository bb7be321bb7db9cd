"""Tests for jobs whose tasks fail midway and are retried, as happens on executor loss."""

import pytest
from pyspark import TaskContext

from tests.comparison import assert_same_table, run_sql
from tripmill.audits.repeats import find_duplicates
from tripmill.definitions import load_sql_definition
from tripmill.estimates.sampling import sample_zones
from tripmill.operators.cleaning import clean_trips
from tripmill.plans.aggregate import build_layers
from tripmill.sources.tables import read_clean_trips, read_table


@pytest.fixture
def unsteady(spark, awkward_dir):
    """Return a table reader whose tasks each fail once after emitting half a batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("the executor is gone")
            yield batch

    def read_with_failures(name):
        df = read_table(spark, awkward_dir, name).repartition(3)
        return df.mapInArrow(fail_first_attempt, df.schema)

    return read_with_failures


def test_task_retries_do_not_affect_layers_or_row_counts(lake, unsteady, awkward_dir):
    counts = build_layers(lake, unsteady("raw_trips"))
    layers = {"transform_trips": lake.cleaned, "aggregate_zone_hours": lake.aggregated}
    for job, layer in layers.items():
        assert_same_table(
            layer.read(), run_sql(awkward_dir, load_sql_definition("plans", job))
        )
    raw_row_count = run_sql(awkward_dir, "SELECT * FROM raw_trips").num_rows
    assert sum(metrics["raw_rows"] for metrics in counts.values()) == raw_row_count


@pytest.mark.parametrize("job", [find_duplicates, sample_zones])
def test_two_pass_jobs_are_deterministic_under_task_retries(
    spark, unsteady, awkward_dir, job
):
    expected = job(read_clean_trips(spark, awkward_dir))
    assert_same_table(job(clean_trips(unsteady("raw_trips"))), expected)
