"""Tests comparing each job with its reference SQL, where available, on sample, edge-case and empty inputs."""

from importlib import import_module

import pytest

from tallyhouse.cli import JOBS
from tests.support import assert_same_rows, create_duckdb_connection, get_physical_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def get_reference_sql(job_name: str) -> str | None:
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), job_name.upper(), None)


@pytest.mark.parametrize(
    "source_dir", ["sample_dir", "odd_dir", "empty_dir"], indirect=True
)
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, name, source_dir, empty_dir):
    df = JOBS[name](spark, source_dir)
    plan, result = get_physical_plan(df), df.toArrow()
    assert_same_rows(
        result,
        create_duckdb_connection(source_dir)
        .sql(get_reference_sql(name))
        .to_arrow_table(),
    )
    assert (
        result.num_rows > 0 or source_dir == empty_dir
    ), "two empty results prove nothing"
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", [name for name in JOBS if not get_reference_sql(name)])
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, name, empty_dir
):
    assert JOBS[name](spark, empty_dir).isEmpty()
