"""End-to-end tests comparing each job with its reference SQL on typical, edge-case and empty tables."""

import pytest

from matchflow.plans.registry import discover_jobs
from tests.compare import assert_same_rows, run_sql, get_reference_sql

JOBS = discover_jobs()
STATED_IN_SQL = sorted(name for name, job in JOBS.items() if get_reference_sql(job))


def assert_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(data_dir, get_reference_sql(JOBS[name]))
    )


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_job_matches_sql_on_typical_tables(spark, data_dir, name):
    assert_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_job_matches_sql_on_edge_cases_using_large_data_code_paths(
    spark, awkward_dir, tight_limits, name
):
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(spark, name, empty_dir)
