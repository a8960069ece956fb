"""Test every job that has an exact result against its reference SQL."""

import pytest

from nextpick.cli import JOBS
from nextpick.runtime import session_settings
from tests.support import TIGHT_LIMITS, assert_same_rows, run_sql, get_job_sql

JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]


def assert_matches_sql(spark, data_dir, job_name):
    expected = run_sql(data_dir, get_job_sql(job_name))
    assert expected.num_rows > 0
    assert_same_rows(JOBS[job_name](spark, data_dir), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(request, side_by_side, sample, name):
    side_by_side(
        request, lambda spark, job_name: assert_matches_sql(spark, sample, job_name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_large_input_plan_matches_sql_on_edge_case_tables(
    request, side_by_side, awkward, name
):
    def check_job(spark, job_name):
        with session_settings(spark, TIGHT_LIMITS):
            assert_matches_sql(spark, awkward, job_name)

    side_by_side(request, check_job)
