"""Cross-check each job against its DuckDB reference query, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import write_sources
from tests.cross_check import assert_matches_sql, get_reference_sql
from tests.plans import assert_scalable, watched_plans
from wagebasket.jobs import find_jobs

JOBS = find_jobs()
JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if get_reference_sql(job))


@pytest.fixture(scope="module")
def runs(request, spark, awkward_dir):
    """Run the selected jobs concurrently, since a single job leaves most cores idle.

    A job fails if any step is not scalable, even upstream of a checkpoint or a materialized table.
    """

    def run_job(name):
        result_df = JOBS[name](spark, awkward_dir)
        if name in JOBS_WITH_SQL:
            return assert_matches_sql(JOBS[name], result_df, awkward_dir)
        return result_df.toArrow().num_rows

    selected_tests = [
        test for test in request.session.items if "runs" in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with watched_plans(assert_scalable), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_data(runs, name):
    assert runs[name].result() > 0


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITH_SQL))
def test_job_without_sql_has_scalable_query_plans(runs, name):
    assert runs[name].exception() is None


@pytest.mark.parametrize(
    "name",
    ["wage_price_mart", "gdp_growth_ratios", "price_outliers", "load_price_files"],
)
def test_job_matches_sql_on_sample_data(spark, sample_dir, name):
    assert assert_matches_sql(JOBS[name], JOBS[name](spark, sample_dir), sample_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "basket_gaps",
        "extend_study_from_files",
        "full_study_run",
        "payroll_missing_quarters",
        "refresh_mart",
        "stream_revised_prices",
    ],
)
def test_job_matches_sql_on_empty_tables(spark, tmp_path, name):
    source_dir = write_sources(tmp_path)
    assert_matches_sql(JOBS[name], JOBS[name](spark, source_dir), source_dir)
