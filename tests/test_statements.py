"""Test that each job with reference SQL returns the same columns, types and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cloakroom.catalog import discover_jobs
from cloakroom.statements import sql_for, statement_path
from tests.support import assert_same_table, run_sql, write_tables

JOBS = discover_jobs()
JOBS_WITH_STATEMENTS = [
    name for name, job in JOBS.items() if statement_path(job).exists()
]


@pytest.fixture(scope="module")
def data_dirs(sample_dir, odd_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected cases concurrently, since query planning dominates on small inputs."""

    def run_job(name, tables):
        session = spark.newSession()
        if tables == "odd":
            # Disable auto-broadcast so joins use the same strategy as on large tables.
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return JOBS[name](session, data_dirs[tables]).toArrow()

    cases = [item for item in request.session.items if "results" in item.fixturenames]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(request, results, data_dirs, name, tables):
    expected = run_sql(sql_for(JOBS[name]), data_dirs[tables])
    assert_same_table(results[request.node].result(), expected)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_STATEMENTS]
)
def test_jobs_without_reference_sql_handle_empty_tables(spark, data_dirs, name):
    fixed_row_counts = {"load_test_timed": 1, "learn_agreement_weights": 16}
    assert JOBS[name](
        spark, data_dirs["empty"]
    ).toArrow().num_rows == fixed_row_counts.get(name, 0)
