"""Compare every job that has a SQL definition against it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbside.operators import skew
from curbside.plans.registry import discover_jobs, sql_definition
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.comparison import assert_matches_sql

JOBS = {name: job for name, job in discover_jobs().items() if sql_definition(job)}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, tmp_path_factory):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    new_york_session = spark.newSession()
    new_york_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    scenarios = {
        "sample": (spark, sample_dir),
        "awkward": (
            new_york_session,
            write_edge_case_tables(sample_dir, tmp_path_factory.mktemp("awkward")),
        ),
        "empty": (
            spark.newSession(),
            write_empty_tables(sample_dir, tmp_path_factory.mktemp("empty")),
        ),
    }

    def run_comparison(name: str, tables: str) -> None:
        session, data_dir = scenarios[tables]
        assert_matches_sql(
            JOBS[name](session, data_dir), sql_definition(JOBS[name]), data_dir
        )

    selected_cases = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(skew, "MIN_SLICE_ROWS", 10)
        yield {
            case.id: pool.submit(run_comparison, **case.params)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(request, comparisons, name, tables):
    comparisons[request.node.callspec.id].result()
