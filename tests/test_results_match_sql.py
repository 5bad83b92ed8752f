"""Tests comparing each plan with its reference SQL, if any, on typical, edge-case and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cohortlake.registry import has_sql, plans
from tests.support import assert_same_rows, write_study_tables, settings, run_sql_file

MAX_CONCURRENT_PLANS = 6
# Force shuffle joins on the edge-case data to exercise the join strategy used for large tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory) -> str:
    return write_study_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["study_data", "odd_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_data) -> Iterator[dict[str, Future]]:
    """Run the selected plans concurrently, since a single plan leaves most cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    plan_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_PLANS)
    with settings(spark, NO_BROADCAST_CONF if data_dir == odd_data else {}):
        yield {
            name: pool.submit(
                lambda plan: plan(spark, data_dir).toArrow(), plans()[name]
            )
            for name in plan_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in plans() if has_sql(name)])
def test_result_matches_reference_sql(name, data_dir, results):
    assert_same_rows(results[name].result(), run_sql_file(name, data_dir))


@pytest.mark.parametrize("name", [name for name in plans() if not has_sql(name)])
def test_plan_without_sql_runs_and_does_not_leak_helper_columns(name, results):
    assert not [
        column
        for column in results[name].result().column_names
        if column.startswith("_")
    ]
