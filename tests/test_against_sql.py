"""Test every query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallystar.catalog import all_queries, has_sql
from tests.comparing import assert_matches_sql, physical_plan

QUERIES = all_queries()
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def check(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    if has_sql(name):
        assert_matches_sql(result, data_dir, name)
    else:
        result.collect()
    plan = physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected checks concurrently, since query planning dominates on small tables."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["odd_dir", "small_dir", "empty_dir"])
def test_query_matches_sql_and_has_scalable_plan(checks, name, folder):
    checks[name, folder].result()
