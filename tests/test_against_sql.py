"""Check that every deterministic query returns the same result as its reference SQL."""

import pytest

from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    get_physical_plan,
    collect_sql_test_cases,
)

PACKAGES = ("reports", "ingest", "maintenance", "plans", "graph", "audiences")
CASES = collect_sql_test_cases(*(f"shelfwork.{name}" for name in PACKAGES))
QUERIES = [case.values[0] for case in CASES]

pytestmark = pytest.mark.parametrize(("query", "sql"), CASES)


@pytest.fixture(scope="module")
def on_sample(run_ahead, data_dir):
    return run_ahead(QUERIES, data_dir / "sf0.01")


@pytest.fixture(scope="module")
def on_awkward(run_ahead, awkward_dir):
    return run_ahead(QUERIES, awkward_dir, CLUSTER_LIKE_CONF)


def test_matches_sql_on_sample_tables(on_sample, data_dir, query, sql):
    _, rows = on_sample[query].result()
    assert_matches_sql(rows, data_dir / "sf0.01", sql)


def test_matches_sql_on_edge_case_tables_without_broadcast_joins(
    on_awkward, awkward_dir, query, sql
):
    result_df, rows = on_awkward[query].result()
    assert_matches_sql(rows, awkward_dir, sql)
    plan = get_physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
        if node in plan
    ]
