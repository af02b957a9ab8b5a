"""Tests that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import inspect

import pytest

from shelfwise.queries.catalog import discover_queries
from tests.support import assert_matches_sql, get_physical_plan, run_ahead

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def results(request, scenarios):
    with run_ahead(
        request, lambda name, scenario: QUERIES[name](*scenarios[scenario])
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("scenario", ["sample", "odd_and_cramped", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_definition(request, scenarios, results, name, scenario):
    result_df = results(request)
    assert not [
        node for node in FORBIDDEN_PLAN_NODES if node in get_physical_plan(result_df)
    ]
    assert_matches_sql(result_df, scenarios[scenario].data_dir, SQL_STATEMENTS[name])
