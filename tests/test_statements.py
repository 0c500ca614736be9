"""Tests that every deterministic query returns the same rows as its reference SQL."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.statements import REFERENCE_QUERIES

# Test case -> (Spark session fixture name, data directory fixture name).
CASES = {
    "sample": ("spark", "small_shop"),
    "odd_rows_and_hot_keys": ("tight_spark", "odd_shop"),
    "no_rows": ("spark", "empty_shop"),
}


@pytest.fixture(scope="module")
def results(request, pool):
    def submit_query(case, query):
        spark, data_dir = map(request.getfixturevalue, CASES[case])
        return pool.submit(lambda: query(spark, data_dir).toArrow())

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    return {
        (params["case"], params["query"]): submit_query(**params)
        for params in selected_params
    }


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, results, query, case):
    expected = run_sql(
        REFERENCE_QUERIES[query], request.getfixturevalue(CASES[case][1])
    )
    assert len(expected) > 0 or case == "no_rows"
    assert_same_rows(results[case, query].result(), expected)
