"""Test that queries match their SQL definitions on typical, edge-case and empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from daybook.catalog import discover_queries
from daybook.definitions import list_definitions
from tests.helpers import assert_same_rows, run_definition

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in list_definitions()
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since planning and waiting dominate on small inputs."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    tests = request.session.items
    selected_params = [
        test.callspec.params for test in tests if test.parent is request.node
    ]
    cases = [
        (params["name"], request.getfixturevalue(params["data_dir"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(results, data_dir, name):
    expected = run_definition(name, data_dir)
    actual = results[name, data_dir].result()

    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
