"""Verify that each query with a SQL definition matches its SQL results on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.catalog import available_queries, sql_definition
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in available_queries().items() if sql_definition(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir):
    """Run the selected comparisons in a thread pool, since running them serially leaves most cores idle."""

    def compare(query):
        for data_dir in (small_dir, awkward_dir):
            assert_matches_sql(query(spark, data_dir), sql_definition(query), data_dir)

    selected_tests = [
        test
        for test in request.session.items
        if test.function is test_query_matches_its_sql
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, QUERIES_WITH_SQL[name]) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(comparisons, name):
    comparisons[name].result()


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in available_queries().values())
