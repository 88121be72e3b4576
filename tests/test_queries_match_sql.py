"""Check that each exact query returns the same rows as its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from carrydesk.cli import available_queries
from tests.support.compare import assert_same_rows, run_sql, get_reference_sql
from tests.support.settings import LARGE_DATA_SETTINGS, changed_settings

EXACT_QUERIES = [
    query for query in available_queries().values() if get_reference_sql(query)
]
APPROXIMATE_QUERIES = [
    query for query in available_queries().values() if not get_reference_sql(query)
]

SETTINGS_BY_FOLDER = {
    "small_folder": {},
    "awkward_folder": LARGE_DATA_SETTINGS,
    "empty_folder": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_FOLDER)
def started(request, spark):
    """Submit the selected queries and yield the input folder and a future for each query.

    Planning dominates the runtime on tables this small, so the queries run concurrently.
    """
    folder = request.getfixturevalue(request.param)
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "started" in item.fixturenames
        and item.callspec.params["started"] == request.param
    ]

    def run_query(query):
        return query(spark, folder).toArrow()

    with changed_settings(spark, SETTINGS_BY_FOLDER[request.param]), ThreadPoolExecutor(
        5
    ) as pool:
        yield folder, {
            query: pool.submit(run_query, query) for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", APPROXIMATE_QUERIES)
def test_approximate_query_returns_no_rows_for_empty_tables(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(started, awkward_folder, query):
    folder, futures = started
    expected = run_sql(folder, get_reference_sql(query))
    assert expected.num_rows > 0 or folder != awkward_folder
    assert_same_rows(futures[query].result(), expected)
