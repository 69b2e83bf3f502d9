"""Check each named query against its reference SQL on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starsift.plans import catalog
from tests.comparison import assert_same_table, run_sql

QUERIES = catalog.get_queries_by_name()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if catalog.load_query_sql(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries concurrently, since each is too small to use all cores."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)

    def submit_query(name, folder):
        data_dir = request.getfixturevalue(folder)
        return pool.submit(lambda: QUERIES[name](spark, data_dir).toArrow())

    yield {
        (case["name"], case["folder"]): submit_query(**case) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, folder):
    expected = run_sql(
        catalog.load_query_sql(QUERIES[name]), request.getfixturevalue(folder)
    )
    assert_same_table(results[name, folder].result(), expected)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_input(results, name, folder):
    assert len(results[name, folder].result()) == 0
