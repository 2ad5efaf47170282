"""Compare each query that has a SQL equivalent against that SQL run in DuckDB.

Each query runs on the sample data, on the edge-case data split into tiny slices, and on empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tapeloom.catalog import discover_queries
from tapeloom.statements import has_statement
from tests.support import collect_rows, get_selected_test_params

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_statement(name)]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, cramped, folders):
    """Yield a future per selected test case. Cases run concurrently because small queries leave most cores idle."""

    def run_query(name, data):
        return collect_rows(
            QUERIES[name](cramped if data == "awkward" else spark, folders[data])
        )

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in get_selected_test_params(request)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_for_empty_tables(results, name, data):
    assert results.pop((name, data)).result() == []
