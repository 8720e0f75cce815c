"""Test that every query with a SQL definition returns exactly the same results as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from oddsmill.definitions import list_definition_names
from oddsmill.registry import discover_queries
from tests.compare import assert_matches_definition

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & set(list_definition_names()))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_sets):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name: str, data_set: str) -> None:
        data_dir = data_sets[data_set]
        assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data_set"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data_set", ["awkward", "realistic", "empty"])
def test_query_matches_sql_definition(comparisons, name, data_set):
    comparisons[name, data_set].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(QUERIES_WITH_SQL)))
def test_queries_without_sql_definition_handle_empty_tables(spark, data_sets, name):
    rows = [tuple(row) for row in QUERIES[name](spark, data_sets["empty"]).collect()]
    if name == "shared_history_run":
        assert [row[2] or 0 for row in rows] == [0] * 14
    else:
        assert rows == (
            [(None, 0, 0, 0, 0)] if name == "approx_history_coverage" else []
        )
