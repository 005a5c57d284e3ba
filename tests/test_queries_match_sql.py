"""Compare every SQL-expressible query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallyworks.named_queries import NAMED_QUERIES
from tests.compare import assert_matches_sql

SEPARATELY_TESTED_QUERIES = {
    "approx_order_amount_quantiles",
    "approx_distinct_student_names",
    "approx_products_sold_per_day",
    "approx_most_requested",
    "predict_order_completion",
    "predict_student_scores",
    "client_segments",
    "match_student_records",
}


def compare(spark, name, data_dir):
    query = NAMED_QUERIES[name]
    sql = getattr(import_module("..sql", query.__module__), name.upper())
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare, spark, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in NAMED_QUERIES if name not in SEPARATELY_TESTED_QUERIES]
)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
