"""Test every query against its reference SQL on realistic, edge-case and empty tables.

Queries that are also reports are run again as reports on a persisted silver table of edge cases.
"""

import math
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from hirelake.jobs.reports import REPORTS, publish_report
from hirelake.queries.catalog import QUERIES
from hirelake.queries.common import create_silver_warehouse
from hirelake.sources.table import Table
from tests.support import simulate_large_inputs, sort_rows, run_sql, arrow_to_rows

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
CASES = [
    *(("realistic", name) for name in QUERIES_WITH_SQL),
    *((tables, name) for tables in ("odd", "empty") for name in QUERIES),
    *(("stored", name) for name in REPORTS),
]


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, empty_dir):
    """Yield a future of (Spark, SQL) results per selected case. Small queries run well concurrently."""
    input_dirs = {"odd": odd_dir, "empty": empty_dir, "stored": odd_dir}
    if "TEST_DATA_DIR" in os.environ:
        input_dirs["realistic"] = request.getfixturevalue("data_dir")
    warehouse = create_silver_warehouse(spark, odd_dir)

    def publish_and_read_report(name):
        table_name, *_ = publish_report(spark, warehouse.silver, warehouse.gold, name)
        return Table(spark, f"{warehouse.gold}/{table_name}").read()

    def run_case(tables, name):
        query = QUERIES[name]
        input_dir = input_dirs[tables]
        session = simulate_large_inputs(spark) if tables == "odd" else spark
        result_df = (
            publish_and_read_report(name)
            if tables == "stored"
            else query.run(session, input_dir)
        )
        return result_df.toArrow(), query.sql and run_sql(query.sql, input_dir)

    selected_cases = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case.id: pool.submit(run_case, **case.params) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


def same_value(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


@pytest.mark.parametrize("tables, name", CASES)
def test_query_matches_reference_sql(request, results, tables, name):
    if tables == "realistic":
        request.getfixturevalue("data_dir")
    spark_result, sql_result = results[f"{tables}-{name}"].result()
    actual = sort_rows(arrow_to_rows(spark_result))
    assert actual or tables == "empty"
    if sql_result is None:
        assert not actual or tables != "empty"
    else:
        expected = sort_rows(arrow_to_rows(sql_result))
        assert spark_result.column_names == sql_result.column_names
        assert len(actual) == len(expected)
        assert [
            pair for pair in zip(actual, expected) if not all(map(same_value, *pair))
        ] == []
