"""Tests that each query with a SQL equivalent matches DuckDB and has a scalable physical plan."""

import re
import sys

import pytest

from bedspan.plans.catalog import QUERIES
from tests.support import assert_results_equal, get_physical_plan, run_sql

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "barren_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_results_equal(result, run_sql(data_dir, SQL_STATEMENTS[name]))
