"""Tests that each named query with a SQL equivalent matches DuckDB on the same tables."""

import pytest

from loanstream.plans.catalog import get_named_queries
from loanstream.plans.expected import load_sql_statements
from tests.comparing import assert_same_table, run_sql

QUERIES = get_named_queries()
STATEMENTS = load_sql_statements()


def test_every_sql_statement_has_a_named_query():
    assert set(STATEMENTS) <= set(QUERIES)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = run_sql(tables_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, tables_dir), expected)
