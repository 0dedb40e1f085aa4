"""Test that every query with a SQL equivalent returns the same rows as that SQL."""

import pytest

from quotelake.queries import steps
from quotelake.queries.catalog import all_queries, sql_of
from tests.compare import assert_same_rows, run_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if sql_of(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small_tables, query):
    assert_same_rows(query(spark, small_tables), run_sql(sql_of(query), small_tables))


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_dirty_tables_with_skewed_keys(spark, awkward_tables, query):
    expected = run_sql(sql_of(query), awkward_tables)
    assert expected.num_rows
    assert_same_rows(query(spark, awkward_tables), expected)


def test_sort_raw_rows_matches_sql_order(spark, awkward_tables):
    actual = steps.sort_raw_rows(spark, awkward_tables).select("quote_id").toArrow()
    expected = run_sql(steps.SORT_RAW_ROWS_SQL, awkward_tables)["quote_id"].to_pylist()
    assert actual["quote_id"].to_pylist() == expected != sorted(expected)
