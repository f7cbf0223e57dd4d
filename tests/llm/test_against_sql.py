"""Check that corpus queries with a SQL equivalent return the same rows as DuckDB."""

import pytest

from reviewmill.llm import queries, sql
from tests.support.compare import assert_matches_sql

SQL_BY_QUERY = {
    queries.near_duplicate_documents: sql.NEAR_DUPLICATE_GROUPS,
    queries.highest_inner_products: sql.HIGHEST_INNER_PRODUCTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_tables, query):
    assert_matches_sql(query(spark, sample_tables), sample_tables, SQL_BY_QUERY[query])
