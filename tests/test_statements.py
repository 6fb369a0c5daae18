"""Test that each query with reference SQL returns the same columns, types and rows as that SQL."""

import pytest

from colophon.registry import all_queries
from colophon.statements import has_sql, load_sql
from tests.compare import assert_matches_sql
from tests.samples import parametrize_datasets

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if has_sql(query)
}


@parametrize_datasets("small", "odd", "dirty", "empty")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name, data_dir):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), load_sql(query), data_dir)
