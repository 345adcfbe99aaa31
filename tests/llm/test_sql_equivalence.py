"""Check that corpus jobs expressible in SQL match their reference queries."""

import pytest

from tallyhouse.llm import queries, queries_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", ["near_duplicate_groups", "benchmark_contamination"])
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    result = getattr(queries, name)(spark, small_dir)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), small_dir)
