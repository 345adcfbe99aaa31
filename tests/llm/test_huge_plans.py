"""Tests that the non-broadcast joins used for large corpora return the same results."""

import pytest
from pyspark.sql.functions import col, concat_ws, when

from tallyhouse.llm import queries
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.sources.tables import load_table
from tests.compare import assert_same_rows


def licenses(spark, data_dir):
    relative_path = when(col("text").contains("icense"), "LICENSE").otherwise(
        "notes/text"
    )
    docs = load_table(spark, data_dir, "documents")
    return scan_licenses(docs.withColumn("path", concat_ws("/", "lang", relative_path)))


@pytest.mark.parametrize(
    "job",
    [
        queries.benchmark_contamination,
        queries.deduplicated_lines,
        pytest.param(queries.repeated_substrings, marks=pytest.mark.thorough),
        pytest.param(queries.near_duplicate_groups, marks=pytest.mark.thorough),
        pytest.param(licenses, marks=pytest.mark.thorough),
    ],
)
def test_large_table_plans_return_same_results(spark, small_dir, request, job):
    expected = job(spark, small_dir).collect()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(job(spark, small_dir).collect(), expected)
