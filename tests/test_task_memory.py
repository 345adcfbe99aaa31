"""Tests that jobs over high-cardinality keys do not buffer a task's input in memory."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse import tuning
from tallyhouse.cli import available_jobs
from tallyhouse.operators import aggregates, profiling, quantiles
from tallyhouse.plans.orders import quality, queries_sql, steps_sql
from tallyhouse.sources.catalog import route_to_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.usage import collect_stage_metrics


@pytest.fixture(autouse=True)
def tiny_bounds(monkeypatch):
    """Lower the size thresholds so that small inputs use the large-table code paths."""
    monkeypatch.setattr(tuning, "TASK_ROWS", 250)
    monkeypatch.setattr(aggregates, "_FEW_ROWS", 0)
    monkeypatch.setattr(quality, "_BROADCAST_IDS", 0)


@pytest.fixture
def assert_bounded(spark, small_dir, awkward_dir, monkeypatch):
    """Assert that a job shuffles its input without buffering it and matches its reference SQL."""

    def check_job(job_name, sql):
        job = available_jobs()[job_name]
        lines_df = spark.read.parquet(f"{small_dir}/order_lines.parquet")
        stages = collect_stage_metrics(
            spark, lambda: assert_matches_sql(job(spark, small_dir), sql, small_dir)
        )
        row_threshold = 0.9 * lines_df.count()
        map_stages = [
            stage
            for stage in stages
            if min(stage.read_rows, stage.shuffled_rows) > row_threshold
        ]
        assert map_stages and map_stages[0].held_bytes == 0
        assert max(stage.tasks for stage in stages) > row_threshold / tuning.TASK_ROWS

        monkeypatch.setattr(aggregates, "_HOT_ROWS", 2)
        monkeypatch.setattr(quality, "SLICE_ROWS", 2)
        assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)

    return check_job


def test_hot_key_uses_map_side_aggregation(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "_HOT_ROWS", 100)
    df = spark.range(5000).selectExpr(
        "id", "if(id < 500, id div 2, nullif(id % 2, 0)) AS `a.b`"
    )
    result_df = aggregates.aggregate_high_cardinality(df, ["a.b"], F.sum("id"))
    assert (
        sum(
            stage.shuffled_rows
            for stage in collect_stage_metrics(spark, result_df.collect)
        )
        < 600
    )
    assert_same_rows(
        result_df.collect(), df.groupBy("`a.b`").agg(F.sum("id")).collect()
    )


def test_rows_are_routed_to_tables_without_buffering(spark, database):
    route_col = when(col("id") % 2 == 0, "even").otherwise("odd")
    columns_by_table = {"even": ["id"], "odd": ["id"]}
    original_conf = spark.conf.getAll
    stages = collect_stage_metrics(
        spark,
        lambda: route_to_tables(
            spark.range(100), f"{database}.numbers", route_col, columns_by_table
        ),
    )
    assert [(stage.written_rows, stage.held_bytes) for stage in stages] == [(100, 0)]
    assert spark.conf.getAll == original_conf


def test_order_line_validation_uses_bounded_memory(assert_bounded):
    assert_bounded("order_line_validation", queries_sql.ORDER_LINE_VALIDATION)


def test_duplicate_row_count_uses_bounded_memory(assert_bounded):
    assert_bounded("repeated_rows", steps_sql.REPEATED_ROWS)


def test_order_lines_distinct_uses_bounded_memory(assert_bounded):
    assert_bounded("order_lines_distinct", queries_sql.ORDER_LINES_DISTINCT)


def test_order_profile_uses_bounded_memory(assert_bounded):
    assert_bounded("order_profile", queries_sql.ORDER_PROFILE)


@pytest.mark.parametrize("outlier", [1e15, -1.7e308, math.inf])
def test_quartiles_with_outlier_avoid_full_column_shuffle(spark, outlier):
    row_count = 100_002
    id_col = col("id")
    actual = []
    df = spark.range(row_count).select(
        when(id_col > 0, id_col).otherwise(outlier).alias("v")
    )
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(profiling.describe_stats(df).collect())
    )
    assert max(stage.shuffled_rows for stage in stages) < row_count / 20
    expected = np.quantile([outlier, *range(1, row_count)], [0.25, 0.5, 0.75])
    assert [(row.p25, row.p50, row.p75) for row in actual] == [tuple(expected)]


@pytest.mark.parametrize("splits", [0, 1, 8])
def test_quartiles_are_exact_regardless_of_bin_split_limit(table, monkeypatch, splits):
    monkeypatch.setattr(quantiles, "_BIN_ROWS", 1)
    monkeypatch.setattr(quantiles, "_MAX_SPLITS", splits)
    columns = {
        "even.steps": [n / 7 for n in range(1002)],
        "powers": [1.3**n for n in range(1002)],
        "_value": [1e15] + [float(n % 3) for n in range(1001)],
        "zeros": [-0.0, 0.0, 5e-324, -5e-324, 1.0, -1.0] * 167,
    }
    df = table(
        ", ".join(f"`{name}` double" for name in columns), zip(*columns.values())
    )
    quartiles_df = profiling.describe_stats(df).select(
        "column_name", *quantiles.QUARTILES
    )
    expected = [
        (name, *np.quantile(values, [0.25, 0.5, 0.75]))
        for name, values in columns.items()
    ]
    assert_same_rows(quartiles_df.collect(), expected)


def test_busiest_periods_uses_bounded_memory(assert_bounded):
    assert_bounded("busiest_periods", queries_sql.BUSIEST_PERIODS)
