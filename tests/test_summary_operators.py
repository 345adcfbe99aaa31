"""Tests for the aggregation, ranking, profiling and sketch operators."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.operators import aggregates, profiling, ranking, sketches
from tests.compare import assert_same_rows, rows

NAN = float("nan")


def test_aggregates_handle_missing_keys_and_values(table):
    df = table(
        "k double, v double",
        [(1.0, NAN), (1.0, 2.0), (2.0, None), (NAN, 5.0), (None, 1.0)],
    )
    assert rows(aggregates.group_sum(df, ["k"], "v")) == [(1.0, 2.0), (2.0, 0.0)]
    assert rows(aggregates.group_sum(df, ["k"], "v", dropna=False))[0] == (None, 6.0)
    assert rows(aggregates.group_nunique(df, ["k"], "v")) == [(1.0, 1), (2.0, 0)]
    assert aggregates.value_counts(df, "k", dropna=False).collect() == [
        (None, 2),
        (1, 2),
        (2, 1),
    ]


def test_avg_order_value_methods_differ_when_ids_have_gaps(table):
    df = table("id int, amount int", [(1, 20), (1, 36), (2, 32), (5, 20), (8, 12)])
    assert rows(aggregates.avg_order_value(df, "amount", "id")) == [(15.0,)]
    assert rows(aggregates.avg_order_value(df, "amount", "id", "distinct")) == [(30.0,)]


def test_rankings_break_ties_by_key(table):
    df = table(
        "k string, v int", [("c", 4), ("a", 2), ("a", 2), ("b", 3), ("d", 3), (None, 9)]
    )
    assert ranking.top_k(df, ["k"], "v").collect() == [("a", 4), ("c", 4), ("b", 3)]
    assert ranking.bottom_k(df, ["k"], "v").collect() == [("b", 3), ("d", 3), ("a", 4)]
    assert ranking.head(df, 2).collect() == [(None, 9), ("a", 2)]
    slices = [
        ranking.rank_slice_sum(df, ["k"], "v", start, start + 2) for start in (0, 3, 6)
    ]
    assert [slice_df.first().v for slice_df in slices] == [8, 3, 0]


def test_label_filter_matches_literal_substring_in_any_key(table):
    df = table("day string, hour int", [("Friday", 9), ("friday", 12), ("Day 1", 9)])
    assert rows(aggregates.filter_by_label(df, ["day", "hour"], "Fri")) == [
        ("Friday", 9)
    ]
    assert rows(aggregates.filter_by_label(df, ["day", "hour"], "1")) == [
        ("Day 1", 9),
        ("friday", 12),
    ]
    assert aggregates.filter_by_label(df, ["day"], "%").isEmpty()


def test_exact_statistics_match_numpy(table):
    rng = random.Random(1)
    columns = {
        "spread": [rng.uniform(-5, 5) for _ in range(2002)],
        "one.outlier": [1e15] + [rng.random() for _ in range(2001)],
        "few values": [rng.choice([1.0, 1.0, 2.0, None, NAN]) for _ in range(2002)],
        "constant": [7.0] * 2002,
        "two": [1.0, 2.0] + [None] * 2000,
    }
    df = table(
        ", ".join(f"`{name}` double" for name in columns), zip(*columns.values())
    )
    expected = []
    for name, values in columns.items():
        non_missing = np.array(
            [v for v in values if v is not None and not math.isnan(v)]
        )
        quantiles = np.quantile(non_missing, [0, 0.25, 0.5, 0.75, 1])
        expected.append(
            (
                name,
                len(non_missing),
                non_missing.mean(),
                non_missing.std(ddof=1),
                *quantiles,
            )
        )
    assert_same_rows(profiling.describe_stats(df).collect(), expected)


def test_profile_returns_null_for_undefined_statistics(table):
    df = table("t string, none int, one double", [("", None, 3.0), ("", None, NAN)])
    columns = ["column_name", "null_count", "duplicate_rows", "mean", "stddev", "p50"]
    assert rows(profiling.table_profile(df).select(columns)) == [
        ("none", 2, 0, None, None, None),
        ("one", 1, 0, 3.0, None, 3.0),
        ("t", 0, 0, None, None, None),
    ]
    string_profile_df = profiling.table_profile(df.select("t")).select(columns)
    assert rows(string_profile_df) == [("t", 0, 1, None, None, None)]


def test_describe_includes_datetime_columns_only_when_requested(spark):
    df = spark.range(2).selectExpr("DATE '1970-07-01' + int(id) AS day")
    df = df.withColumn("moment", col("day").cast("timestamp_ntz"))
    assert profiling.describe_stats(df).isEmpty()
    medians_df = profiling.describe_stats(df, df.columns).select("p50")
    assert rows(medians_df) == [(181.5 * 86_400e6,)] * 2


def test_quartiles_are_exact_with_infinite_values(table):
    df = table("v double", [(v,) for v in (-math.inf, 1.0, 2.0, 3.0, math.inf)])
    assert rows(profiling.describe_stats(df).select("p25", "p50", "p75")) == [
        (1.0, 2.0, 3.0)
    ]


def test_cardinality_counts_empty_string_but_not_null(spark):
    df = spark.range(200_000).selectExpr("id", "'' AS empty", "date(NULL) AS no")
    actual = {row[0]: row[1:] for row in rows(profiling.approx_cardinality(df))}
    assert actual["id"] == (200_000, pytest.approx(200_000, rel=0.05))
    assert (actual["empty"], actual["no"]) == ((200_000, 1), (0, 0))


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    total, id_col = 400_000, col("id")
    name_col = (
        when(id_col % 1000 == 0, "common")
        .when(id_col % 2100 == 1, "rare")
        .otherwise(id_col.cast("string"))
    )
    frequent_df = sketches.frequent_values(
        spark.range(total).select(name_col.alias("name")), "name", 0.001
    )
    assert rows(frequent_df) == [
        ("common", pytest.approx(400, abs=total / 4000), total)
    ]


def test_stratified_sampling_is_deterministic_and_unbiased(spark):
    df = spark.range(4000).withColumn("key", when(col("id") >= 3, col("id") % 20))
    sample = rows(ranking.sample_per_group(df, "key", "id", 50, seed=42))
    assert sample == rows(
        ranking.sample_per_group(df.repartition(7), "key", "id", 50, seed=42)
    )
    assert sample != rows(ranking.sample_per_group(df, "key", "id", 50, seed=43))
    assert len(sample) == 20 * 50 + 3 and sample[:3] == [
        (0, None, 3),
        (1, None, 3),
        (2, None, 3),
    ]
    assert sum(row[0] < 2000 for row in sample[3:]) == pytest.approx(
        500, abs=2.5 * 1000**0.5
    )
