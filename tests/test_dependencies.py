"""Test functional dependency profiling against a brute-force reference."""

import collections
import itertools
import random

import pytest

from tallyhouse.functions.matching import folded
from tallyhouse.operators import dependencies
from tests.compare import rows
from tests.usage import collect_stage_metrics


def brute_force_dependencies(columns, records):
    def normalize(value):
        return value.lower().replace("á", "a") if isinstance(value, str) else value

    for (key_idx, key_name), (value_idx, value_name) in itertools.permutations(
        enumerate(columns), 2
    ):
        groups = collections.defaultdict(collections.Counter)
        for record in records:
            if record[key_idx]:
                groups[normalize(record[key_idx])][
                    normalize(record[value_idx]) or None
                ] += 1
        null_counts = {key: group.pop(None, 0) for key, group in groups.items()}
        non_empty_groups = [group for group in groups.values() if group]
        non_null_count = sum(group.total() for group in non_empty_groups)
        violations = non_null_count - sum(
            max(group.values()) for group in non_empty_groups
        )
        fillable = sum(
            null_counts[key] for key, group in groups.items() if len(group) == 1
        )
        yield key_name, value_name, non_null_count, len(
            non_empty_groups
        ), violations, fillable


@pytest.mark.parametrize("hot_rows", [1, 8, 1000])
def test_counts_are_exact_for_any_hot_key_threshold(table, monkeypatch, hot_rows):
    monkeypatch.setattr(dependencies, "_HOT_ROWS", hot_rows)
    monkeypatch.setattr(dependencies, "_SHARD_CELLS", 500)
    choice = random.Random(5).choice
    records = [
        (
            choice([n, n, -1, 2**62 + n % 2, 0, None]),
            choice(["a", "A", "a ", f"a{n % 40}", f"Á{n % 40}", "", None]),
            choice([f"z{n % 40}", None]),
            choice([n % 20 / 2, 0.0, None]),
        )
        for n in range(500)
    ] + [(7, "á", "z1", 0.5), (7, None, None, None), (None, None, None, None)]
    df = table("id bigint, name string, `zone.code` string, size double", records)
    result = dependencies.column_dependencies(df, folded).drop("strength")
    assert rows(result) == sorted(brute_force_dependencies(df.columns, records))


def test_shuffle_size_scales_with_columns_not_column_pairs(spark):
    df = spark.range(2000).selectExpr(*[f"id % {900 + n} AS c{n}" for n in range(12)])
    stages = collect_stage_metrics(
        spark, lambda: dependencies.column_dependencies(df).collect()
    )
    assert sum(stage.shuffled_rows for stage in stages) < 2 * 2000 * 12
