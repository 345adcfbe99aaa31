"""Tests that force operators to split large groups and compare the results with brute force."""

import collections
import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collate,
    collect_list,
    desc,
    least,
    lit,
    spark_partition_id,
)

from tallyhouse.functions.matching import folded
from tallyhouse.operators import (
    baskets,
    components,
    joins,
    proximity,
    scans,
    spelling,
    timelines,
)
from tallyhouse.operators.quantiles import FIVE_NUMBERS, exact_quantiles
from tests.compare import assert_same_rows, rows


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def many_ranges(setting):
    """Disable AQE coalescing so the tiny partitions that simulate large ones stay separate."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(table, rng, monkeypatch, how):
    facts_df = table(
        "k bigint, id int", [(rng.choice([1, 1, 1, 2, n, None]), n) for n in range(300)]
    )
    lookup_df = table(
        "k int, v string", [(1, "a"), (1, "b"), (7, "c"), (None, "d"), (999, "e")]
    )
    expected = rows(facts_df.join(lookup_df, "k", how))
    assert (
        rows(joins.skew_join(facts_df, lookup_df, ["k"], "id", how, slice_rows=10))
        == expected
    )
    assert rows(joins.lookup_join(facts_df, lookup_df, ["k"], "id", how)) == expected
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert rows(joins.lookup_join(facts_df, lookup_df, ["k"], "id", how)) == expected


def test_salted_join_respects_collation(table, rng):
    join_key = collate("k", "UNICODE_CI_AI")
    data = [(rng.choice("aAá"), n) for n in range(90)]
    facts_df = table("k string, id int", data).withColumn("k", join_key)
    lookup_df = table("k string, v int", [("Ä", 1)]).withColumn("k", join_key)
    assert joins.skew_join(facts_df, lookup_df, ["k"], "id", slice_rows=5).count() == 90


def test_salted_join_distributes_hot_key_across_partitions(spark, table, many_ranges):
    facts_df = spark.range(4000).withColumn("k", least("id", lit(1)))
    lookup_df = table("k bigint, v int", [(1, 1)]).hint("merge")
    joined_df = joins.skew_join(
        facts_df.hint("merge"), lookup_df, ["k"], "id", slice_rows=20
    )
    partition_sizes = collections.Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert (
        sum(partition_sizes.values()) == 3999 and max(partition_sizes.values()) < 1000
    )


@pytest.mark.parametrize("keys", [["k"], []], ids=["grouped", "whole table"])
def test_scans_propagate_state_across_range_partitions(table, rng, many_ranges, keys):
    hot_keys = [None, None, "hot", "hot", "hot"]
    data = [
        (rng.choice([*hot_keys, f"k{n % 20}"]), n, n if n % 97 == 50 else None)
        for n in range(400)
    ]
    scan_specs = {
        "number": scans.row_number(),
        "so_far": scans.running_sum("id"),
        "overall": scans.group_sum("id"),
        "first": scans.first_value("rare"),
        "previous": scans.previous_value("rare"),
        "next": scans.next_value("id"),
    }
    df = table("k string, id int, rare int", rng.sample(data, len(data)))
    expected = []
    for row in data:
        group = [other for other in reversed(data) if not keys or other[0] == row[0]]
        idx, ids = group.index(row), [other[1] for other in group]
        first = next((other[2] for other in group[: idx + 1] if other[2]), None)
        previous = next((other[2] for other in reversed(group[:idx]) if other[2]), None)
        next_id = [*ids, None][idx + 1]
        expected.append(
            (*row, idx + 1, sum(ids[: idx + 1]), sum(ids), first, previous, next_id)
        )
    result_df = scans.scan_in_order(df, keys, [desc("id")], scan_specs, window_rows=20)
    assert_same_rows(result_df.collect(), expected)


def test_quantiles_of_split_groups(table, rng, many_ranges):
    groups = {
        "hot": [rng.randint(-300, 300) for _ in range(900)],
        None: [1, 2, 3, 10],
        "one": [5],
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = table("k string, v int", data)
    result_df = exact_quantiles(df, ["k"], "v", FIVE_NUMBERS, window_rows=10)
    expected = [
        (
            key,
            len(values),
            np.mean(values),
            *np.quantile(values, list(FIVE_NUMBERS.values())),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_of_path_star_and_random_graphs(table, rng):
    edges = (
        [(n, n + 1) for n in range(60)] + [(199, n) for n in range(100, 160)] + [(7, 7)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    groups = {node: frozenset([node]) for node in range(300)}
    for a, b in edges:
        groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    nodes_df = table("node bigint", [(node,) for node in groups])
    labelled_df = components.with_components(
        nodes_df, "node", table("a bigint, b bigint", edges), "node"
    )
    actual = labelled_df.groupBy("component").agg(collect_list("node")).collect()
    assert {frozenset(members) for _, members in actual} == set(groups.values())


@pytest.mark.parametrize("small_group_rows", [4, 1000], ids=["by cells", "directly"])
def test_find_earlier_neighbours(table, rng, small_group_rows):
    hot_keys = ["hot", "hot", "warm", None]
    data = [
        (
            rng.choice([*hot_keys, f"k{n % 9}"]),
            n,
            rng.randint(-9, 9),
            rng.randint(0, 90),
        )
        for n in range(250)
    ]
    x, y = col("x"), col("y")
    result_df = proximity.find_earlier_neighbours(
        table("k string, id int, x int, y int", data),
        ["k"],
        "id",
        proximity.Axis(x, x - 3, x + 4),
        proximity.Axis(y, y - 1, y * 2),
        small_group_rows,
    )
    expected = []
    for key, n, row_x, row_y in data:
        candidates = [row for row in data[:n] if key is not None and row[0] == key]
        neighbours = [
            r
            for r in candidates
            if -3 <= r[2] - row_x <= 4 and row_y - 1 <= r[3] <= row_y * 2
        ]
        if neighbours:
            _, min_id, other_x, other_y = neighbours[0]
            expected.append(
                (n, min_id, len(neighbours), abs(other_x - row_x), abs(other_y - row_y))
            )
    assert rows(result_df) == expected


def test_spelling_corrections_match_brute_force(table, rng):
    words = {"".join(rng.choices("ab🍕", k=rng.randint(0, 7))) for _ in range(400)}
    long_word = "".join(rng.choices("abc", k=3000))
    words |= {
        long_word,
        long_word[1:],
        long_word[:-1] + "x",
        long_word[:1500] + "x" + long_word[1500:],
        long_word[1:-1],
    }
    counts = {word: rng.randint(1, 4) for word in sorted(words)}

    def is_one_edit_apart(a, b):
        a, b = sorted((a, b), key=len)
        prefix_len = next((n for n, (p, q) in enumerate(zip(a, b)) if p != q), len(a))
        return (
            a != b
            and len(b) - len(a) <= 1
            and a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]
        )

    expected = []
    for word, count in counts.items():
        more_frequent = [(-n, other) for other, n in counts.items() if n > count]
        if candidates := [
            entry for entry in more_frequent if is_one_edit_apart(word, entry[1])
        ]:
            expected.append((word, count, min(candidates)[1], -min(candidates)[0]))
    result_df = spelling.suggest_corrections(
        table("t string, n bigint", counts.items()), "t", "n"
    )
    assert rows(result_df) == expected


def test_frequent_itemsets_match_brute_force(table, rng):
    transactions = [rng.choices("aabbcdefg", k=rng.randint(1, 6)) for _ in range(120)]
    transactions += [list("abcde")] * 6
    counts = collections.Counter(
        subset
        for items in transactions
        for size in range(1, 8)
        for subset in itertools.combinations(sorted(set(items)), size)
    )
    lines = [(n, item) for n, items in enumerate(transactions) for item in items]
    df = table("basket int, item string", [*lines, (None, "a"), (999, None)])
    result_df = baskets.frequent_itemsets(df, "basket", "item", 2, Fraction(1, 21))
    expected = [(list(s), len(s), n, n / 126) for s, n in counts.items() if n >= 6]
    assert_same_rows(result_df.collect(), expected)


def test_trailing_sums_span_block_boundaries(table, rng):
    data = [
        (key, t, rng.randint(1, 9))
        for key in "ab"
        for t in rng.sample(range(-200, 200), 250)
    ]
    df = table("k string, t bigint, v bigint", data)
    expected = [
        (
            key,
            t,
            v,
            sum(w for other_key, u, w in data if other_key == key and t - 5 < u <= t),
        )
        for key, t, v in data
    ]
    assert rows(timelines.trailing_sums(df, ["k"], "t", 5, {"load": "v"})) == sorted(
        expected
    )


def test_runs_split_only_when_gap_exceeds_limit(table):
    run_starts = {-25: -25, -15: -25, -5: -25, 6: 6, 9: 6, 19: 6, 30: 30, 100: 100}
    df = table("k int, t bigint", [(1, t) for t in run_starts] + [(2, 0)])
    expected = [(1, *pair) for pair in run_starts.items()] + [(2, 0, 0)]
    assert rows(timelines.label_runs(df, ["k"], "t", 10)) == expected


def test_missing_ranges(table, rng, many_ranges):
    ids = sorted({*rng.sample(range(-300, 300), 450), *range(320, 512), 513, 2**63 - 1})
    df = table("id bigint", [(n,) for n in [*ids, *ids[:50], None]])
    expected = [
        (a + 1, b - 1, b - a - 1) for a, b in itertools.pairwise(ids) if b - a > 1
    ]
    assert rows(timelines.missing_ranges(df, "id")) == expected


def test_hot_groups_with_plain_and_collated_keys(table):
    data = [(None, name) for name in ["é", "E", "e", "È", "f"]] + [
        (1, name) for name in "abcde"
    ]
    df = table("n int, name string", [*data, (2, "e")]).withColumn(
        "name", folded("name")
    )
    (hot_group,) = joins.hot_groups(df, ["n", "name"], min_rows=3).collect()
    assert (hot_group["_tag"].n, hot_group["_rows"]) == (None, 4)
