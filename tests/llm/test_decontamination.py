"""Tests for benchmark contamination detection, checked against a brute-force n-gram search."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.sources.tables import load_table
from tests.compare import assert_same_rows, rows
from tests.llm import brute_force

BENCHMARK_SCHEMA = "item_id long, text string"


def test_sample_corpus_matches_brute_force(spark, small_dir, sample):
    items = load_table(spark, small_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            word_count,
            len(positions),
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            bool(positions),
        )
        for doc_id, word_count, positions, item_ids in brute_force.detect_contamination(
            sample, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, small_dir).collect(), expected
    )


@pytest.mark.parametrize("gram_words", [1, 3, 7])
def test_finds_all_matching_ngrams(documents, table, rng, gram_words):
    def generate_text(word_count):
        words = rng.choices(["a", "A", "b", "é", "É1"], k=word_count)
        return "".join(
            word + rng.choice([" ", ", ", "_", "\n", "\0"]) for word in words
        )

    docs = {n: generate_text(n) for n in range(80)} | {-1: None, -2: "a " * 30}
    items = [(n % 25, generate_text(rng.randint(4, 20))) for n in range(30)]
    items += [
        (100, "É1 é"),
        (101, "A " * 9),
        (None, "b b b"),
        (102, None),
        (103, "--"),
        items[0],
    ]
    result = find_contamination(
        documents(docs), table(BENCHMARK_SCHEMA, items), 7, gram_words
    )
    actual = [
        (
            doc_id,
            word_count,
            [position for span in spans for position in range(*span)],
            item_ids,
        )
        for doc_id, word_count, spans, item_ids in result.collect()
    ]
    assert_same_rows(actual, list(brute_force.detect_contamination(docs, items, 7)))


def test_empty_benchmark_yields_no_contamination(documents, table):
    assert rows(
        find_contamination(documents({1: "a b"}), table(BENCHMARK_SCHEMA, []))
    ) == [(1, 2, [], [])]
