"""Tests for near-duplicate clustering, checked against a brute-force all-pairs comparison."""

from fractions import Fraction

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.jaccard_join import similarity_groups
from tallyhouse.llm.shingles import FREQUENCY_BITS, SimilarityConfig
from tests.compare import assert_same_rows
from tests.llm import brute_force


def test_sample_corpus_matches_brute_force(spark, small_dir, sample):
    actual = queries.near_duplicate_groups(spark, small_dir).collect()
    assert any(row.doc_id != row.component_id for row in actual)
    assert_same_rows(
        actual,
        [row[:3] for row in brute_force.cluster_near_duplicates(sample, 4, 0.85)],
    )


@pytest.fixture
def tangle(rng, words):
    """Build a corpus with transitive matches, dense clusters and near misses.

    It includes a pair whose word sets have a Jaccard similarity of exactly 0.8.
    """

    def apply_random_edits(original, num_edits):
        edited = list(original)
        for position in rng.sample(range(len(edited)), num_edits):
            edited[position : position + 1] = words(rng.choice([0, 1, 1, 2]))
        return edited

    cluster_words = words(50)
    chain_words = words(140)
    small_vocab = words(14)
    threshold_words = words(10)
    texts = [apply_random_edits(cluster_words, rng.randint(0, 8)) for _ in range(120)]
    texts += [chain_words[start : start + 40] for start in range(0, 100, 4)]
    texts += [rng.choices(small_vocab, k=rng.randint(1, 12)) for _ in range(120)]
    texts += [
        threshold_words[:8],
        threshold_words,
        [],
        [],
        ["A", "b"],
        ["a", "B"],
        ["É"],
        ["é"],
    ]
    return dict(
        zip(rng.sample(range(-999, 999), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(("width", "threshold"), [(1, 0.8), (3, 0.7)])
def test_clusters_match_brute_force_with_small_blocks(
    documents, tangle, width, threshold
):
    actual = similarity_groups(
        documents(tangle), width, threshold, block_documents=8
    ).collect()
    expected = brute_force.cluster_near_duplicates(tangle, width, threshold)
    assert_same_rows(actual, [row[:3] for row in expected])


def test_counts_each_edge_once(documents, tangle):
    result = similarity_groups(
        documents(tangle), 1, 0.8, block_documents=8, count_links=True
    )
    assert_same_rows(
        result.collect(), brute_force.cluster_near_duplicates(tangle, 1, 0.8)
    )


def test_extra_orderings_prune_false_positives_without_false_negatives():
    rng = np.random.default_rng(0)
    config = SimilarityConfig(1, Fraction(4, 5), orders=3)
    frequencies = np.zeros(2**FREQUENCY_BITS, np.uint8)

    def sample_prefix_matches(overlap):
        tokens = rng.integers(2**64, size=200 - overlap, dtype=np.uint64)
        left_prefixes, right_prefixes = (
            config.prefixes(s, frequencies) for s in (tokens[:100], tokens[-100:])
        )
        return [
            np.isin(a, b).any()
            for a, b in zip(left_prefixes, right_prefixes, strict=True)
        ]

    assert np.all([sample_prefix_matches(overlap=89) for _ in range(200)])
    false_positives = np.array([sample_prefix_matches(overlap=2) for _ in range(500)])
    assert false_positives.all(axis=1).sum() < false_positives[:, 0].sum() / 4
