"""Tests for the byte-level quality classifier, including accuracy on held-out documents."""

import dataclasses

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from tallyhouse.llm import queries
from tallyhouse.llm.batches import Texts
from tallyhouse.llm.byte_network import BLOCK_BYTES, CHUNK_BYTES, WIDTH, ByteNetwork
from tallyhouse.llm.corpus import bounded_sample
from tallyhouse.sources.tables import load_table
from tests.llm import brute_force


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    shapes = map(
        np.shape, dataclasses.astuple(ByteNetwork.untrained(rng, filters=5, units=4))
    )
    return ByteNetwork(*(rng.normal(0, 0.3, shape) for shape in shapes))


def compute_reference_probability(network, chunks):
    def score_chunk(chunk):
        windows = [
            list(chunk[start : start + WIDTH]) for start in range(2 * BLOCK_BYTES)
        ]
        pooled = network.filters[np.arange(WIDTH), windows].sum(axis=1).max(axis=0)
        return (
            np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
            @ network.output
        )

    return 1 / (
        1 + np.exp(-np.mean(list(map(score_chunk, chunks))) - network.output_bias[0])
    )


def test_overlapping_chunks_cover_the_whole_text(network, rng):
    texts = [
        rng.randbytes(size)
        for size in (0, 1, BLOCK_BYTES, 2 * BLOCK_BYTES, 2 * BLOCK_BYTES + 1, 2_000)
    ]
    expected = []
    for text in texts:
        starts = range(0, max(len(text) - BLOCK_BYTES, 1), BLOCK_BYTES)
        chunks = [
            text[start : start + CHUNK_BYTES].ljust(CHUNK_BYTES, b"\xff")
            for start in starts
        ]
        expected.append(compute_reference_probability(network, chunks))
    assert network.probabilities(Texts.of(pa.array(texts))) == pytest.approx(expected)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    labels = np.array([1.0, 0.0])
    chunks = rng.integers(256, size=(4, CHUNK_BYTES), dtype=np.uint8)

    def compute_loss():
        pos_score, neg_score = (
            compute_reference_probability(network, rows) for rows in np.split(chunks, 2)
        )
        return -(np.log(pos_score) + np.log(1 - neg_score)) / 2

    gradients = network.gradients(chunks, labels)
    for weights, gradient in zip(vars(network).values(), gradients, strict=True):
        loss_before = compute_loss()
        delta = rng.normal(0, 1e-7, weights.shape)
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * delta), rel=1e-3
        )


@pytest.mark.parametrize("size", [0, 30, 100_000])
def test_bounded_sample_selects_rows_with_smallest_hashes(spark, size):
    ids, id_hash = spark.range(size), xxhash64("id")
    assert bounded_sample(ids, id_hash, 50).collect() == ids.orderBy(id_hash).take(50)


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(
        load_table(spark, medium_dir, "labels").select("doc_id", "quality").collect()
    )
    scored = queries.quality_scores(spark, medium_dir).collect()
    for row in scored:
        assert row.held_out == brute_force.is_held_out(row.doc_id, 4)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        held_out = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in held_out) >= 0.9 * len(held_out) > 0
        )
