"""Tests for suffix arrays and byte-level substring deduplication."""

import itertools
import os
from unittest import mock

import numpy as np
import pytest

from tallyhouse.llm import queries, substring_dedup
from tallyhouse.llm.suffix_arrays import build_plcp_array, build_suffix_array
from tests.compare import assert_same_rows
from tests.llm import brute_force


@pytest.mark.parametrize("alphabet", [1, 2, 3, 200])
@pytest.mark.parametrize("copies", [1, 7])
def test_suffix_and_plcp_arrays_match_brute_force(rng, alphabet, copies):
    for size in [*range(12), 60, 700]:
        data = bytes(rng.choices(range(alphabet), k=size)) * copies
        symbols = np.frombuffer(data, np.uint8)
        expected = sorted(range(len(data)), key=lambda start: data[start:])
        suffix_array = build_suffix_array(symbols)
        assert suffix_array.tolist() == expected
        pairs = itertools.pairwise([len(data), *expected])
        expected_lcp = [
            len(os.path.commonprefix([data[a:], data[b:]])) for a, b in pairs
        ]
        assert (
            build_plcp_array(symbols, suffix_array)[suffix_array].tolist()
            == expected_lcp
        )


def test_matches_brute_force_on_sample_documents(spark, small_dir, sample):
    actual = queries.repeated_substrings(spark, small_dir).collect()
    assert any(row.n_removed for row in actual)
    assert_same_rows(actual, list(brute_force.remove_duplicate_substrings(sample, 100)))


def test_handles_overlaps_boundaries_and_shard_overflow(
    documents, rng, prose, monkeypatch
):
    passage = prose(12)
    texts = [
        "a" * 19,
        "a" * 20,
        "a" * 300,
        "ab" * 200,
        "é" * 30,
        "x" + "é" * 9 + "è",
        None,
    ]
    texts += [passage[:15], passage[15:30], passage[:19] + "\n", "\n" * 40]
    for _ in range(150):
        prefix, suffix = (
            "".join(rng.choices("ab", k=rng.randint(0, 25))) for _ in range(2)
        )
        texts.append(prefix + passage + suffix)
    docs = dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))

    sort_shards = mock.Mock(wraps=substring_dedup._sort_shards)
    monkeypatch.setattr(substring_dedup, "_sort_shards", sort_shards)
    result = substring_dedup.remove_repeated_substrings(
        documents(docs), 20, shard_bytes=16_000
    )
    actual = [
        (
            doc_id,
            size,
            sum(end - start for start, end in spans),
            len(spans),
            brute_force.sha256(deduped),
        )
        for doc_id, size, spans, deduped in result.collect()
    ]
    assert sort_shards.call_count > 1
    assert_same_rows(actual, list(brute_force.remove_duplicate_substrings(docs, 20)))
