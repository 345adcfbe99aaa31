"""Tests for tokenization and sequence packing."""

import collections
import itertools
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import configurations, queries
from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.tokenizing import tokenize
from tests.compare import assert_same_rows, rows
from tests.llm import brute_force


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = collections.defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        *starts, end = itertools.accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


def test_sample_packing_is_lossless_and_near_optimal(
    spark, small_dir, sample, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    packed_rows = queries.packed_sequences(spark, small_dir).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        list(brute_force.chunk_documents(sample, tokenizer, 2048)),
    )
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= -(-sum(row.length for row in packed_rows) // 2048) + 1
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packing(
    documents, prose, tokenizer_dir, vocabulary
):
    texts = [None, "", " \t", "it's ΟΔΟΣ é ́\x1c\xa0x", "a<|endoftext|> b", "🍕" * 70]
    docs = dict(enumerate([*texts, "a " * 15, "a " * 16, *map(prose, range(1, 30))]))
    path = str(tokenizer_dir / vocabulary)
    packed = pack_pieces(
        tokenize(documents(docs), path, max_tokens=16, end_id=0), capacity=16
    )
    sequence_bytes = dict(
        assemble_sequences(packed).select("sequence_id", "ids").collect()
    )

    recovered = collections.defaultdict(list)
    for row in sorted(packed.collect()):
        ids = struct.unpack_from(
            f"<{row.length}I", sequence_bytes[row.sequence_id], 4 * row.offset
        )
        recovered[row.doc_id] += ids
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in docs.items():
        assert recovered[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]


def test_packing_handles_skew_duplicates_and_invalid_lengths(table):
    data = [(n, 0, 3, "old") for n in range(3_000)] + [(7, 0, 1, "old")] * 1_000
    data += [
        (None, None, 10, "old"),
        (1, 1, None, "old"),
        (1, 2, 0, "old"),
        (1, 3, 11, "old"),
    ]
    packed = pack_pieces(
        table("doc_id long, piece int, length int, offset string", data), 10
    )
    assert packed.columns == ["doc_id", "piece", "length", "sequence_id", "offset"]
    assert rows(packed.filter("sequence_id IS NULL").select("piece")) == [
        (1,),
        (2,),
        (3,),
    ]
    packed_rows = packed.filter("sequence_id IS NOT NULL").collect()
    assert (
        len(packed_rows) == 4_001
        and validate_and_count_sequences(packed_rows, 10) == 1_001
    )


def test_planner_beats_best_fit_on_adversarial_input():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6_000, 6_000, 6_000, 12_000
    assert configurations.pack_best_fit(demand).total() == 11_000
    assert 9_000 <= configurations.plan_sequences(demand).total() <= 9_005


@pytest.mark.parametrize("scale", [2, 50, 10**9])
def test_plan_satisfies_demand_exactly(scale):
    rng = np.random.default_rng(scale)
    demand = rng.integers(scale, size=65) * (rng.random(65) < 0.6)
    demand[0] = 0
    plan = configurations.plan_sequences(demand)
    allocated = np.zeros_like(demand)
    for configuration, num_sequences in plan.items():
        assert (
            num_sequences > 0
            and sum(length * count for length, count in configuration) <= 64
        )
        for length, count in configuration:
            allocated[length] += count * num_sequences
    assert allocated.tolist() == demand.tolist()
    assert plan.total() <= configurations.pack_best_fit(demand).total()
