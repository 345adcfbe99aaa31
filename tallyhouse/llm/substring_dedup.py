"""Exact substring deduplication, using one suffix array per shard.

A *window* is the ``min_bytes`` bytes starting at a given offset in a text. Identical windows must
be routed to the same shard while keeping every shard small:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length n-grams, so identical
   windows have the same anchor. Windows whose anchor occurs nowhere else are filtered out.
2. One of the text pages containing an anchor is chosen as its *home*, the partition key. Duplicate
   passages share their homes, so they are shuffled as long pieces with little overlap.
3. Each shard builds a suffix array over its pieces and marks all but the first occurrence of each
   window as duplicates.
4. An oversized home is salted into slices. The first occurrences in each slice are processed again,
   now anchored by the hash of the whole window, until no home needs splitting.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.batches import Columns, Texts, map_groups
from tallyhouse.llm.corpus import materialize_and_join, to_unique_documents
from tallyhouse.llm.hashing import (
    hash_byte_ngrams,
    ranges,
    run_start_mask,
    sliding_minimum,
)
from tallyhouse.llm.parcels import find_duplicate_entries
from tallyhouse.llm.spans import merge_spans, spans_or_empty
from tallyhouse.llm.suffix_arrays import build_plcp_array, build_suffix_array
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.workspace import materialize
from tallyhouse.tuning import add_optimization_barrier

_CACHED_WINDOWS = 2**15
_SLICES_PER_SHARD = 2


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 2**20
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Substrings
    may overlap, never cross documents, and are matched against the original input. ``shard_bytes``
    is the target amount of text per suffix array and does not affect the result.

    Returns one row per document with ``doc_id``, ``n_bytes``, the removed byte ``spans`` and the
    ``kept`` bytes, which may begin or end inside a UTF-8 character. Nothing is removed from null,
    empty or short texts, and an empty input returns no rows. Rows with a null id are dropped, rows
    are deduplicated by id, and other columns are ignored.
    """
    if min_bytes < 1 or shard_bytes < 16 * min_bytes:
        raise ValueError(
            "min_bytes must be positive, and shard_bytes at least 16 times as large."
        )
    texts = to_unique_documents(docs).select(
        "doc_id", col("text").cast("binary").alias("text")
    )
    # Even split into single windows, a page fills only a quarter of a slice, so step 4 terminates.
    page_bytes = shard_bytes // (4 * _SLICES_PER_SHARD * min_bytes)

    pending = texts.withColumn("start", lit(0))
    ngram_bytes = (min_bytes + 1) // 2
    duplicate_dfs = []
    while not duplicate_dfs or not pending.isEmpty():
        pieces = _find_candidate_runs(pending, min_bytes, ngram_bytes, page_bytes)
        runs = materialize(_sort_shards(texts, pieces, min_bytes, shard_bytes), "runs")
        duplicate_dfs.append(runs.filter(col("text").isNull()))
        pending = runs.filter(col("text").isNotNull())
        ngram_bytes = min_bytes

    duplicates = functools.reduce(DataFrame.union, duplicate_dfs)
    duplicate_spans = merge_spans(
        duplicates.withColumn("end", col("end") + min_bytes - 1), ["doc_id"]
    )
    with_spans = materialize_and_join(
        texts, duplicate_spans, "doc_id", "left"
    ).withColumn("spans", spans_or_empty("spans"))
    size = length("text").cast("long")
    return add_optimization_barrier(with_spans).select(
        "doc_id", size.alias("n_bytes"), "spans", _remove_spans().alias("kept")
    )


def _find_candidate_runs(
    passages: DataFrame, min_bytes: int, ngram_bytes: int, page_bytes: int
) -> DataFrame:
    """Return runs of candidate duplicate windows as ``doc_id``, ``home``, ``start`` and ``end``."""
    runs = find_duplicate_entries(
        passages,
        lambda batch: _find_anchor_runs(batch, min_bytes, ngram_bytes, page_bytes),
        ["anchor", "doc_id", "start", "windows"],
        sized_by="text",
        bytes_per_entry=(min_bytes - ngram_bytes) // 2 + 1,
    ).withColumn("page", floor(col("start") / page_bytes))
    homes = runs.groupBy("anchor").agg(F.min(xxhash64("doc_id", "page")).alias("home"))
    keyed_runs = skew_join(runs, materialize(homes, "homes"), ["anchor"], "doc_id")
    keyed_runs = keyed_runs.withColumn("end", col("start") + col("windows"))
    merged = merge_spans(
        keyed_runs.repartition("doc_id", "page"), ["doc_id", "page", "home"]
    )
    return materialize(merged.select("doc_id", "home", inline("spans")), "pieces")


def _find_anchor_runs(
    batch: pa.RecordBatch, min_bytes: int, ngram_bytes: int, page_bytes: int
) -> list[np.ndarray]:
    """Return the anchor, document id, start and length of each run of windows sharing an anchor."""
    texts = Texts.of(batch["text"])
    window_counts = np.maximum(texts.lengths() - min_bytes + 1, 0)
    page_counts = -(-window_counts // page_bytes)
    is_boundary = np.zeros(len(texts.data), bool)
    is_boundary[
        np.repeat(texts.offsets[:-1], page_counts) + ranges(0, page_counts) * page_bytes
    ] = True
    is_boundary[texts.offsets[:-1] + window_counts] = True

    anchors = []
    for offset in range(0, len(texts.data), _CACHED_WINDOWS):
        boundaries = is_boundary[offset : offset + _CACHED_WINDOWS]
        size = len(boundaries) + min_bytes - 1
        hashes = hash_byte_ngrams(
            texts.data[offset : offset + size].ljust(size), ngram_bytes
        )
        minimizers = sliding_minimum(hashes, min_bytes - ngram_bytes + 1)
        boundaries |= run_start_mask(minimizers)
        # If an anchor persists after its n-gram leaves the window, it recurs within the run, whose
        # windows may duplicate each other. Split such a run once so the recurrence is detected.
        recurrences = (
            np.flatnonzero(
                (minimizers[:-1] == hashes[: len(minimizers) - 1]) & ~boundaries[1:]
            )
            + 1
        )
        boundaries[
            recurrences[
                run_start_mask(np.flatnonzero(boundaries).searchsorted(recurrences))
            ]
        ] = True
        anchors.append(minimizers[boundaries])

    starts = np.flatnonzero(is_boundary)
    lengths = np.diff(starts, append=len(is_boundary))
    row_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    starts -= texts.offsets[row_idx]
    is_full_window = starts < window_counts[row_idx]
    starts += batch["start"].to_numpy()[row_idx]
    columns = (
        np.concatenate(anchors),
        batch["doc_id"].to_numpy()[row_idx],
        starts,
        lengths,
    )
    return [column[is_full_window] for column in columns]


def _sort_shards(
    texts: DataFrame, pieces: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Extract the pieces from the texts, partition them by shard and find duplicates per shard."""
    size = col("end") - col("start") + min_bytes - 1
    num_shards = (pieces.agg(F.sum(size)).first()[0] or 0) // shard_bytes + 1
    num_slices = ceil(F.sum(size) * _SLICES_PER_SHARD / shard_bytes).alias("slices")
    skewed_homes = pieces.groupBy("home").agg(num_slices).filter(col("slices") > 1)
    salt = coalesce(pmod(xxhash64("doc_id", "start"), "slices"), lit(0))
    routed = materialize_and_join(pieces, skewed_homes, "home", "left").select(
        "doc_id",
        "start",
        size.alias("size"),
        col("slices").isNotNull().alias("sliced"),
        ((pmod("home", lit(num_shards)) + salt) % num_shards).alias("shard"),
    )
    piece = struct("start", "size", "sliced", "shard")
    pieces_by_doc = routed.groupBy("doc_id").agg(collect_list(piece).alias("all"))
    exploded = materialize_and_join(texts, pieces_by_doc, "doc_id").select(
        "doc_id", "text", inline("all")
    )
    piece_texts = exploded.withColumn(
        "text", col("text").substr(col("start") + 1, col("size"))
    )
    return map_groups(
        # Sorting costs far more than the shuffle, so Spark must not coalesce partitions by size.
        piece_texts.repartition(_task_count(texts, num_shards), "shard"),
        "shard",
        lambda shard: _search_shard(shard, min_bytes),
        "doc_id long, start long, end long, text binary",
    )


def _task_count(df: DataFrame, num_shards: int) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        2 * num_shards,
        max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism),
    )


def _search_shard(pieces: pa.Table, min_bytes: int) -> Columns:
    """Return runs of duplicate windows (null text) and runs to recheck across slices (with text)."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = Texts.of(pieces["text"])
    # End each piece with a non-byte sentinel, so no full window matches one that overruns its piece.
    symbols = np.frombuffer(texts.data, np.uint8).astype(np.uint16)
    symbols[texts.offsets[1:] - 1] = 256
    suffix_array = build_suffix_array(symbols)
    is_group_start = (build_plcp_array(symbols, suffix_array) < min_bytes)[suffix_array]

    first, duplicate, incomplete = range(3)
    state = np.full(len(symbols), duplicate, np.int8)
    state[np.minimum.reduceat(suffix_array, np.flatnonzero(is_group_start))] = first
    state[ranges(texts.offsets[1:] - min_bytes, np.full(len(pieces), min_bytes))] = (
        incomplete
    )

    starts = np.flatnonzero(run_start_mask(state))
    ends = np.append(starts[1:], len(state))
    piece_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    is_pending = (state[starts] == first) & pieces["sliced"].to_numpy()[piece_idx]
    should_emit = is_pending | (state[starts] == duplicate)
    starts, ends, piece_idx, is_pending = (
        starts[should_emit],
        ends[should_emit],
        piece_idx[should_emit],
        is_pending[should_emit],
    )
    passages = [
        texts.data[start : end + min_bytes - 1] if needs_text else None
        for start, end, needs_text in zip(starts, ends, is_pending, strict=True)
    ]
    shift = (pieces["start"].to_numpy() - texts.offsets[:-1])[piece_idx]
    return (
        pieces["doc_id"].to_numpy()[piece_idx],
        starts + shift,
        ends + shift,
        passages,
    )


def _remove_spans() -> Column:
    """Return the bytes of ``text`` that fall outside ``spans``."""
    starts = array_prepend(col("spans.end"), lit(0).cast("long"))
    ends = array_append(col("spans.start"), length("text").cast("long"))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: col("text").substr(start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
