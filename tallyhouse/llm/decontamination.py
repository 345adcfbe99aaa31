"""Detect benchmark contamination: passages shared by training documents and benchmark items.

Both sides are fingerprinted following Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms
for document fingerprinting" (2003), which keeps the word n-gram with the minimum hash in each
window. A shared window yields the same fingerprint on both sides, so joining on fingerprints and
extending each match word by word finds every shared window.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    reverse,
    shiftright,
    sort_array,
    zip_with,
)

from tallyhouse.llm.batches import Texts, WordBatch, to_list_array, map_batches
from tallyhouse.llm.corpus import (
    materialize_and_join,
    to_unique_documents,
    select_with_record,
)
from tallyhouse.llm.hashing import (
    factorize,
    hash_word_ngrams,
    ranges,
    run_start_mask,
    sliding_minimum,
)
from tallyhouse.llm.spans import merge_spans, spans_or_empty
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.workspace import materialize
from tallyhouse.tuning import add_optimization_barrier

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_PREFILTER_BITS = 2**27
_FINGERPRINT_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "width": pa.int32(),
        "position": pa.int64(),
        "context": pa.list_(pa.binary()),
    }
)
_WINNOWED_SCHEMA = (
    "n_words long, "
    "prints array<struct<fingerprint: long, width: int, position: long, context: array<binary>>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, ngram_words: int = 6
) -> DataFrame:
    """Match documents against a benchmark of any size with ``item_id`` and ``text`` columns.

    Words are runs of letters and digits, with ASCII letters lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    ``ngram_words`` trades fingerprint count against false positives without affecting the result.

    Returns one row per document with ``doc_id``, ``n_words``, the word ``spans`` covered by
    matching windows, and ``items``, the distinct matching item ids as sorted strings.

    Null and empty texts on either side have no words and never match. Items with a null id
    contribute spans but are not listed, and duplicate items are listed once. An empty benchmark
    produces no matches. Documents are deduplicated by id, those with a null id are dropped, and
    other columns are ignored.
    """
    if not 1 <= ngram_words <= window_words:
        raise ValueError("gram_words must lie between 1 and window_words.")
    item_fingerprints = _fingerprint_benchmark(benchmark, window_words, ngram_words)
    texts = to_unique_documents(docs).select("doc_id", "text")
    winnowed = _fingerprint_documents(texts, item_fingerprints, ngram_words)

    doc_fingerprints = winnowed.select("doc_id", inline("prints"))
    candidates = lookup_join(
        doc_fingerprints, item_fingerprints, ["fingerprint", "width"], "doc_id"
    )
    items = sort_array(collect_set("item_id")).alias("items")
    matches = merge_spans(_extend_matches(candidates, ngram_words), ["doc_id"], items)
    return materialize_and_join(
        winnowed.drop("prints"), matches, "doc_id", "left"
    ).select(
        "doc_id",
        "n_words",
        spans_or_empty("spans").alias("spans"),
        coalesce("items", array()).alias("items"),
    )


def _fingerprint_benchmark(
    benchmark: DataFrame, window_words: int, ngram_words: int
) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch):
        words = _split_words(batch)
        word_counts = np.diff(words.bounds)
        widths = np.minimum(word_counts, window_words)
        masks_by_width = {
            int(width): widths == width for width in np.unique(widths) if width
        }
        yield batch["item_id"], word_counts, _winnow(words, masks_by_width, ngram_words)

    items = select_with_record(benchmark, "item_id", "text").select(
        col("item_id").cast("string"), col("text").cast("string")
    )
    winnowed = map_batches(
        items.dropna(subset="text"),
        fingerprint_batch,
        f"item_id string, {_WINNOWED_SCHEMA}",
    )
    fingerprints = winnowed.select("item_id", inline("prints")).drop("position")
    return materialize(
        fingerprints.withColumnRenamed("context", "item_context").distinct(), "tests"
    )


def _fingerprint_documents(
    texts: DataFrame, item_fingerprints: DataFrame, ngram_words: int
) -> DataFrame:
    """Fingerprint the documents at each window width present in the benchmark.

    A fixed-size 16 MB bitmap of the benchmark's fingerprints filters out nearly all non-matching
    fingerprints before the join.
    """
    widths = item_fingerprints.agg(collect_set("width")).first()[0]
    slots = item_fingerprints.select(
        pmod("fingerprint", lit(_PREFILTER_BITS)).cast("int").alias("slot")
    )
    cells = slots.groupBy(shiftright("slot", 6).alias("cell"))
    cells = cells.agg(bit_or(expr("shiftleft(1L, slot % 64)")).alias("bits")).toArrow()
    broadcast_cells = texts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in cells]
    )

    def fingerprint_batch(batch: pa.RecordBatch):
        bitmap = np.zeros(_PREFILTER_BITS // 64, np.int64)
        np.put(bitmap, *broadcast_cells.value)

        def may_match(hashes: np.ndarray) -> np.ndarray:
            return (
                bitmap[(hashes & (_PREFILTER_BITS - 1)) >> 6] >> (hashes & 63)
            ) & 1 > 0

        words = _split_words(batch)
        word_counts = np.diff(words.bounds)
        masks_by_width = {width: word_counts >= width for width in widths}
        yield batch["doc_id"], word_counts, _winnow(
            words, masks_by_width, ngram_words, may_match
        )

    return materialize(
        map_batches(texts, fingerprint_batch, f"doc_id long, {_WINNOWED_SCHEMA}"),
        "winnowed",
    )


def _split_words(batch: pa.RecordBatch) -> WordBatch:
    return Texts.of(batch["text"]).lowered().words(_SEPARATORS)


def _winnow(
    words: WordBatch,
    masks_by_width: dict[int, np.ndarray],
    ngram_words: int,
    wanted: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.ListArray:
    """Compute the winnowing fingerprints of each text.

    ``masks_by_width`` maps each window width to a mask of the texts to process at that width.
    ``wanted`` is an optional predicate that selects which hashes to keep.
    """
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    text_index_chunks = [np.empty(0, np.int64)]
    fingerprints = [pa.array([], _FINGERPRINT_TYPE)]
    for width, text_mask in masks_by_width.items():
        ngram_size = min(ngram_words, width)
        ngram_hashes = hash_word_ngrams(hashes, ngram_size).view(np.int64)
        starts = ranges(
            words.bounds[:-1], np.where(text_mask, word_counts - width + 1, 0)
        )
        min_hashes = sliding_minimum(ngram_hashes, width - ngram_size + 1)[starts]
        if wanted is not None:
            keep = wanted(min_hashes)
            starts = starts[keep]
            min_hashes = min_hashes[keep]
        for _ in range(width - ngram_size):
            starts += ngram_hashes[starts] != min_hashes
        starts = starts[run_start_mask(starts)]
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        context = _extract_contexts(
            words, text_indices, starts[:, None] + np.arange(ngram_size - width, width)
        )
        fields = (
            ngram_hashes[starts],
            np.full(len(starts), width, np.int32),
            starts - words.bounds[text_indices],
        )
        text_index_chunks.append(text_indices)
        fingerprints.append(
            pa.StructArray.from_arrays([*fields, context], type=_FINGERPRINT_TYPE)
        )
    text_indices = np.concatenate(text_index_chunks)
    order = np.argsort(text_indices, kind="stable")
    offsets = np.searchsorted(text_indices[order], np.arange(len(words.bounds)))
    return to_list_array(pa.concat_arrays(fingerprints).take(order), offsets)


def _extract_contexts(
    words: WordBatch, text_indices: np.ndarray, word_indices: np.ndarray
) -> pa.ListArray:
    """Look up the words for each row of indices, using null for any outside that row's text."""
    starts = words.bounds[text_indices, None]
    ends = words.bounds[text_indices + 1, None]
    clipped = np.clip(word_indices, starts, ends - 1)
    unique_indices, codes = factorize(clipped.ravel())
    word_bytes = pa.array(words.spelled(unique_indices), pa.binary())
    values = word_bytes.take(pa.array(codes, mask=(clipped != word_indices).ravel()))
    return to_list_array(
        values, np.arange(len(word_indices) + 1) * word_indices.shape[1]
    )


def _extend_matches(candidates: DataFrame, ngram_words: int) -> DataFrame:
    """Extend candidates in both directions while words match, keeping those that span a window."""
    margin = greatest(col("width") - ngram_words, lit(0))
    word_matches = zip_with(
        "context", "item_context", lambda a, b: coalesce(a == b, lit(False))
    )

    def count_leading_matches(flags: Column) -> Column:
        return array_position(array_append(flags, False), False) - 1

    compared = candidates.select(
        "doc_id", "item_id", "width", "position", word_matches.alias("agrees")
    )
    start = col("position") - count_leading_matches(
        reverse(F.slice("agrees", 1, margin))
    )
    end = col("position") + count_leading_matches(
        F.slice("agrees", margin + 1, col("width"))
    )
    extended = add_optimization_barrier(compared).withColumns(
        {"start": start, "end": end}
    )
    return extended.filter(col("end") - col("start") >= col("width"))
