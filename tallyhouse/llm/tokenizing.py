"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.batches import Texts, map_batches
from tallyhouse.llm.corpus import to_unique_documents
from tallyhouse.llm.hashing import lengths_to_offsets, factorize, search_sorted, ranges
from tallyhouse.sources.filesystem import Location

# A worker clears its word cache once it holds more than this many token ids.
_MAX_CACHED_IDS = 2**23
_PROBE_TEXT = "The  cat's\tnap,\n\n12 3 (café) - - it 's \r\nover. "


def tokenize(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Encode each document, append ``end_id``, and split into chunks of at most ``max_tokens``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file readable by Spark. Returns one row per chunk
    with ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document, its
    ``length``, and the ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text yields one chunk with only the end id, and an empty input returns no rows.
    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Location(spark, tokenizer_path).read_text()
    )

    def tokenize_batch(batch: pa.RecordBatch):
        ids, offsets = _get_encoder(definition.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // max_tokens)
        chunk_idx = ranges(0, chunk_counts)
        lengths = np.minimum(
            np.repeat(token_counts, chunk_counts) - chunk_idx * max_tokens, max_tokens
        )
        chunks = [
            ids[start:end].tobytes()
            for start, end in itertools.pairwise(lengths_to_offsets(lengths))
        ]
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), chunk_counts)
        yield doc_ids, chunk_idx, chunk_idx * max_tokens, lengths, chunks

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        to_unique_documents(docs).select("doc_id", "text"), tokenize_batch, schema
    )


class _Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, per_word_ids = (
            self._encode_all(texts)[0] for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._drops_white_space = np.array_equal(full_text_ids, per_word_ids)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._drops_white_space:
            return self._encode_all(texts.to_pylist())
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        words = Texts.of(texts).words()
        keys, codes = factorize(words.hashes())
        representative_idx = np.empty(len(keys), np.int64)
        representative_idx[codes] = np.arange(len(codes))
        is_cache_miss = search_sorted(self._keys, keys) < 0
        self._remember(
            keys[is_cache_miss], words.spelled(representative_idx[is_cache_miss])
        )

        cache_idx = np.searchsorted(self._keys, keys)
        starts = self._starts[cache_idx].take(codes)
        lengths = self._lengths[cache_idx].take(codes)
        return (
            self._ids.take(ranges(starts, lengths)),
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for batch in itertools.batched(texts, 256):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return np.array(ids, np.uint32), lengths_to_offsets(lengths)

    def _remember(self, keys: np.ndarray, words: list[bytes]) -> None:
        ids, offsets = self._encode_all(
            [word.decode(errors="replace") for word in words]
        )
        insert_idx = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, insert_idx, keys)
        self._starts = np.insert(
            self._starts, insert_idx, len(self._ids) + offsets[:-1]
        )
        self._lengths = np.insert(self._lengths, insert_idx, np.diff(offsets))
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        self._keys, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._starts = self._lengths = np.empty(0, np.int32)


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
