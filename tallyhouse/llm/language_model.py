"""Score documents with an n-gram model whose counts are stored in a log-frequency Bloom filter.

The filter follows Talbot and Osborne, "Smoothed Bloom filter language models" (2007). An n-gram
whose count falls in the q-th power-of-two range has level q. It is inserted q times, as (n-gram, 1)
to (n-gram, q), and is looked up by probing until the first miss. Each shard of n-grams builds its
own page of the filter, sized to its contents, so the filter grows with the corpus at a constant
false positive rate.

Only small filters are broadcast, since every Python worker holds its own copy. Larger filters stay
distributed: the n-grams are shuffled to their pages and the results shuffled back once, so the cost
stays linear in the corpus size and a worker holds only one page at a time.
"""

import dataclasses
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    log10,
    log2,
    pmod,
    xxhash64,
)

from tallyhouse.llm import parcels
from tallyhouse.llm.batches import (
    BATCH_BYTES,
    Columns,
    Texts,
    to_list_array,
    map_batches,
    map_cogroups,
    map_groups,
)
from tallyhouse.llm.corpus import to_unique_documents
from tallyhouse.llm.hashing import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    factorize,
    search_sorted,
    mix64,
    ranges,
    run_start_mask,
    unique_counts,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.workspace import (
    materialize,
    materialize_in_turn,
    eager_shuffle_cleanup,
)

_LEVELS = 64
_END = np.uint64(1)
# The lowest bits of an n-gram key encode its order.
_ORDER_BITS = np.uint64(7)
_SHARD_BYTES = 8 * 2**20
# Every bundle (hash bucket of documents) looks up the most frequent n-grams, so cap the number of
# bundles that a single task serves.
_MAX_ASKERS = 2**20
# N-grams take more disk space than their source text, so shuffle them in at least this many passes.
_MIN_TURNS = 3
# Each entry sets four bits in one 64-bit cell, giving a false positive rate of about 1%.
_BITS_PER_ENTRY = 12
_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)
_BIT_PAIRS = (_BIT[:, None] | _BIT).ravel()
# A context with this count gets half of its order's interpolation weight.
_CONTEXT_PRIOR = 50
_ANSWERS = "bundle int, shard int, levels binary"
# ``others`` holds the document's words that are not in the broadcast vocabulary.
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double, others array<long>"


@dataclasses.dataclass(frozen=True)
class Smoothing:
    """Parameters for converting levels to probabilities. Arrays have one row per n-gram order."""

    tokens: int
    vocabulary: int
    # The mean count of the n-grams at each level.
    counts: np.ndarray
    # The fraction of n-gram occurrences that repeat an earlier one, as in Witten-Bell smoothing.
    weights: np.ndarray

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed unigram probabilities for the given token counts."""
        return (counts + 1) / (self.tokens + self.vocabulary + 1)

    def probabilities(self, levels: np.ndarray, doc_starts: np.ndarray) -> np.ndarray:
        """Interpolate each token's probability from the levels of the n-grams ending at it.

        Tokens at ``doc_starts`` begin a document, so their only context is the start marker.
        """
        counts = self.counts[0][levels[0]]
        probs = self.word_probabilities(counts)
        for order in range(1, len(levels)):
            context_counts = np.roll(counts, 1)
            if order > 1:
                context_counts[doc_starts] = 0
            counts = np.minimum(
                self.counts[order][levels[order]], np.minimum(context_counts, counts)
            )
            scale = self.weights[order] / (context_counts + _CONTEXT_PRIOR)
            probs = scale * counts + (1 - scale * context_counts) * probs
        return probs


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``pages`` materializes each shard's filter and exact word counts."""

    pages: DataFrame
    shards: int
    smoothing: Smoothing


@dataclasses.dataclass(frozen=True)
class _BloomFilter:
    """Pages starting at shard ``first``; page ``n`` is ``cells[bounds[n]:bounds[n + 1]]``."""

    cells: np.ndarray
    bounds: np.ndarray
    first: int
    shards: int

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Count consecutive successful probes for each key. Keys outside these pages get 0."""
        levels = np.zeros(len(keys), np.uint8)
        page_idx = parcels.assign_shards(keys, self.shards) - self.first
        active_idx = np.flatnonzero((page_idx >= 0) & (page_idx < len(self.bounds) - 1))
        page_sizes = np.diff(self.bounds).astype(np.uint64)
        for level in range(1, _LEVELS):
            if not len(active_idx):
                break
            active_pages = page_idx[active_idx]
            cell_idx, masks = _probe_positions(
                keys[active_idx], level, page_sizes[active_pages]
            )
            active_idx = active_idx[
                self.cells[self.bounds[active_pages] + cell_idx] & masks == masks
            ]
            levels[active_idx] = level
        return levels


def train_language_model(
    docs: DataFrame, order: int = 3, min_count: int = 1
) -> LanguageModel:
    """Count n-grams of up to ``order`` tokens in all documents and insert them into a Bloom filter.

    Text is split on whitespace, ASCII letters are lowercased, and each document gets one end
    marker. All unigrams are inserted, and by default so are all longer n-grams; raising
    ``min_count`` prunes longer n-grams below that count. Null or empty text yields a single end
    marker, and empty input yields a model with an empty vocabulary. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored.
    """
    if not 1 <= order <= _ORDER_BITS or min_count < 1:
        raise ValueError(
            f"order must lie between 1 and {_ORDER_BITS}, and min_count be positive."
        )
    texts = to_unique_documents(docs).select("text")
    num_shards = parcels.shard_count(texts, "text", _SHARD_BYTES)

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        ngrams = _iter_ngram_keys(*_hash_tokens(batch), order)
        keys, counts = unique_counts(
            np.concatenate([keys[is_valid] for keys, is_valid in ngrams])
        )
        yield parcels.serialize_entries(
            parcels.assign_shards(keys, num_shards), keys, counts
        )

    pages = map_groups(
        map_batches(
            texts, count_ngrams, parcels.PARCEL_SCHEMA, batch_bytes=2 * BATCH_BYTES
        ),
        "shard",
        lambda shard: _build_page(shard, min_count),
        "shard int, cells binary, words array<struct<word: long, count: long>>, "
        "census array<struct<slot: int, grams: long, occurrences: long>>",
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        pages = materialize(pages, "language-model")
    return LanguageModel(pages, num_shards, _compute_smoothing(pages, order))


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    filter_bytes: int = 2**25,
    common_words: int = 2**20,
    bundle_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score each document with the model and with an exact add-one unigram baseline.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the log10
    probabilities ``base_score`` and ``score``. Nulls, empty text and duplicate ids are handled as
    in training.

    The three size limits do not affect the result. A filter of at most ``filter_bytes`` is
    broadcast; a larger one is queried by bundles of documents of about ``bundle_bytes`` each. Exact
    counts are broadcast for at most ``common_words`` words; counts for rarer words are joined in.
    """
    texts = to_unique_documents(docs).select("doc_id", "text")
    can_broadcast = (
        model.pages.agg(F.sum(length("cells"))).first()[0] or 0
    ) <= filter_bytes
    common_vocab, rare_vocab = _split_vocabulary(
        model.pages.select(inline("words")), common_words
    )
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        (_load_filter(model) if can_broadcast else None, *common_vocab)
    )

    score_fn = functools.partial(_score_batch, broadcast_model, model.smoothing)
    if can_broadcast:
        scored = map_batches(texts, score_fn, _SCORES)
    else:
        num_bundles = parcels.shard_count(texts, "text", bundle_bytes)
        bundle_id = pmod(xxhash64("doc_id"), lit(num_bundles)).cast("int")
        bundled_docs = texts.withColumn("bundle", bundle_id)
        responses = _query_stored_pages(bundled_docs, model, num_bundles, bundle_bytes)
        scored = map_cogroups(bundled_docs, responses, ["bundle"], score_fn, _SCORES)
    with eager_shuffle_cleanup(spark):
        scored = materialize(scored, "scores")

    unmatched_words = scored.select("doc_id", explode("others").alias("word"))
    adjustments = skew_join(unmatched_words, rare_vocab, ["word"], "doc_id").groupBy(
        "doc_id"
    )
    adjustments = adjustments.agg(
        count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("gain")
    )
    return scored.join(adjustments, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("known", lit(0))).alias("n_known"),
        (col("base_score") + coalesce("gain", lit(0))).alias("base_score"),
        "score",
    )


def _hash_tokens(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's token hashes and the token count of each document."""
    words = Texts.of(batch["text"]).lowered().words()
    return np.insert(words.hashes(), words.bounds[1:], _END), np.diff(words.bounds) + 1


def _iter_ngram_keys(
    tokens: np.ndarray, doc_lengths: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the key of the n-gram ending at each token and a validity mask.

    An n-gram is valid if it lies within one document. The previous document's end marker serves as
    each document's start marker.
    """
    positions = ranges(0, doc_lengths)
    keys = tokens & ~_ORDER_BITS
    yield keys, positions >= 0
    for context_len in range(1, order):
        # Higher-order n-grams are only looked up in the filter, so 56 hash bits are enough.
        keys = mix64(np.roll(keys, 1) * GOLDEN_GAMMA + tokens) << 8 | np.uint64(
            context_len
        )
        yield keys, positions >= context_len - 1


def _probe_positions(
    keys: np.ndarray, level: int, num_cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's cell index within its page and its bit mask at the given level."""
    hashes = mix64(keys + np.uint64(level * int(GOLDEN_GAMMA) % 2**64))
    signed_hashes = hashes.view(np.int64)
    masks = _BIT_PAIRS[signed_hashes & 4095] | _BIT_PAIRS[(signed_hashes >> 12) & 4095]
    return (((hashes >> 32) * num_cells) >> 32).view(np.int64), masks


def _build_page(shard: pa.Table, min_count: int) -> Columns:
    """Aggregate one shard's counts and return its filter page, word counts and level histogram."""
    keys, counts = parcels.deserialize_entries(shard, 1)
    is_run_start = run_start_mask(keys)
    keys = keys[is_run_start]
    counts = np.add.reduceat(counts, np.flatnonzero(is_run_start))
    orders = (keys & _ORDER_BITS).astype(np.int16)
    is_unigram = orders == 0
    levels = np.frexp(np.where(is_unigram, counts, counts // min_count))[1].astype(
        np.int16
    )

    cells = np.zeros(levels.sum() * _BITS_PER_ENTRY // 64 + 1, "<u8")
    active_idx = np.flatnonzero(levels)
    for level in range(1, levels.max() + 1):
        np.bitwise_or.at(
            cells, *_probe_positions(keys[active_idx], level, np.uint64(len(cells)))
        )
        active_idx = active_idx[levels[active_idx] > level]

    bins = orders * _LEVELS + levels
    ngram_counts = np.bincount(bins)
    occurrences = np.bincount(bins, counts).astype(np.int64)
    word_counts = _to_single_row_list(
        word=keys[is_unigram].view(np.int64), count=counts[is_unigram]
    )
    histogram = _to_single_row_list(
        slot=np.arange(len(ngram_counts)), grams=ngram_counts, occurrences=occurrences
    )
    return [shard["shard"][0].as_py()], [cells.tobytes()], word_counts, histogram


def _to_single_row_list(**fields: np.ndarray) -> pa.ListArray:
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(entries, np.array([0, len(entries)]))


def _compute_smoothing(pages: DataFrame, order: int) -> Smoothing:
    histogram = (
        pages.select(inline("census")).groupBy("slot").sum("grams", "occurrences")
    )
    ngram_counts, occurrences = np.zeros((2, order, _LEVELS), np.int64)
    for bin_idx, num_distinct, total in histogram.collect():
        ngram_counts.flat[bin_idx], occurrences.flat[bin_idx] = num_distinct, total
    mean_counts = occurrences / np.maximum(ngram_counts, 1)
    mean_counts[:, 0] = 0
    totals = occurrences.sum(axis=1)
    return Smoothing(
        tokens=int(totals[0]),
        vocabulary=int(ngram_counts[0].sum()),
        # An empty level is only reachable through a false positive from the level below.
        counts=np.maximum.accumulate(mean_counts, axis=1),
        weights=(totals - ngram_counts.sum(axis=1)) / np.maximum(totals, 1),
    )


def _load_filter(model: LanguageModel) -> _BloomFilter:
    """Collect all pages into one array without holding a second copy in memory."""
    page_sizes = dict(
        model.pages.select("shard", expr("length(cells) div 8")).collect()
    )
    offsets = lengths_to_offsets(
        [page_sizes.get(shard, 1) for shard in range(model.shards)]
    )
    cells = np.zeros(offsets[-1], "<u8")
    for page_idx, page_bytes in model.pages.select("shard", "cells").toLocalIterator():
        cells[offsets[page_idx] : offsets[page_idx + 1]] = np.frombuffer(
            page_bytes, "<u8"
        )
    return _BloomFilter(cells, offsets, 0, model.shards)


def _distinct_ngram_keys(
    tokens: np.ndarray, doc_lengths: np.ndarray, order: int
) -> np.ndarray:
    """Return the distinct n-gram keys in ascending order."""
    keys = np.concatenate(
        [
            keys[is_valid]
            for keys, is_valid in _iter_ngram_keys(tokens, doc_lengths, order)
        ]
    )
    keys.sort()
    return keys[run_start_mask(keys)]


def _query_stored_pages(
    bundled_docs: DataFrame, model: LanguageModel, num_bundles: int, bundle_bytes: int
) -> DataFrame:
    """Look up each bundle's n-grams and materialize the compressed ``levels`` per bundle and shard.

    Keys are range-partitioned into shards, so levels concatenated in shard order line up with the
    output of :func:`_distinct_ngram_keys`.
    """
    num_shards = model.shards
    order = len(model.smoothing.weights)

    def build_requests(texts: pa.Table) -> Columns:
        keys = _distinct_ngram_keys(*_hash_tokens(texts), order)
        shard_ids, payloads = parcels.serialize_entries(
            parcels.assign_shards(keys, num_shards), keys
        )
        return np.full(len(shard_ids), texts["bundle"][0].as_py()), shard_ids, payloads

    def probe_page(page: pa.Table, requests: pa.Table) -> Iterator[Columns]:
        if not len(requests):
            return
        shard_id = requests["shard"][0].as_py()
        cells = np.frombuffer(
            page["cells"][0].as_py() if len(page) else bytes(8), "<u8"
        )
        bloom_filter = _BloomFilter(
            cells, lengths_to_offsets([len(cells)]), shard_id, num_shards
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        requested_keys = (
            parcels.deserialize_entries(requests.slice(i, 1), 0)[0]
            for i in range(len(requests))
        )
        levels = [compress(bloom_filter.levels(keys).data) for keys in requested_keys]
        yield requests["bundle"].to_numpy(), requests["shard"].to_numpy(), levels

    # Query in multiple passes so a page never receives more n-grams at once than it was built from.
    bundles_per_pass = min(-(-num_shards * _SHARD_BYTES // bundle_bytes), _MAX_ASKERS)
    num_passes = max(-(-num_bundles // bundles_per_pass), _MIN_TURNS)
    pages = model.pages.select("shard", "cells")
    responses = []
    for pass_idx in range(num_passes):
        pass_docs = bundled_docs.filter(col("bundle") % num_passes == pass_idx)
        requests = map_groups(
            pass_docs, "bundle", build_requests, f"bundle int, {parcels.PARCEL_SCHEMA}"
        )
        responses.append(map_cogroups(pages, requests, ["shard"], probe_page, _ANSWERS))
    return materialize_in_turn(responses, "levels")


def _split_vocabulary(
    words: DataFrame, max_common: int
) -> tuple[list[np.ndarray], DataFrame]:
    """Split words into up to ``max_common`` frequent ones (sorted keys and counts) and the rest."""
    count_bin = floor(4 * log2("count"))
    histogram = sorted(words.groupBy(count_bin).count().collect(), reverse=True)
    cutoff_idx = np.searchsorted(
        np.cumsum([size for _, size in histogram]), max_common, "right"
    )
    is_common = count_bin > (
        histogram[cutoff_idx][0] if cutoff_idx < len(histogram) else -1
    )
    common_vocab = words.filter(is_common).toArrow()
    keys = common_vocab["word"].to_numpy().view(np.uint64)
    sort_idx = np.argsort(keys)
    # Append a sentinel count of 0 for words that are not found.
    return [
        keys[sort_idx],
        np.append(common_vocab["count"].to_numpy()[sort_idx], 0),
    ], words.filter(~is_common)


def _lookup_levels(
    lookup_fn: Callable[[np.ndarray], np.ndarray],
    tokens: np.ndarray,
    doc_lengths: np.ndarray,
    order: int,
) -> np.ndarray:
    """Return the level of the n-gram ending at each token, with one row per order."""
    levels = np.zeros((order, len(tokens)), np.uint8)
    for n, (keys, is_candidate) in enumerate(
        _iter_ngram_keys(tokens, doc_lengths, order)
    ):
        if n:
            # An n-gram can only occur if both its prefix and suffix (n-1)-grams do.
            is_candidate &= (levels[n - 1] > 0) & np.roll(levels[n - 1] > 0, 1)
        unique_keys, inverse = factorize(keys[is_candidate])
        levels[n, is_candidate] = lookup_fn(unique_keys)[inverse]
    return levels


def _levels_from_responses(
    answers: pa.Table, tokens: np.ndarray, doc_lengths: np.ndarray, order: int
) -> np.ndarray:
    """Run :func:`_lookup_levels` against the page lookup responses for these tokens."""
    requested_keys = _distinct_ngram_keys(tokens, doc_lengths, order)
    buffers = map(zstandard.decompress, answers.sort_by("shard")["levels"].to_pylist())
    levels = np.frombuffer(b"".join(buffers), np.uint8)
    return _lookup_levels(
        lambda keys: levels[np.searchsorted(requested_keys, keys)],
        tokens,
        doc_lengths,
        order,
    )


def _score_batch(
    shared: Broadcast,
    smoothing: Smoothing,
    batch: pa.RecordBatch | pa.Table,
    answers: pa.Table | None = None,
) -> Iterator[Columns]:
    """Score a batch using the broadcast filter, or the lookup responses in ``answers`` if given."""
    bloom_filter, common_keys, common_counts = shared.value
    tokens, doc_lengths = _hash_tokens(batch)
    order = len(smoothing.weights)
    if answers is None:
        levels = _lookup_levels(bloom_filter.levels, tokens, doc_lengths, order)
    else:
        levels = _levels_from_responses(answers, tokens, doc_lengths, order)
    word_keys = tokens & ~_ORDER_BITS
    unique_keys, inverse = factorize(word_keys)
    counts = common_counts[search_sorted(common_keys, unique_keys)][inverse]

    doc_starts = lengths_to_offsets(doc_lengths)[:-1]
    num_known = np.add.reduceat(counts > 0, doc_starts)
    base_score = np.add.reduceat(
        np.log10(smoothing.word_probabilities(counts)), doc_starts
    )
    score = np.add.reduceat(
        np.log10(smoothing.probabilities(levels, doc_starts)), doc_starts
    )
    unmatched_words = to_list_array(
        word_keys[counts == 0].view(np.int64),
        lengths_to_offsets(doc_lengths - num_known),
    )
    yield batch[
        "doc_id"
    ].to_numpy(), doc_lengths, num_known, base_score, score, unmatched_words
