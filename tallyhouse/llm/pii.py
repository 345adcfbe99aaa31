"""Finding personal data: by pattern where its form is fixed, and by a trained tagger elsewhere.

The tagger is a conditional random field over the *shapes* of words, such as ``Xx`` or ``ddd-dddd``,
and over a few cue words. Each line is one chain.
"""

import dataclasses
import itertools
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    sign,
    struct,
    substr,
    when,
    xxhash64,
)

from tallyhouse.llm import crf
from tallyhouse.llm.batches import Texts, WordBatch, map_batches
from tallyhouse.llm.corpus import to_document_rows, select_with_record
from tallyhouse.llm.hashing import factorize, run_start_mask, hash_slices
from tallyhouse.llm.pii_patterns import (
    PATTERN_KINDS,
    PREFILTER_PATTERN,
    Span,
    is_valid_match,
    find_pattern_spans,
)

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

# Words that introduce PII or are part of it. For these, the word itself is a feature.
CUE_WORDS = (
    "account",
    "ave",
    "avenue",
    "born",
    "call",
    "card",
    "dr",
    "fax",
    "key",
    "lane",
    "miss",
    "mr",
    "mrs",
    "ms",
    "name",
    "password",
    "phone",
    "prof",
    "road",
    "secret",
    "ssn",
    "street",
    "tel",
    "token",
)

_NON_ASCII = bytes(range(128, 256))
_SHAPE_TRANSLATION = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + _NON_ASCII,
    b"X" * 26 + b"x" * 26 + b"d" * 10 + b"x" * len(_NON_ASCII),
)
_TRAILING_PUNCTUATION = b".,;:!?"
_IS_TRAILING_PUNCTUATION = np.isin(np.arange(256), list(_TRAILING_PUNCTUATION))
# Relative positions of the tokens in each token's context window.
_CONTEXT_OFFSETS = (-1, 0, 1)


@dataclasses.dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. Label 0 is non-PII text, and label ``n`` is ``kinds[n - 1]``."""

    kinds: tuple[str, ...]
    features: dict[tuple, int]
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: Texts) -> dict[int, list[Span]]:
        """Return the predicted spans by text index, omitting texts with no tagged tokens."""
        tokens = _TokenFeatures(texts)
        chains = crf.Chains.of(tokens.line_lengths)
        contexts, context_ids = tokens.looks()
        # Features not seen in training map to the trailing column of zeros.
        weights = np.pad(self.weights, ((0, 0), (0, 1)))
        scores = sum(
            weights[:, tokens.feature_numbers(offset, self._number)].sum(axis=2)[
                :, types
            ]
            for offset, types in zip(_CONTEXT_OFFSETS, contexts, strict=True)
        )
        labels = crf.viterbi(
            chains, scores.take(context_ids[chains.tokens], axis=1), self.transitions
        )
        return tokens.spans(labels, self.kinds)

    def _number(self, feature: tuple) -> int:
        return self.features.get(feature, -1)


def train_tagger(
    labelled_df: DataFrame, max_rows: int = 5_000, max_bytes: int = 2_000
) -> Tagger:
    """Train a tagger on a DataFrame of ``text`` and its labelled ``spans`` of any kind.

    Collects up to ``max_rows`` examples to the driver, sampled by hash from texts of at most
    ``max_bytes``. Null texts and incomplete spans are ignored, and null ``spans`` are treated as
    empty. With no training examples, the tagger predicts no spans.
    """
    eligible_df = select_with_record(labelled_df, "text", "spans").filter(
        octet_length("text") <= max_bytes
    )
    sample = (
        eligible_df.drop("record")
        .orderBy(xxhash64("text", "spans"))
        .limit(max_rows)
        .toArrow()
    )
    texts = Texts.of(sample["text"])
    labelled_spans = [
        (text_index, Span(span["kind"], span["start"], span["end"]))
        for text_index, spans in enumerate(sample["spans"].to_pylist())
        for span in spans or []
        if span and None not in span.values()
    ]
    kinds = tuple(sorted({span.kind for _, span in labelled_spans}))
    tokens = _TokenFeatures(texts)
    labels = np.zeros(len(tokens.words.starts), np.int64)
    for text_index, span in labelled_spans:
        labels[tokens.inside(text_index, span)] = kinds.index(span.kind) + 1
    if not labels.any():
        return Tagger(
            (), {}, np.zeros((1, 0), np.float32), np.zeros((1, 1), np.float32)
        )

    feature_ids: dict[tuple, int] = {}
    contexts, context_ids = tokens.looks()
    features = [
        tokens.feature_numbers(
            offset, lambda key: feature_ids.setdefault(key, len(feature_ids))
        )[types]
        for offset, types in zip(_CONTEXT_OFFSETS, contexts, strict=True)
    ]
    weights, transitions = crf.fit(
        np.hstack(features)[context_ids], labels, tokens.line_lengths
    )
    weights = np.pad(weights, ((0, 0), (0, len(feature_ids) - weights.shape[1])))
    return Tagger(kinds, feature_ids, weights, transitions)


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id``, ``pattern_spans`` and ``spans`` for each row, with code point offsets.

    ``spans`` holds the pattern matches plus any tagger spans that do not overlap them and pass
    validation for their kind. Both arrays are sorted by kind (pattern kinds first), then by start.

    Null or empty text has no spans, and empty input returns no rows. Every row produces a result,
    including duplicates and rows without an id. Other columns are ignored.
    """

    def detect_spans(batch: pa.RecordBatch):
        pattern_spans: list[list[Span]] = [[] for _ in range(len(batch))]
        for i in np.flatnonzero(
            pc.match_substring_regex(batch["text"], PREFILTER_PATTERN)
        ):
            pattern_spans[i] = find_pattern_spans(batch["text"][i].as_py())
        all_spans = list(pattern_spans)
        for i, tagger_spans in tagger.tag(Texts.of(batch["text"])).items():
            all_spans[i] = _combine_spans(
                batch["text"][i].as_py(), pattern_spans[i], tagger_spans
            )
        yield batch["doc_id"], pattern_spans, all_spans

    texts_df = to_document_rows(docs).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    return map_batches(
        texts_df,
        detect_spans,
        f"doc_id long, pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets, merging overlapping spans."""
    sorted_spans = array_sort(spans, lambda a, b: sign(a.start - b.start).cast("int"))

    def make_state(redacted: Column, position: Column) -> Column:
        return struct(redacted.alias("done"), position.cast("long").alias("position"))

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = text.substr(acc.position + 1, span.start - acc.position)
        extended = concat(acc.done, gap_text, lit("["), span.kind, lit("]"))
        redacted = when(span.start >= acc.position, extended).otherwise(acc.done)
        return make_state(redacted, greatest(acc.position, span.end))

    def append_remainder(acc: Column) -> Column:
        return concat(acc.done, substr(text, acc.position + 1))

    return aggregate(
        sorted_spans, make_state(lit(""), lit(0)), redact_span, append_remainder
    )


def _combine_spans(
    text: str, pattern_spans: list[Span], tagger_spans: list[Span]
) -> list[Span]:
    is_covered = np.zeros(max((span.end for span in pattern_spans), default=0), bool)
    for span in pattern_spans:
        is_covered[span.start : span.end] = True
    extra_spans = [
        Span(kind, start, end)
        for kind, start, end in tagger_spans
        if not is_covered[start:end].any() and is_valid_match(kind, text[start:end])
    ]
    ranks = {kind: rank for rank, kind in enumerate(PATTERN_KINDS)}
    return sorted(
        pattern_spans + extra_spans,
        key=lambda span: (ranks.get(span.kind, len(ranks)), span),
    )


class _TokenFeatures:
    """CRF features for the tokens in a batch. A token's *type* is its shape and cue word id."""

    def __init__(self, texts: Texts):
        self._texts = texts
        self.words = words = texts.words()
        data = np.frombuffer(texts.data, np.uint8)
        line_ends = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
        lengths = np.diff(line_ends, prepend=0)
        self.line_lengths = lengths[lengths > 0]
        self._line_ends = line_ends[lengths > 0]

        shapes = _word_shapes(texts)
        cues = _cue_word_ids(words)
        keys, self._types = factorize(shapes.hashes() + cues.astype(np.uint64))
        examples = np.empty(len(keys), np.int64)
        examples[self._types] = np.arange(len(self._types))
        type_features = map(
            _extract_features, shapes.spelled(examples), cues[examples].tolist()
        )
        # The last type is a sentinel for line boundaries.
        self._descriptions = [*type_features, _extract_features(b"", 0)]

    def looks(self) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Return the distinct contexts (one type array per offset) and each token's context id."""
        dims = (len(self._descriptions),) * 3
        prev_types = np.roll(self._types, 1)
        next_types = np.roll(self._types, -1)
        prev_types[self._line_ends - self.line_lengths] = next_types[
            self._line_ends - 1
        ] = (dims[0] - 1)
        contexts, context_ids = factorize(
            np.ravel_multi_index((prev_types, self._types, next_types), dims)
        )
        return np.unravel_index(contexts, dims), context_ids

    def feature_numbers(
        self, offset: int, get_id: Callable[[tuple], int]
    ) -> np.ndarray:
        """Return the feature ids each type contributes at ``offset`` in the context window."""
        return np.array(
            [
                [get_id((offset, *feature)) for feature in row]
                for row in self._descriptions
            ]
        )

    def inside(self, text_index: int, span: Span) -> slice:
        """Return the slice of tokens that overlap ``span`` in the text at ``text_index``."""
        low, high = self._texts.offsets[text_index : text_index + 2]
        text = self._texts.data[low:high].decode()
        start, end = (low + len(text[:position].encode()) for position in span[1:])
        words = self.words
        return slice(
            words.ends.searchsorted(start, "right"), words.starts.searchsorted(end)
        )

    def spans(
        self, labels: np.ndarray, kinds: tuple[str, ...]
    ) -> dict[int, list[Span]]:
        """Convert each run of one PII label within a line to a span, minus trailing punctuation."""
        is_run_start = run_start_mask(labels)
        is_run_start[self._line_ends[:-1]] = True
        first_tokens = np.flatnonzero(is_run_start & (labels > 0))
        last_tokens = np.flatnonzero(np.roll(is_run_start, -1) & (labels > 0))
        text_indices = np.searchsorted(self.words.bounds, first_tokens, "right") - 1
        data, spans_by_text = self._texts.data, {}
        for i, first, last in zip(
            text_indices.tolist(), first_tokens, last_tokens, strict=True
        ):
            if i not in spans_by_text:
                spans_by_text[i], byte_pos, char_pos = [], self._texts.offsets[i], 0
            start = self.words.starts[first]
            end = self.words.ends[last]
            byte_pos, char_pos = start, char_pos + len(data[byte_pos:start].decode())
            if length := len(data[start:end].rstrip(_TRAILING_PUNCTUATION).decode()):
                spans_by_text[i].append(
                    Span(kinds[labels[first] - 1], char_pos, char_pos + length)
                )
        return spans_by_text


def _word_shapes(texts: Texts) -> WordBatch:
    """Return each word's shape, with one symbol per digit and per run of same-case letters."""
    symbols = np.frombuffer(texts.data.translate(_SHAPE_TRANSLATION), np.uint8)
    is_letter = (symbols | 32) == ord("x")
    shapes = symbols.compress(run_start_mask(symbols) | ~is_letter).tobytes()
    return Texts(shapes, np.array([0, len(shapes)])).words()


def _cue_word_ids(words: WordBatch) -> np.ndarray:
    """Return each word's 1-based index in ``CUE_WORDS``, or 0 if it is not a cue word.

    Matching ignores case and one trailing punctuation mark.
    """
    has_punctuation = _IS_TRAILING_PUNCTUATION[
        np.frombuffer(words.data, np.uint8)[words.ends - 1]
    ]
    hashes = hash_slices(words.data.lower(), words.starts, words.ends - has_punctuation)
    cue_hashes = pa.array(Texts.of(pa.array(CUE_WORDS)).words().hashes())
    return pc.index_in(hashes, cue_hashes).fill_null(-1).to_numpy() + 1


def _extract_features(shape: bytes, cue: int) -> tuple[tuple, ...]:
    """Return the CRF features for a token type."""
    stripped = shape.rstrip(_TRAILING_PUNCTUATION)
    short_shape = bytes(symbol for symbol, _ in itertools.groupby(stripped))
    return (
        ("shape", stripped),
        ("outline", short_shape),
        ("symbols", bytes(sorted(set(stripped)))),
        ("start", short_shape[:2]),
        ("closing", shape[len(stripped) :][:1]),
        ("digits", min(stripped.count(b"d"), 20)),
        ("changes", min(len(short_shape) // 2, 6)),
        ("cue", cue),
    )
