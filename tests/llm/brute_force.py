"""Brute-force reference implementations of the operators. ``docs`` maps document IDs to texts."""

import hashlib
import itertools
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return (text or "").encode().lower().decode()


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def runs(words, ngram_size):
    return [
        tuple(words[n : n + ngram_size]) for n in range(len(words) - ngram_size + 1)
    ]


def is_held_out(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 2


def chunk_documents(docs, tokenizer, chunk_size):
    """Yield (doc_id, chunk index, start offset, length, checksum) for each chunk of tokens."""
    for doc_id, text in docs.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for index, chunk in enumerate(itertools.batched(token_ids, chunk_size)):
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            yield doc_id, index, index * chunk_size, len(chunk), checksum


def find_pii_matches(text):
    """(kind, start, end) of the personal data with a fixed form."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(digits):
        weighted = [
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(digits))
        ]
        return sum(value // 10 + value % 10 for value in weighted) % 10 == 0

    detectors = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def remove_duplicate_substrings(docs, window_size):
    """Yield (doc_id, total bytes, bytes removed, spans removed, retained bytes' hash) per document."""
    seen = set()
    for doc_id, text in sorted(docs.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(data), sum(duplicate_mask), len(
            re.findall(b"\1+", duplicate_mask)
        ), sha256(retained_bytes)


def cluster_near_duplicates(docs, shingle_size, threshold):
    """Cluster documents into connected components by all-pairs Jaccard similarity.

    Return (doc_id, shingle count, smallest ID in the component, degree) for each document.
    """
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    shingles = {}
    for doc_id, text in docs.items():
        words = WORD_PATTERN.findall(lowered(text))
        shingles[doc_id] = (
            set(runs(words, min(shingle_size, len(words)))) if words else set()
        )
    components = {doc_id: {doc_id} for doc_id in docs}
    degrees = Counter()
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(shingles.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and denominator * overlap >= numerator * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            degrees.update([a, b])
            if components[a] is not components[b]:
                components.update(
                    dict.fromkeys(merged := components[a] | components[b], merged)
                )
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in docs
    ]


def compute_text_metrics(text):
    """Compute text quality metrics.

    Return counts of words, word characters, symbols, duplicate lines and words in repeated
    5-grams, followed by whether the text fails the word count or repetition check.
    """
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngram_counts = Counter(runs(words, 5))
    repeated_positions = {
        n + k
        for n, ngram in enumerate(runs(words, 5))
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def detect_contamination(docs, benchmark_items, ngram_size):
    """Yield (doc_id, word count, matched word positions, matched item IDs) for each document."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := ALPHANUMERIC_PATTERN.findall(lowered(text)):
            for ngram in runs(words, min(ngram_size, len(words))):
                ngram_index[ngram] |= {str(item_id)} if item_id is not None else set()
    indexed_sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in docs.items():
        words = ALPHANUMERIC_PATTERN.findall(lowered(text))
        matched_positions = set()
        matched_ids = set()
        for size in indexed_sizes:
            for start, ngram in enumerate(runs(words, size)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[ngram]
        yield doc_id, len(words), sorted(matched_positions), sorted(matched_ids)


def compute_unigram_scores(docs, training_texts):
    """Yield (doc_id, token count, known token count, add-one log probability) for each document."""

    def tokenize(text):
        return [*WORD_PATTERN.findall(lowered(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in docs.items():
        frequencies = [counts[token] for token in tokenize(text)]
        yield doc_id, len(frequencies), sum(map(bool, frequencies)), sum(
            math.log10((n + 1) / denominator) for n in frequencies
        )
