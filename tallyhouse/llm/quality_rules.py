"""Rule-based quality filtering: drop non-prose lines, then check how much text was removed.

All rules run as Spark expressions in a single pass over each row, without a shuffle.
"""

import dataclasses
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import to_document_rows
from tallyhouse.tuning import add_optimization_barrier

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = r"[#*$%&|<>!?~^{}\\]"
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_MENU_SEPARATOR_PATTERN = r"\s[|»›•·>/]\s"
_REPEAT_NGRAM_SIZE = 5

# Common link and button labels on web pages.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Common boilerplate phrases on web pages.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclasses.dataclass(frozen=True)
class QualityRules:
    """Settings for the line-level and document-level quality rules."""

    # Punctuation: the line has no sentence ending, or noise such as # and ! exceeds this fraction.
    max_noise: float = 0.15
    # Navigation: the line matches a label, or has three or more entries up to this average length.
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    menu_entry_chars: int = 30
    # Boilerplate: a line of at most this length contains one of the phrases.
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_chars: int = 200
    # A document fails if more than this fraction of its characters (excluding newlines) is removed.
    max_loss: float = 0.4
    # It also fails if it is too short or too repetitive, regardless of the line rules.
    min_words: int = 10
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove failing lines from each document and flag whether it passes the quality rules.

    Returns ``doc_id``, the cleaned ``text``, the input row as ``record``, and:

    * input metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
      that duplicate an earlier line) and ``n_repeat_words`` (words covered by duplicate 5-grams);
    * cleaning metrics: ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines``,
      with each line counted under the first rule it fails, and ``lost`` (the fraction removed);
    * the flags ``base_failed`` (too short or too repetitive) and ``kept``.

    Blank lines are preserved. Null or empty text has zero counts and ``kept`` set to false. Every
    row produces a result, including duplicates and rows without an id. Other columns are only
    passed through in ``record``.
    """
    df = _precompute_arrays(
        to_document_rows(docs),
        words=regexp_extract_all("text", lit(_WORD_PATTERN), 0),
        lines=split("text", "\n"),
    )
    df = _precompute_arrays(
        df,
        faults=transform("lines", lambda line: _first_failed_rule(line, rules)),
        worded=F.filter("lines", lambda line: line.rlike(_WORD_PATTERN)),
        runs=_sorted_ngrams(),
    )
    df = _precompute_arrays(
        df,
        sound=F.filter("lines", lambda _, i: get("faults", i).isNull()),
        repeats=_duplicate_ngram_starts(),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": _count_characters("words"),
        "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("worded") - size(array_distinct("worded")),
        "n_repeat_words": _count_duplicate_ngram_words(),
        "n_navigation_lines": _count_failing_lines("navigation"),
        "n_boilerplate_lines": _count_failing_lines("boilerplate"),
        "n_punctuation_lines": _count_failing_lines("punctuation"),
    }
    removed_fraction = coalesce(
        1 - try_divide(_count_characters("sound"), _count_characters("lines")), lit(0.0)
    )
    metrics_df = df.select(
        "doc_id",
        array_join("sound", "\n").alias("text"),
        "record",
        *[count.cast("long").alias(name) for name, count in counts.items()],
        removed_fraction.alias("lost"),
    )
    num_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * num_words
    base_failed = (num_words < rules.min_words) | is_repetitive
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("lost") <= rules.max_loss),
    }
    return add_optimization_barrier(metrics_df).withColumns(flags)


def _precompute_arrays(df: DataFrame, **columns: Column) -> DataFrame:
    """Add array columns behind an optimization barrier so they are not recomputed per element."""
    return add_optimization_barrier(df.withColumns(columns))


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes all of them."""
    length = F.length(line)
    num_entries = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)) + 1
    is_menu = (num_entries >= 3) & (length <= num_entries * rules.menu_entry_chars)
    is_label = line.rlike(
        rf"(?i)^\W*+{_build_alternation(rules.navigation_labels)}\W*+$"
    )
    is_boilerplate = line.rlike(
        rf"(?i)\b{_build_alternation(rules.boilerplate_phrases)}\b"
    )
    num_noise_chars = regexp_count(line, lit(_NOISE_PATTERN))
    is_noisy = num_noise_chars > greatest(length * rules.max_noise, lit(1))
    return (
        when(~line.rlike(_WORD_PATTERN), None)
        .when(((length <= rules.menu_entry_chars) & is_label) | is_menu, "navigation")
        .when((length <= rules.boilerplate_chars) & is_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def _build_alternation(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _count_failing_lines(rule: str) -> Column:
    return size(F.filter("faults", lambda failed_rule: failed_rule == rule))


def _count_characters(array_column: str) -> Column:
    return F.length(array_join(array_column, ""))


def _sorted_ngrams() -> Column:
    """Return sorted word 5-grams with their starts, or an empty array if all hashes are unique."""
    num_ngrams = size("words") - _REPEAT_NGRAM_SIZE + 1
    starts = sequence(lit(0), num_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [get("words", start + offset) for offset in range(_REPEAT_NGRAM_SIZE)]

    def to_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("run"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    may_repeat = (num_ngrams > 1) & (size(array_distinct(hashes)) < num_ngrams)
    return when(may_repeat, sort_array(transform(starts, to_struct))).otherwise(array())


def _duplicate_ngram_starts() -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        return (ngram.run == get("runs", i - 1).run) | (
            ngram.run == get("runs", i + 1).run
        )

    return sort_array(F.filter("runs", is_duplicate).start)


def _count_duplicate_ngram_words() -> Column:
    """Count the words covered by duplicate n-grams, counting overlaps once."""
    ngram_size = lit(_REPEAT_NGRAM_SIZE)
    increments = transform(
        "repeats", lambda start, i: least(start - get("repeats", i - 1), ngram_size)
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
