"""Expressions for splitting delimited strings and normalizing text."""

import functools
import re
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    char_length,
    coalesce,
    get,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    split,
    split_part,
    substr,
    substring_index,
    translate,
    upper,
    when,
)

from tallyhouse.functions.columns import ColumnLike, to_column, quote_identifier
from tallyhouse.functions.matching import MatchKeyFn, exact

_NTH_TOKEN_SQL = """nth_token(text STRING, delimiter STRING, n INT)
RETURNS STRING
DETERMINISTIC
COMMENT 'The nth delimited piece of a text, counted from 1, without leading spaces'
RETURN CASE
    WHEN text IS NULL OR delimiter IS NULL OR n IS NULL THEN NULL
    WHEN n < 1 OR delimiter = '' THEN ''
    ELSE ltrim(split_part(text, delimiter, n))
END
"""
# Combining diacritical marks and invisible Unicode format characters.
_ACCENTS_AND_INVISIBLES = r"[\p{InCombiningDiacriticalMarks}\p{Cf}]"


def register_functions(spark: SparkSession) -> None:
    """Register :func:`nth_token` as a temporary SQL function, replacing any existing definition."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {_NTH_TOKEN_SQL}")


def register_permanent_functions(spark: SparkSession, database: str) -> None:
    """Register :func:`nth_token` in a database, so later sessions on the catalog can call it."""
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {quote_identifier(database)}.{_NTH_TOKEN_SQL}"
    )


def nth_token(text: ColumnLike, delimiter: str | Column, n: int | Column) -> Column:
    """Split on a literal delimiter and return the nth token (1-based), without leading spaces.

    Returns null if any argument is null, and ``''`` if ``n`` is out of range or the delimiter is
    empty.
    """
    text, n = to_column(text), lit(n)
    if isinstance(delimiter, str):
        # With a constant delimiter, avoid split_part, which compiles a pattern for every row.
        token = coalesce(get(split(text, re.escape(delimiter)), n - 1), lit(""))
    else:
        token = split_part(text, delimiter, n)
    delimiter = lit(delimiter)
    return (
        when(text.isNull() | delimiter.isNull() | n.isNull(), None)
        .when((n < 1) | (delimiter == ""), "")
        .otherwise(ltrim(token))
    )


def delimiter_count(text: ColumnLike, delimiter: str) -> Column:
    """Count the occurrences of a literal, non-empty delimiter."""
    text = to_column(text)
    removed_length = char_length(text) - char_length(replace(text, lit(delimiter)))
    return (removed_length / len(delimiter)).cast("int")


def inner_text(text: ColumnLike, delimiter: str) -> Column:
    """Return the text between the first and last delimiters, or null if there are fewer than two."""
    text = to_column(text)
    prefix_length = char_length(substring_index(text, delimiter, 1)) + len(delimiter)
    suffix_length = char_length(substring_index(text, delimiter, -1)) + len(delimiter)
    inner = substr(
        text, prefix_length + 1, char_length(text) - prefix_length - suffix_length
    )
    return when(delimiter_count(text, delimiter) >= 2, inner)


def empty_to_null(text: ColumnLike) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    text = to_column(text)
    return when(octet_length(text) > 0, text)


def recode_values(
    text: ColumnLike, mapping: Mapping[str, str], match: MatchKeyFn = exact
) -> Column:
    """Replace values that match a key in ``mapping``, leaving other values unchanged."""
    if not mapping:
        return to_column(text)
    keys = array(*[match(lit(old_value)) for old_value in mapping])
    position = array_position(keys, match(text)).cast("int")
    return coalesce(get(lit(list(mapping.values())), position - 1), to_column(text))


def plain_capitals(text: ColumnLike) -> Column:
    """Convert text to uppercase and strip accents.

    Intended for display and parsing. To compare strings, use a match key function.
    """
    uppercased = upper(to_column(text))
    unaccented = translate(
        regexp_replace(uppercased, _ACCENTS_AND_INVISIBLES, ""),
        *_build_accent_translation(),
    )
    return when(
        octet_length(uppercased) == char_length(uppercased), uppercased
    ).otherwise(unaccented)


@functools.cache
def _build_accent_translation() -> tuple[str, str]:
    """Build ``translate`` arguments mapping accented or full-width uppercase to NFKD base forms."""
    base_by_char = {}
    for char in map(chr, [*range(0xA0, 0x2100), *range(0xFF01, 0xFF5F)]):
        base = re.sub(
            "[\u0300-\u036f]", "", unicodedata.normalize("NFKD", char)
        ).upper()
        if (
            char == char.upper() != base
            and len(base) == 1
            and base.isspace() == char.isspace()
        ):
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())
