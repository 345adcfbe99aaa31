"""Exact search for strings within an edit distance of one or two, without comparing all pairs.

Two strings that differ by one inserted, deleted or substituted code point share the prefix and
suffix around that position, so masking a span gives a blocking key. Wide spans prune most strings
cheaply; only spans whose key is shared with another string are then checked position by position.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_overlap,
    ceil,
    char_length,
    col,
    concat,
    count,
    explode,
    flatten,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    reverse,
    right,
    sequence,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import to_column, columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.workspace import materialize


def assign_one_edit_groups(
    df: DataFrame, text_col: str, promising: Column | None = None
) -> DataFrame:
    """Explode rows of distinct strings into one row per ``edit_group``.

    Any two strings in a group are exactly one edit apart, so group size is bounded by the alphabet,
    and every such pair shares a group. ``promising`` is an aggregate predicate, such as "the
    weights differ", used to prune candidate sets that contain no relevant pair.
    """
    text_length = char_length(to_column(text_col))
    # _size is the length of the longer string in a pair; the spans partition that length.
    with_sizes = df.withColumn("_size", explode(array(text_length, text_length + 1)))
    size, start = col("_size"), col("_start")
    width = ceil(sqrt(size)).cast("int")
    end = least(start + width, size)
    spans = (
        with_sizes.filter(size > 0)
        .withColumn("_start", explode(sequence(lit(0), size - 1, width)))
        .withColumn("_span", xxhash64(size, _mask_substring(text_col, start, end)))
    )
    shared_spans = (
        spans.groupBy("_span")
        .agg((count("*") > 1 if promising is None else promising).alias("_shared"))
        .filter("_shared")
    )
    shared_spans = materialize(shared_spans.select("_span"), "spans")
    positions = lookup_join(spans, shared_spans, ["_span"], text_col).withColumn(
        "_spot", explode(sequence(start, end - 1))
    )
    group_key = _mask_substring(text_col, col("_spot"), col("_spot") + 1)
    return positions.select(*columns(df.columns), group_key.alias("edit_group"))


def suggest_corrections(df: DataFrame, text_col: str, count_col: str) -> DataFrame:
    """Return the distinct strings that are one edit away from a more frequent string.

    Adds suggestion and suggestion_count for the most frequent match, breaking ties by the smallest
    string.
    """
    frequency = to_column(count_col)
    grouped = assign_one_edit_groups(
        df, text_col, promising=F.min(frequency) < F.max(frequency)
    )
    sort_key = struct((-frequency).alias("rank"), to_column(text_col).alias("text"))
    with_best = grouped.withColumn(
        "_best", F.min(sort_key).over(Window.partitionBy("edit_group"))
    )
    correctable = with_best.filter(-col("_best.rank") > frequency)
    suggestions = correctable.groupBy(*columns(df.columns)).agg(
        F.min("_best").alias("_best")
    )
    return suggestions.select(
        *columns(df.columns),
        col("_best.text").alias("suggestion"),
        (-col("_best.rank")).alias("suggestion_count"),
    )


def deletion_keys(text_col: str) -> Column:
    """Return every variant of the string with up to two code points deleted.

    Strings within :func:`two_edit_distance` share a key. The number of keys is quadratic in the
    string length.
    """

    def generate_deletions(text: Column) -> Column:
        length = char_length(text)
        positions = sequence(lit(0), length)
        return transform(
            positions, lambda i: concat(left(text, i), substr(text, i + 2))
        )

    return array_distinct(
        flatten(transform(generate_deletions(to_column(text_col)), generate_deletions))
    )


def two_edit_distance(left_col: str, right_col: str) -> Column:
    """Return the Damerau-Levenshtein distance between two columns, or null if it exceeds two."""
    a, b = to_column(left_col), to_column(right_col)
    distance = least(
        levenshtein(a, b),
        1
        + array_min(
            transform(
                _adjacent_transpositions(a), lambda variant: levenshtein(variant, b)
            )
        ),
        1
        + array_min(
            transform(
                _adjacent_transpositions(b), lambda variant: levenshtein(a, variant)
            )
        ),
        when(
            arrays_overlap(_adjacent_transpositions(a), _adjacent_transpositions(b)), 2
        ),
    )
    return when(distance <= 2, distance)


def _adjacent_transpositions(text: Column) -> Column:
    def transpose_at(i: Column) -> Column:
        pair = reverse(substr(text, i + 1, lit(2)))
        return concat(left(text, i), pair, substr(text, i + 3))

    return transform(
        sequence(lit(0), greatest(char_length(text) - 2, lit(0))), transpose_at
    )


def _mask_substring(text_col: str, start: Column, end: Column) -> Column:
    prefix = left(to_column(text_col), start)
    suffix = right(to_column(text_col), col("_size") - end)
    return struct(prefix.alias("before"), suffix.alias("after"))
