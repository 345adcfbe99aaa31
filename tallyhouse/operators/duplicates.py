"""Duplicate detection and deduplication by key. Null keys are treated as equal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, struct
from pyspark.sql.types import StringType

from tallyhouse.functions.columns import ColumnLike, columns
from tallyhouse.functions.matching import MatchKeyFn, exact
from tallyhouse.operators import scans
from tallyhouse.operators.aggregates import aggregate_high_cardinality


def with_match_keys(
    df: DataFrame, keys: Sequence[str], match: MatchKeyFn
) -> tuple[DataFrame, list[str]]:
    """Add match keys for the string ``keys`` and return the DataFrame and its grouping columns."""
    match_cols, group_cols = {}, []
    for i, key in enumerate(keys):
        if match is not exact and isinstance(df.schema[key].dataType, StringType):
            match_cols[f"_key_{i}"] = match(key)
            key = f"_key_{i}"
        group_cols.append(key)
    # Sorting by the other keys first avoids most string comparisons, which can be expensive.
    return df.withColumns(match_cols), sorted(
        group_cols, key=lambda name: name in match_cols
    )


def dedupe_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    match: MatchKeyFn = exact,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``.

    Spark also applies the window group limit before the shuffle, so each task emits at most one
    row per key regardless of the number of duplicates.
    """
    keyed_df, group_cols = with_match_keys(df, keys, match)
    window = Window.partitionBy(*columns(group_cols)).orderBy(*columns(order_by))
    ranked_df = keyed_df.withColumn("_number", row_number().over(window))
    return ranked_df.filter(col("_number") == 1).select(columns(df.columns))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    match: MatchKeyFn = exact,
) -> DataFrame:
    """Add ``row_num``, the 1-based row number within each key."""
    keyed_df, group_cols = with_match_keys(df, keys, match)
    ranked_df = scans.scan_in_order(
        keyed_df, group_cols, order_by, {"row_num": scans.row_number()}
    )
    return ranked_df.select(*columns(df.columns), "row_num")


def find_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    match: MatchKeyFn = exact,
) -> DataFrame:
    """Return the duplicate rows that :func:`dedupe_keep_first` removes.

    Adds ``row_num``, ``group_size`` and ``kept``, a struct of the retained row's non-key columns.
    """
    keyed_df, group_cols = with_match_keys(df, keys, match)
    non_key_struct = struct(*columns(name for name in df.columns if name not in keys))
    scan_cols = {
        "row_num": scans.row_number(),
        "group_size": scans.group_sum(lit(1)),
        "kept": scans.first_value(non_key_struct),
    }
    ranked_df = scans.scan_in_order(keyed_df, group_cols, order_by, scan_cols)
    return ranked_df.filter(col("row_num") > 1).select(*columns(df.columns), *scan_cols)


def count_row_occurrences(df: DataFrame, output_col: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return aggregate_high_cardinality(df, df.columns, count("*").alias(output_col))
