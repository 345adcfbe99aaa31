"""Grouped counts and sums.

:func:`group_count` follows SQL semantics and keeps the null group. The others follow pandas
semantics: rows with a missing key are dropped, NaN counts as missing, and an empty sum is 0.
"""

import functools
import operator
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_distinct, desc

from tallyhouse.functions.columns import ColumnLike, to_column, columns
from tallyhouse.functions.matching import MatchKeyFn, exact
from tallyhouse.functions.numbers import nan_to_null, safe_divide, total
from tallyhouse.operators.joins import MAX_HOT_KEYS, group_fingerprint
from tallyhouse.sources.tables import create_small_table
from tallyhouse.tuning import estimate_frequent_rows, is_small, repartition_by_row_count

_FEW_ROWS = 250_000
_HOT_ROWS = 20_000


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*agg_exprs)`` in bounded memory for high-cardinality keys.

    Spark runs a partial aggregation before the shuffle, so each task would hold every key in its
    input files. To avoid this, rows are first repartitioned by key, with the number of partitions
    scaled to the row count. Hot keys skip the repartition to avoid skew. ``df`` is scanned more
    than once.
    """

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*columns(keys)).agg(*agg_exprs)

    # Spark can group by map columns but cannot hash them.
    if (
        is_small(df, _FEW_ROWS)
        or "map<" in df.select(columns(keys)).schema.simpleString()
    ):
        return aggregate(df)
    row_count = df.count()
    fingerprint = group_fingerprint(df, keys)
    hot_keys_df = estimate_frequent_rows(
        df.select(fingerprint.alias("_tag")), _HOT_ROWS, MAX_HOT_KEYS
    )
    hot_keys = [tuple(row) for row in hot_keys_df.collect()]
    if not hot_keys:
        return aggregate(repartition_by_row_count(df, row_count, *columns(keys)))

    lookup_df = broadcast(
        create_small_table(df.sparkSession, hot_keys, hot_keys_df.schema)
    )
    hot_df, non_hot_df = (
        df.join(lookup_df, fingerprint == F.col("_tag"), how)
        for how in ("left_semi", "left_anti")
    )
    return aggregate(
        repartition_by_row_count(non_hot_df, row_count, *columns(keys))
    ).union(aggregate(hot_df))


def group_count(
    df: DataFrame, key: ColumnLike, count_col: str, match: MatchKeyFn = exact
) -> DataFrame:
    """Count non-null ``count_col`` values, grouped by a column or aliased expression.

    Keys that are equal under ``match`` form one group, labelled with the minimum original value.
    """
    counts_df = df.groupBy(to_column(key)).agg(
        count(to_column(count_col)).alias("count")
    )
    if match is exact:
        return counts_df
    key_name = counts_df.columns[0]
    return (
        counts_df.groupBy(match(key_name).alias("_key"))
        .agg(F.min(to_column(key_name)).alias(key_name), F.sum("count").alias("count"))
        .drop("_key")
    )


def value_counts(df: DataFrame, col: str, dropna: bool = True) -> DataFrame:
    """Count rows per value, most frequent first."""
    return (
        _group_by_keys(df, [col], dropna).count().orderBy(desc("count"), to_column(col))
    )


def group_sum(
    df: DataFrame, keys: Sequence[str], measure: str, dropna: bool = True
) -> DataFrame:
    """Sum ``measure`` for each observed combination of keys."""
    return _group_by_keys(df, keys, dropna).agg(
        total(_nan_to_null_by_name(df, measure)).alias(measure)
    )


def group_nunique(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Return the exact distinct count of ``col`` per group."""
    return _group_by_keys(df, keys).agg(
        count_distinct(_nan_to_null_by_name(df, col)).alias(col)
    )


def avg_order_value(
    df: DataFrame,
    amount: str,
    order_id: str,
    denominator: Literal["max_id", "distinct"] = "max_id",
) -> DataFrame:
    """Divide total revenue by the maximum order ID or by the number of distinct orders.

    ``max_id`` avoids a shuffle, but is only correct if the IDs are consecutive and start at 1.
    """
    count_orders = {"max_id": F.max, "distinct": count_distinct}[denominator]
    average = safe_divide(
        total(_nan_to_null_by_name(df, amount)),
        count_orders(_nan_to_null_by_name(df, order_id)),
    )
    return df.agg(average.alias("avg_order_value"))


def period_summary(
    df: DataFrame, period_cols: Sequence[str], order_id: str, quantity: str, amount: str
) -> DataFrame:
    """Compute distinct orders, total_quantity, total_price and avg_order_value per period."""
    summary_df = _group_by_keys(df, period_cols).agg(
        count_distinct(_nan_to_null_by_name(df, order_id)).alias("orders"),
        total(_nan_to_null_by_name(df, quantity)).alias("total_quantity"),
        total(_nan_to_null_by_name(df, amount)).alias("total_price"),
    )
    return summary_df.withColumn(
        "avg_order_value", safe_divide("total_price", "orders")
    )


def filter_by_label(
    df: DataFrame, key_cols: Sequence[str], substring: str
) -> DataFrame:
    """Keep rows where any key column, cast to string, contains ``substring``."""
    conditions = (to_column(key).cast("string").contains(substring) for key in key_cols)
    return df.filter(functools.reduce(operator.or_, conditions))


def _nan_to_null_by_name(df: DataFrame, name: str) -> Column:
    return nan_to_null(df.schema[name])


def _group_by_keys(
    df: DataFrame, keys: Sequence[str], dropna: bool = True
) -> GroupedData:
    if dropna:
        for key in keys:
            df = df.filter(_nan_to_null_by_name(df, key).isNotNull())
    return df.groupBy(*[_nan_to_null_by_name(df, key).alias(key) for key in keys])
