"""Sorting and top-k selection. Ties are broken by ascending key, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, xxhash64

from tallyhouse.functions.columns import ColumnLike, to_column, columns
from tallyhouse.functions.numbers import total
from tallyhouse.operators.aggregates import group_sum


def sort_by_measure(
    df: DataFrame, measure: str, keys: Sequence[str], ascending: bool = False
) -> DataFrame:
    """Sort by ``measure``, breaking ties by ``keys``."""
    measure_order = to_column(measure).asc() if ascending else to_column(measure).desc()
    return df.orderBy(measure_order, *columns(keys))


def head(
    df: DataFrame, n: int = 5, order_by: Sequence[ColumnLike] | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` (default: all columns, left to right)."""
    return df.orderBy(*columns(order_by or df.columns)).limit(n)


def top_k(df: DataFrame, keys: Sequence[str], measure: str, k: int = 3) -> DataFrame:
    """Return the ``k`` groups with the largest sum of ``measure``."""
    return sort_by_measure(group_sum(df, keys, measure), measure, keys).limit(k)


def bottom_k(df: DataFrame, keys: Sequence[str], measure: str, k: int = 3) -> DataFrame:
    """Return the ``k`` groups with the smallest sum of ``measure``."""
    return sort_by_measure(
        group_sum(df, keys, measure), measure, keys, ascending=True
    ).limit(k)


def rank_slice_sum(
    df: DataFrame, keys: Sequence[str], measure: str, start: int, stop: int
) -> DataFrame:
    """Sum ``measure`` over the groups ranked in ``[start, stop)``, where the largest has rank 0."""
    ranked = top_k(df, keys, measure, stop).offset(start)
    return ranked.agg(total(measure).alias(measure))


def top_per_group(
    df: DataFrame, keys: Sequence[ColumnLike], order_by: Sequence[ColumnLike], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position`` column.

    For ``k`` up to 1000, Spark applies the limit within each task before the shuffle, so large
    groups do not cause skew.
    """
    window = Window.partitionBy(*columns(keys)).orderBy(*columns(order_by))
    return df.withColumn("position", row_number().over(window)).filter(
        col("position") <= k
    )


def sample_per_group(
    df: DataFrame, key: str, id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per key uniformly at random, adding the group size as stratum_rows.

    Rows are selected by a seeded hash of their unique id, so the sample is independent of
    partitioning and row order.
    """
    sample_hash = xxhash64(lit(seed), to_column(id_col))
    sampled = top_per_group(df, [key], [sample_hash, id_col], size)
    sizes = df.groupBy(to_column(key).alias("_stratum")).agg(
        count("*").alias("stratum_rows")
    )
    with_sizes = sampled.join(sizes, to_column(key).eqNullSafe(col("_stratum")))
    return with_sizes.select(*columns(df.columns), "stratum_rows")
