"""Approximate aggregates using fixed-size sketches, for tables too large to count exactly."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hll_sketch_agg, inline, when, xxhash64

from tallyhouse.functions.columns import ColumnLike, to_column

# 2**14 registers take about 8 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: ColumnLike) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    value = to_column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def frequent_values(df: DataFrame, col: str, min_support: float) -> DataFrame:
    """Return the heavy hitters in ``col``, with approx_count and the non-null total_count (N).

    Every value with at least ``min_support * N`` occurrences is reported, and none with fewer than
    half that. The count error is below ``min_support * N / 4``. Each task shuffles one sketch
    instead of its values.
    """
    # The sketch's error is at most 3.5 N / slots, and it keeps 4 slots for every 3 tracked values.
    max_items_tracked = math.ceil(11 / min_support)
    k = math.ceil(2 / min_support)
    values = df.select(to_column(col).alias("value")).dropna()
    summary = values.agg(
        expr(f"approx_top_k(value, {k}, {max_items_tracked})").alias("top"),
        count("*").alias("total_count"),
    )
    candidates = summary.select(inline("top"), "total_count").toDF(
        col, "approx_count", "total_count"
    )
    return candidates.filter(
        F.col("approx_count") >= 0.75 * min_support * F.col("total_count")
    )
