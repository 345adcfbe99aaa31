"""Helpers for arrays of half-open ``[start, end)`` text spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from tallyhouse.tuning import add_optimization_barrier


def merge_spans(spans_df: DataFrame, keys: list[str], *extra_aggs: Column) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per key.

    ``extra_aggs`` are additional aggregates. ``keys`` must identify a single text or part of one.
    """
    bounds_df = spans_df.groupBy(*keys).agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
        *extra_aggs,
    )
    # With starts and ends sorted independently, a gap occurs where a start exceeds the prior end.
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > get("ends", i - 1))
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(get("starts", i + 1) > end, lit(True))
    )
    merged = zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    return add_optimization_barrier(
        add_optimization_barrier(bounds_df)
        .withColumn("spans", merged)
        .drop("starts", "ends")
    )


def spans_or_empty(column: str) -> Column:
    """Return the spans in ``column``, replacing null with an empty array."""
    return coalesce(column, array().cast("array<struct<start: bigint, end: bigint>>"))


def total_span_length(column: str) -> Column:
    """Return the total length of the spans in ``column``, which must not overlap."""
    return aggregate(
        column, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
