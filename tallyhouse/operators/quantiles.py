"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in a single task's memory. This module
counts the values first, then ranks them with a scan that splits large groups across tasks.
"""

import bisect
import collections
import itertools
import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    when,
    width_bucket,
    zeroifnull,
)

from tallyhouse.functions.columns import ColumnLike, inline_rows, to_column, columns
from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.operators import scans
from tallyhouse.sources.tables import create_small_table
from tallyhouse.sources.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
FIVE_NUMBERS = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}

# Bins per histogram, including the underflow and overflow bins that width_bucket adds.
_BINS = 512
# Target bins above this row count are split again. Any still oversized after the last split are
# ranked across tasks, which is more expensive but still exact.
_BIN_ROWS = 30_000
_MAX_SPLITS = 8
# Histogram bounds are clamped to this magnitude to avoid overflow in width_bucket.
_FARTHEST_END = 1e300


class _Bin(NamedTuple):
    """A histogram bin of column ``name``, covering ``low`` to ``high`` inclusive."""

    name: str
    low: float
    high: float
    rows: int = 0


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnLike,
    probabilities: Mapping[str, float],
    window_rows: int = scans.WINDOW_ROWS,
) -> DataFrame:
    """Return value_count, mean and one double column per probability for each group.

    Groups with only null values are omitted. Quantile ``p`` is interpolated linearly at position
    ``p * (n - 1)`` of the sorted values.
    """
    values = df.select(*columns(keys), to_column(value).alias("_value")).dropna(
        subset="_value"
    )
    counts = values.groupBy(*columns(keys), "_value").agg(count("*").alias("_count"))
    mean = F.sum(col("_value").cast("double") * col("_count")) / col("value_count")
    return _group_cumulative_counts(counts, keys, window_rows).agg(
        mean.alias("mean"), *_quantile_columns(probabilities)
    )


def column_quantiles(
    df: DataFrame,
    ranges: Mapping[str, tuple[float, float]],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles per column_name, given each column's min and max.

    A fixed-size histogram first locates the bins containing the target ranks. Oversized target bins
    are refined with further histograms, so they stay small as the table grows or when an outlier
    forces most values into one bin. Only values in target bins are shuffled; every other bin is
    represented by one summary row. NaN counts as null.
    """
    bins = _refine_bins(
        df, [_Bin(name, low, high) for name, (low, high) in ranges.items()]
    )
    target_bins = _select_quantile_bins(bins, probabilities.values())
    for _ in range(_MAX_SPLITS):
        oversized_bins = [b for b in target_bins if b.rows > _BIN_ROWS]
        if not oversized_bins:
            break
        bins = bins.difference(oversized_bins) | _refine_bins(df, oversized_bins)
        target_bins = _select_quantile_bins(bins, probabilities.values())

    summary_rows = [(b.name, b.low, b.rows) for b in bins.difference(target_bins)]
    schema = "column_name string, _value double, _count bigint"
    counts = create_small_table(df.sparkSession, summary_rows, schema)
    if target_bins:
        name = get(
            lit([b.name for b in target_bins]), (col("_bin") / _BINS).cast("int")
        )
        target_counts = _cells(df, target_bins).groupBy("_bin", "_value").count()
        counts = counts.union(target_counts.select(name, "_value", "count"))
    ranked = _group_cumulative_counts(counts, ["column_name"], scans.WINDOW_ROWS)
    return ranked.agg(*_quantile_columns(probabilities)).drop("value_count")


def _cells(df: DataFrame, bins: Sequence[_Bin]) -> DataFrame:
    """Return each ``_value`` in ``bins`` with its sub-bin id as ``_bin`` (``_BINS`` per bin)."""
    values = {}
    sub_bin_exprs = collections.defaultdict(list)
    for i, (name, low, high, _) in enumerate(bins):
        bounds = [
            lit(min(max(bound, -_FARTHEST_END), _FARTHEST_END)) for bound in (low, high)
        ]
        sub_bin = zeroifnull(width_bucket(to_column(name), *bounds, _BINS - 2))
        values[name] = nan_to_null(df.schema[name]).cast("double").alias(name)
        sub_bin_exprs[name].append(
            when(to_column(name).between(low, high), i * _BINS + sub_bin)
        )
    binned = [
        {"_bin": coalesce(*sub_bin_exprs[name]), "_value": to_column(name)}
        for name in values
    ]
    return df.select(*values.values()).select(inline_rows(binned)).dropna()


def _refine_bins(df: DataFrame, bins: Sequence[_Bin]) -> set[_Bin]:
    """Split ``bins`` into non-empty sub-bins in one pass."""
    histogram = (
        _cells(df, bins)
        .groupBy("_bin")
        .agg(F.min("_value"), F.max("_value"), count("*"))
    )
    return {
        _Bin(bins[bin_id // _BINS].name, *stats)
        for bin_id, *stats in histogram.collect()
    }


def _select_quantile_bins(
    bins: Iterable[_Bin], probabilities: Collection[float]
) -> list[_Bin]:
    """Return the bins with the values on either side of each quantile, except single-value bins."""
    target_bins = set()
    for _, group in itertools.groupby(sorted(bins), lambda b: b.name):
        column_bins = list(group)
        cumulative_counts = list(itertools.accumulate(b.rows for b in column_bins))
        positions = [
            probability * (cumulative_counts[-1] - 1) for probability in probabilities
        ]
        ranks = {*map(math.floor, positions), *map(math.ceil, positions)}
        target_bins |= {
            column_bins[bisect.bisect_right(cumulative_counts, rank)] for rank in ranks
        }
    return sorted(b for b in target_bins if b.low < b.high)


def _group_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], window_rows: int
) -> GroupedData:
    """Add inclusive cumulative counts and group totals to ``counts``, then group by ``keys``."""
    count_scans = {
        "_through": scans.running_sum("_count"),
        "value_count": scans.group_sum("_count"),
    }
    materialized = materialize(counts, "values")
    ranked = scans.scan_in_order(
        materialized, keys, ["_value"], count_scans, window_rows
    )
    return ranked.groupBy(*columns(keys), "value_count")


def _quantile_columns(probabilities: Mapping[str, float]) -> list[Column]:
    return [
        _interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]


def _interpolate_quantile(probability: float) -> Column:
    position = (col("value_count") - 1) * probability
    lower = _value_at(floor(position))
    upper = _value_at(ceil(position))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position % 1)
    )


def _value_at(index: Column) -> Column:
    return F.min(when(col("_through") > index, col("_value"))).cast("double")
