"""Window calculations over ordered groups of any size.

A standard window processes each group in a single task. This module range-partitions large groups,
scans each range independently, and propagates results between ranges using one summary row each.
"""

import functools
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    last,
    lit,
    nvl,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyhouse.functions.columns import ColumnLike, to_column, columns
from tallyhouse.operators.joins import group_fingerprint, hot_groups, is_small
from tallyhouse.sources.tables import create_small_table
from tallyhouse.sources.workspace import materialize

WINDOW_ROWS = 100_000

_ALL = (Window.unboundedPreceding, Window.unboundedFollowing)
_SO_FAR = (Window.unboundedPreceding, Window.currentRow)
_BEFORE = (Window.unboundedPreceding, -1)
_NEXT = (1, 1)

_first_non_null = functools.partial(first, ignorenulls=True)
_last_non_null = functools.partial(last, ignorenulls=True)


class Scan(NamedTuple):
    """A window aggregate that can be computed across range partitions.

    ``fold(value)`` is evaluated over the ``rows`` frame within a range and over the ``ranges``
    frame across the group's ranges. ``combine`` merges the two results.
    """

    value: Column
    fold: Callable[[Column], Column]
    rows: tuple[int, int]
    ranges: tuple[int, int]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the aggregate within a single window partition."""
        return self.fold(self.value).over(window.rowsBetween(*self.rows))


def running_sum(value: ColumnLike) -> Scan:
    """Return a scan for the cumulative sum of a non-null value, including the current row."""
    return Scan(
        to_column(value),
        F.sum,
        _SO_FAR,
        _BEFORE,
        lambda local, carry: local + zeroifnull(carry),
    )


def row_number() -> Scan:
    """Return a scan for the 1-based row number, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: ColumnLike) -> Scan:
    """Return a scan for the sum over the whole group."""
    return Scan(
        to_column(value), F.sum, _ALL, _ALL, lambda local, group_total: group_total
    )


def first_value(value: ColumnLike) -> Scan:
    """Return a scan for the first non-null value up to and including the current row."""
    return Scan(
        to_column(value),
        _first_non_null,
        _SO_FAR,
        _BEFORE,
        lambda local, carry: nvl(carry, local),
    )


def previous_value(value: ColumnLike) -> Scan:
    """Return a scan for the last non-null value before the current row."""
    return Scan(to_column(value), _last_non_null, _BEFORE, _BEFORE, coalesce)


def next_value(value: ColumnLike) -> Scan:
    """Return a scan for the next row's ``value``, which must be non-null."""
    return Scan(to_column(value), _first_non_null, _NEXT, _NEXT, coalesce)


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    scans: Mapping[str, Scan],
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Add one column per scan, evaluated in order within each group.

    ``order_by`` must have no ties. If ``keys`` is empty, all rows form one group. Groups of up to
    ``window_rows`` rows use a standard window. ``df`` is read more than once, so materialize it
    first if it is expensive to compute.
    """
    order = columns(order_by)
    window = Window.partitionBy(*columns(keys)).orderBy(*order)
    window_exprs = {name: scan.over(window) for name, scan in scans.items()}
    if not keys:
        return _scan_range_partitions(df, [], order, scans)
    if is_small(df, window_rows):
        return df.withColumns(window_exprs)

    hot_keys = hot_groups(df, keys, window_rows).select("_tag")
    fingerprints = [tuple(row) for row in hot_keys.collect()]
    if not fingerprints:
        return df.withColumns(window_exprs)

    hot_key_lookup = broadcast(
        create_small_table(df.sparkSession, fingerprints, hot_keys.schema)
    )
    tagged = df.join(hot_key_lookup, group_fingerprint(df, keys) == col("_tag"), "left")
    small_groups = tagged.filter("_tag IS NULL").drop("_tag").withColumns(window_exprs)
    large_groups = tagged.filter("_tag IS NOT NULL").drop("_tag")
    return small_groups.unionByName(
        _scan_range_partitions(large_groups, columns(keys), order, scans)
    )


def _scan_range_partitions(
    df: DataFrame,
    keys: list[ColumnLike],
    order: list[ColumnLike],
    scans: Mapping[str, Scan],
) -> DataFrame:
    local_window = Window.partitionBy("_range", *keys).orderBy(*order)
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    local_results = materialize(
        partitioned.select(
            "*",
            (F.row_number().over(local_window) == 1).alias("_opens_range"),
            *[
                scan.over(local_window).alias(f"_own_{i}")
                for i, scan in enumerate(scans.values())
            ],
            *[
                scan._replace(rows=_ALL).over(local_window).alias(f"_whole_{i}")
                for i, scan in enumerate(scans.values())
            ],
        ),
        "ranges",
    ).withColumn("_place", struct("_range", *keys))

    # Ranges follow the key order, so this has at most one row per range plus one per hot key.
    cross_range_window = Window.partitionBy(*keys).orderBy("_range")
    carry_values = local_results.filter("_opens_range").select(
        "_place",
        *[
            scan.fold(col(f"_whole_{i}"))
            .over(cross_range_window.rowsBetween(*scan.ranges))
            .alias(f"_carried_{i}")
            for i, scan in enumerate(scans.values())
        ],
    )
    return local_results.join(broadcast(carry_values), "_place").select(
        *columns(df.columns),
        *[
            scan.combine(col(f"_own_{i}"), col(f"_carried_{i}")).alias(name)
            for i, (name, scan) in enumerate(scans.items())
        ],
    )
