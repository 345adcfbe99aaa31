"""Range search on two integer axes for each row's lower-id neighbours within its group.

Small groups are compared pairwise. That would take quadratic time for large groups, so they use a
multi-level grid with cells of 1, 2, 4, ... units per axis. Any search box is the disjoint union of
a few such cells, and a running count ordered by id within each cell gives the exact result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    call_function,
    char_length,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import to_column, columns
from tallyhouse.operators import scans
from tallyhouse.operators.joins import FAN_OUT_SLICE_ROWS, skew_join
from tallyhouse.sources.workspace import materialize
from tallyhouse.tuning import repartition_across_cores

SMALL_GROUP_ROWS = 256


class Axis(NamedTuple):
    """A row's coordinate on one axis and the inclusive bounds of its search range."""

    value: Column
    low: Column
    high: Column


def find_earlier_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    x: Axis,
    y: Axis,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Return the id, match_id and match_count of each row that has lower-id neighbours.

    ``match_id`` is the lowest neighbour id, and x_gap and y_gap are the distances to that row.
    Rows with a null key never match.
    """
    points = df.select(
        *columns(keys),
        to_column(id_col).alias("id"),
        _axis_struct(x, "x"),
        _axis_struct(y, "y"),
    )
    groups = (
        points.groupBy(*columns(keys))
        .agg(
            F.min("id").alias("group"),
            count("*").alias("size"),
            F.max(col("x.stop") - col("x.start")).alias("x_width"),
            F.max(col("y.stop") - col("y.start")).alias("y_width"),
        )
        .filter(col("size") > 1)
    )
    members = materialize(
        skew_join(points, groups, keys, "id").drop(*keys), "neighbours"
    )
    members = members.withColumn(
        "point", struct("id", col("x.value").alias("x"), col("y.value").alias("y"))
    )
    is_small = col("size") <= small_group_rows
    matches = _match_pairwise(members.filter(is_small))
    if not members.filter(~is_small).isEmpty():
        matches = matches.unionByName(_match_by_grid(members.filter(~is_small)))
    return matches.filter(col("match_count") > 0).select(
        col("point.id").alias(id_col),
        col("lowest.id").alias("match_id"),
        col("match_count").cast("bigint"),
        F.abs(col("point.x") - col("lowest.x")).alias("x_gap"),
        F.abs(col("point.y") - col("lowest.y")).alias("y_gap"),
    )


def _axis_struct(axis: Axis, name: str) -> Column:
    value, low, high = (bound.cast("bigint") for bound in axis)
    return struct(
        value.alias("value"), low.alias("start"), (high + 1).alias("stop")
    ).alias(name)


def _match_pairwise(members: DataFrame) -> DataFrame:
    def is_in_range(axis: str, other: Column) -> Column:
        return (other[axis] >= col(f"{axis}.start")) & (
            other[axis] < col(f"{axis}.stop")
        )

    window = (
        Window.partitionBy("group")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_candidates = members.withColumn("earlier", collect_list("point").over(window))
    neighbours = F.filter(
        "earlier", lambda other: is_in_range("x", other) & is_in_range("y", other)
    )
    matches = with_candidates.select("point", array_min(neighbours), size(neighbours))
    return matches.toDF("point", "lowest", "match_count")


def _match_by_grid(members: DataFrame) -> DataFrame:
    """Index each row in the cells containing it, then probe the cells covering its search box."""
    location_keys = ["group", "x", "y"]
    cell_keys = ["group", "x_cell", "y_cell"]
    # Large groups are mostly duplicates, so compute the cells once per distinct location.
    locations = members.groupBy(*location_keys, "x_width", "y_width").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    is_indexed = col("present")
    entries = repartition_across_cores(locations, *location_keys).withColumn(
        "present", explode(lit([True, False]))
    )
    for axis in ("x", "y"):
        cells = when(is_indexed, _cells_containing(axis)).otherwise(
            _cells_covering(axis)
        )
        entries = entries.withColumn(f"{axis}_cell", explode(cells))
    entries = materialize(entries, "cells")

    has_match = F.min(when(is_indexed, col("first_id"))) < F.max(
        when(~is_indexed, col("last_id"))
    )
    matched_cells = (
        entries.groupBy(*cell_keys).agg(has_match.alias("is_found")).filter("is_found")
    )
    matched_entries = skew_join(entries, matched_cells, cell_keys, "first_id").select(
        *cell_keys, "x", "y", is_indexed
    )
    cell_points = skew_join(
        members, matched_entries, location_keys, "id", slice_rows=FAN_OUT_SLICE_ROWS
    )
    running_counts = scans.scan_in_order(
        materialize(cell_points.select(*cell_keys, "point", is_indexed), "visits"),
        cell_keys,
        [col("point.id"), is_indexed],
        {
            "earlier": scans.running_sum(is_indexed.cast("int")),
            "lowest": scans.first_value(when(is_indexed, col("point"))),
        },
    )
    probes = running_counts.filter(~is_indexed).groupBy("point")
    return probes.agg(
        F.min("lowest").alias("lowest"), F.sum("earlier").alias("match_count")
    )


def _grid_levels(axis: str) -> Column:
    """Return the grid levels (log2 of cell size) needed to cover any search box in the group."""
    return sequence(lit(0), char_length(F.bin(f"{axis}_width")) - 1)


def _cell_id(level: Column, index: Column) -> Column:
    return index * 64 + level


def _cell_index(position: Column, level: Column) -> Column:
    return call_function("shiftright", position, level)


def _cells_containing(axis: str) -> Column:
    """Return the cell containing the row's value at each grid level."""
    value = col(f"{axis}.value")
    return transform(
        _grid_levels(axis), lambda level: _cell_id(level, _cell_index(value, level))
    )


def _cells_covering(axis: str) -> Column:
    """Return the largest cells that exactly cover the row's range, at most two per level."""

    def get_boundary_cells(level: Column) -> Column:
        first = -_cell_index(-col(f"{axis}.start"), level)
        last = _cell_index(col(f"{axis}.stop"), level) - 1
        return array(
            when((first <= last) & (first % 2 != 0), _cell_id(level, first)),
            when((first <= last) & (last % 2 == 0), _cell_id(level, last)),
        )

    return array_compact(flatten(transform(_grid_levels(axis), get_boundary_cells)))
