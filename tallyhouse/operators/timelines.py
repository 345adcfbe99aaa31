"""Rolling sums, sessionization and gap handling over seconds, days or sequential ids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bitwise_not,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    inline,
    lag,
    lead,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import ColumnLike, to_column, columns
from tallyhouse.operators import scans
from tallyhouse.sources.workspace import materialize

_WIDTHS_PER_BLOCK = 24
_WORD_BITS = 64


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: int,
    sums: Mapping[str, ColumnLike],
) -> DataFrame:
    """Add rolling sums per key over the interval ``(time_col - width, time_col]``.

    The timeline is partitioned into blocks, and rows near the end of a block are replicated into
    the next. With one input row per key and time, a window partition holds at most ``25 * width``
    rows, even for hot keys. Each sum is the difference of two running sums, so its cost does not
    grow with the width.
    """
    time = to_column(time_col)
    block_size = width * _WIDTHS_PER_BLOCK
    source_block = floor(time / block_size)
    replicated = df.withColumn(
        "_block",
        explode(sequence(source_block, floor((time + width - 1) / block_size))),
    )
    window = Window.partitionBy(*columns(keys), "_block").orderBy(time)
    cumulative = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    expired = window.rangeBetween(Window.unboundedPreceding, -width)
    with_sums = replicated.withColumns(
        {
            name: F.sum(to_column(v)).over(cumulative)
            - zeroifnull(F.sum(to_column(v)).over(expired))
            for name, v in sums.items()
        }
    )
    return with_sums.filter(col("_block") == source_block).drop("_block")


def label_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: int
) -> DataFrame:
    """Sessionize rows per key, adding the start time of each row's run as ``run_start``.

    A run ends at a gap greater than ``max_gap``. No such gap fits in a time bucket of that width,
    so only one row per bucket is sorted. The bucket count is bounded by the time span, regardless
    of row volume.
    """
    bucketed = df.withColumn("_slot", floor(to_column(time_col) / max_gap))
    buckets = bucketed.groupBy(*columns(keys), "_slot").agg(
        F.min(to_column(time_col)).alias("_first"),
        F.max(to_column(time_col)).alias("_last"),
    )
    window = Window.partitionBy(*columns(keys)).orderBy("_slot")
    is_same_run = col("_first") - lag("_last").over(window) <= max_gap
    starts = buckets.withColumn(
        "_start", when(is_same_run, None).otherwise(col("_first"))
    )
    runs = starts.select(
        *columns(keys), "_slot", F.max("_start").over(window).alias("run_start")
    )
    return bucketed.join(runs, [*keys, "_slot"]).drop("_slot")


def fill_calendar(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Add the days missing between each key's first and last date, with 0 in all other columns."""
    day = to_column(date_col)
    next_date = lead(day).over(Window.partitionBy(*columns(keys)).orderBy(day))
    spans = df.withColumn("_until", coalesce(date_sub(next_date, 1), day))
    days = spans.withColumn(
        "_extra", explode(sequence(lit(0), datediff("_until", day)))
    )
    measures = [name for name in df.columns if name not in (*keys, date_col)]
    return days.select(
        *columns(keys),
        date_add(day, col("_extra")).alias(date_col),
        *[
            when(col("_extra") == 0, to_column(m)).otherwise(0).alias(m)
            for m in measures
        ],
    )


def missing_ranges(df: DataFrame, id_col: str) -> DataFrame:
    """Return the ranges of missing integers between the minimum and maximum id.

    Columns: gap_start, gap_end and missing_ids. Ids are packed into bitmaps before the shuffle, and
    only the endpoints of islands (runs of consecutive ids) are sorted.
    """
    ids = df.select(to_column(id_col).cast("bigint").alias("id")).dropna()
    bitmaps = ids.groupBy(col("id").bitwiseAND(-_WORD_BITS).alias("base")).agg(
        expr(f"bit_or(shiftleft(1L, int(id & {_WORD_BITS - 1})))").alias("bits")
    )
    starts = _ids_not_in_bitmap(shiftleft("bits", 1)).alias("first")
    ends = _ids_not_in_bitmap(shiftrightunsigned("bits", 1)).alias("last")
    islands = materialize(bitmaps.select(inline(arrays_zip(starts, ends))), "stretches")
    ordered = scans.scan_in_order(
        islands, [], ["first"], {"end": scans.previous_value("last")}
    )
    return ordered.filter(col("end") + 1 < col("first")).select(
        (col("end") + 1).alias("gap_start"),
        (col("first") - 1).alias("gap_end"),
        (col("first") - 1 - col("end")).alias("missing_ids"),
    )


def _ids_not_in_bitmap(mask: Column) -> Column:
    """Return the ids in a bitmap word whose bit is not set in ``mask``."""
    boundary_bits = col("bits").bitwiseAND(bitwise_not(mask))
    offsets = sequence(lit(0), lit(_WORD_BITS - 1))
    boundary_offsets = F.filter(
        offsets, lambda offset: bit_get(boundary_bits, offset) == 1
    )
    return transform(boundary_offsets, lambda offset: col("base") + offset)
