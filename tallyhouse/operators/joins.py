"""Join helpers that handle skewed join keys."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import ColumnLike, to_column, columns
from tallyhouse.tuning import is_small

# A key with more rows than this is hot and is split into salt buckets (slices) of about this size.
# Joins with a high fan-out need much smaller buckets.
SLICE_ROWS = 100_000
FAN_OUT_SLICE_ROWS = 500

MAX_HOT_KEYS = 4_096
MAX_SLICES = 4_096
MAX_BROADCAST_BYTES = 64 * 2**20


def group_fingerprint(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a compact fingerprint shared by all rows with equal keys. Collisions are rare."""
    schema = df.select(columns(keys)).schema
    key_cols = [
        to_column(field.name).cast(field.dataType).alias(field.name) for field in schema
    ]
    # Hashes operate on bytes, so strings that are equal under a collation could hash differently.
    return struct(*key_cols) if _is_collated(schema) else xxhash64(*key_cols)


def hot_groups(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Return the fingerprint (``_tag``) and size (``_rows``) of groups larger than ``min_rows``.

    Only the largest ``MAX_HOT_KEYS`` are returned, so the result can be broadcast. Any group
    excluded by this limit holds less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    uncollated_keys = [
        key for key in keys if not _is_collated(df.select(to_column(key)).schema)
    ]
    if 0 < len(uncollated_keys) < len(keys):
        # Collated strings need sort-based aggregation, so prefilter to rows whose other keys are hot.
        candidates_df = broadcast(
            hot_groups(df, uncollated_keys, min_rows).select("_tag").toDF("_suspect")
        )
        df = df.join(
            candidates_df,
            group_fingerprint(df, uncollated_keys) == col("_suspect"),
            "left_semi",
        )
    counts_df = df.groupBy(group_fingerprint(df, keys).alias("_tag")).agg(
        count("*").alias("_rows")
    )
    hot_keys_df = counts_df.filter(col("_rows") > min_rows)
    return hot_keys_df.orderBy(desc("_rows"), "_tag").limit(MAX_HOT_KEYS)


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: ColumnLike,
    how: str = "inner",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the keys that are hot in ``rows``.

    Each hot key is split into salt buckets by the hash of ``spread_by``, and its matching rows in
    ``other`` are replicated to every bucket. Adaptive query execution cannot do this when ``other``
    is aggregated on the join key, which is the usual case here. Detecting hot keys takes an extra
    pass over the key columns, which is skipped when all of ``rows`` would fit in one bucket.
    """
    if is_small(rows, slice_rows):
        return rows.join(other, list(on), how)
    fingerprint = group_fingerprint(rows, on)
    hot_keys_df = broadcast(hot_groups(rows, on, slice_rows))
    num_buckets = least(ceil(coalesce("_rows", lit(1)) / slice_rows), lit(MAX_SLICES))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_counts_df = df.withColumn("_tag", fingerprint).join(
            hot_keys_df, "_tag", "left"
        )
        return with_counts_df.withColumn("_slice", salt).drop("_tag", "_rows")

    left = add_salt(rows, pmod(xxhash64(to_column(spread_by)), num_buckets))
    right = add_salt(other, explode(sequence(lit(0), num_buckets - 1)))
    return left.join(right, [*on, "_slice"], how).drop("_slice")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: ColumnLike,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a materialized lookup table, falling back to a salted join if it is large."""
    row_bytes = octet_length(struct(*columns(lookup_df.columns)).cast("string"))
    estimated_bytes = (
        lookup_df.agg(F.sum(row_bytes + 8 * len(lookup_df.columns))).first()[0] or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(on), how)
    return skew_join(rows, lookup_df, on, spread_by, how)


def delete_by_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``keys_df``."""
    distinct_keys_df = keys_df.select(columns(on)).distinct()
    return df.join(distinct_keys_df, list(on), "left_anti").select(columns(df.columns))


def align_aggregates(dfs: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Inner join aggregated DataFrames on their shared grouping keys."""
    return functools.reduce(lambda left, right: left.join(right, list(on)), dfs)


def _is_collated(schema: StructType) -> bool:
    return " collate " in schema.simpleString()
