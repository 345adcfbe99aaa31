"""Helpers for tuning Spark query execution. None of them affects query results."""

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, desc, explode, inline, struct

TASK_ROWS = 250_000

_DEALT_BYTES = 8 * 2**20
_STORED_ROW_BYTES = 40
# Expected number of occurrences in the sample for a row at the frequency threshold.
_SAMPLE_HITS = 50


def largest_input_bytes(df: DataFrame) -> int:
    """Return the stored size of the largest input of ``df`` (very large if unknown). Runs no job."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(inputs.apply(n).stats().sizeInBytes()) for n in range(inputs.size()))


def is_small(df: DataFrame, rows: int) -> bool:
    """Estimate from input file sizes whether ``df`` has at most ``rows`` rows."""
    return largest_input_bytes(df) <= rows * _STORED_ROW_BYTES


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all cores, for rows that are cheap to shuffle but expensive to process.

    The partition count is explicit because Spark would otherwise coalesce partitions by size.
    """
    spark = df.sparkSession
    partitions_by_size = largest_input_bytes(df) // _DEALT_BYTES
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            min(partitions_by_size, shuffle_partitions),
        ),
        *keys,
    )


def repartition_by_row_count(
    df: DataFrame, rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition an estimated ``rows`` rows by ``keys``, targeting at most ``TASK_ROWS`` per task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-rows // TASK_ROWS)), *keys)


def estimate_frequent_rows(df: DataFrame, min_count: int, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent rows that occur roughly ``min_count`` times or more.

    Counts are estimated from a sample, so they may guide execution but must not affect results.
    """
    fraction = min(_SAMPLE_HITS / min_count, 1.0)
    sample_counts = (
        df.sample(fraction, seed=0).groupBy(*df.columns).agg(count("*").alias("_hits"))
    )
    frequent = sample_counts.filter(col("_hits") >= min_count * fraction)
    return frequent.orderBy(desc("_hits")).limit(limit).drop("_hits")


@contextlib.contextmanager
def configured(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config for actions run in the block, restoring the previous value on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression for a new column so downstream filters do not recompute it."""
    return explode(array(value))


def add_optimization_barrier(df: DataFrame) -> DataFrame:
    """Insert an optimization barrier into the plan, leaving the rows unchanged.

    Spark otherwise inlines expensive expressions into downstream filters, and generates a long
    chain of projections as one method, which the JVM will not JIT-compile once it exceeds 8 KB.
    """
    return df.select(inline(array(struct("*"))))
