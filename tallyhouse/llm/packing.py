"""Bin-pack document chunks into as few training sequences as possible without splitting them."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.configurations import Plan, plan_sequences
from tallyhouse.llm.corpus import select_with_record
from tallyhouse.sources.tables import create_small_table
from tallyhouse.sources.workspace import materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
# Chunks of equal length are numbered in hash buckets. The target bucket size is 0.1% of all chunks,
# capped at this many rows.
_SLICE_ROWS = 1_000_000


def pack_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    ``chunks`` has ``doc_id``, ``piece`` and ``length``, as returned by ``tokenize``. Only the
    length histogram is collected to the driver. The resulting plan has a numbered slot for every
    chunk of each length, and its size depends on the capacity rather than the number of chunks.

    Chunks of equal length are assigned slots deterministically by id, and duplicate rows each get
    their own slot. A chunk whose length is null, non-positive or above ``capacity`` gets nulls.
    Other columns are preserved unless their names collide with the two new ones. Empty input
    returns no rows.
    """
    df = materialize(select_with_record(chunks, "doc_id", "piece", "length"), "pieces")
    has_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        df.filter(has_valid_length).groupBy("length").count().collect()
    ):
        length_counts[length] = count

    slots = create_small_table(
        chunks.sparkSession,
        _slot_ranges(plan_sequences(length_counts)),
        "size long, low long, high long, each long, first_sequence long, first_offset long",
    )
    join_condition = expr("length = size AND number >= low AND number < high")
    packed = (
        _number_by_length(df.filter(has_valid_length), length_counts)
        .join(broadcast(slots), join_condition)
        .select(
            "record",
            expr("first_sequence + (number - low) div each").alias("sequence_id"),
            expr("first_offset + (number - low) % each * size").alias("offset"),
        )
    )
    packed = packed.unionByName(
        df.filter(~has_valid_length).select("record"), allowMissingColumns=True
    )
    passthrough_cols = [
        col("record")[field.name].alias(name)
        for field, name in zip(
            df.schema["record"].dataType, chunks.columns, strict=True
        )
        if name.lower() not in _PLACEMENT_COLUMNS
    ]
    return packed.select(*passthrough_cols, *_PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``ids`` as bytes and its chunks' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id",
        array_join(col("parts.ids").cast("array<string>"), "")
        .cast("binary")
        .alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _slot_ranges(plan: Plan) -> list[tuple]:
    """Return the range of chunk numbers assigned to each length in each configuration."""
    assigned_counts, ranges, sequence_id = {}, [], 0
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, chunks_per_sequence in configuration:
            start = assigned_counts.get(length, 0)
            assigned_counts[length] = start + chunks_per_sequence * num_sequences
            ranges.append(
                (
                    length,
                    start,
                    assigned_counts[length],
                    chunks_per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += chunks_per_sequence * length
        sequence_id += num_sequences
    return ranges


def _number_by_length(df: DataFrame, length_counts: np.ndarray) -> DataFrame:
    """Add a zero-based row ``number`` within each length, salting the window to avoid skew."""
    rows_per_bucket = min(_SLICE_ROWS, int(length_counts.sum()) // 1000 + 1)
    bucket_counts = list(enumerate((-(-length_counts // rows_per_bucket)).tolist()))
    bucket_counts_df = broadcast(
        create_small_table(df.sparkSession, bucket_counts, "length long, slices long")
    )
    salt = pmod(xxhash64("doc_id", "piece"), "slices")
    salted = df.join(bucket_counts_df, "length").withColumn("slice", salt)

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    bucket_sizes = salted.groupBy("length", "slice").count()
    bucket_offsets = bucket_sizes.select(
        "length", "slice", (running_total - col("count")).alias("first")
    )
    bucket_row_number = row_number().over(
        Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    )
    chunk_number = col("first") + bucket_row_number - 1
    return salted.join(bucket_offsets, ["length", "slice"]).withColumn(
        "number", chunk_number
    )
