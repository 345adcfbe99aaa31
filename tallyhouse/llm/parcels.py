"""Shuffle large numbers of small entries, such as one per n-gram, as one compressed row per shard.

An entry is a 64-bit hash key and a few integer values. Each batch sorts its entries by key and
serializes each hash range into one binary ``parcel``, about a third of the size of plain rows.
"""

import itertools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tallyhouse.llm.batches import BATCH_BYTES, Columns, map_batches, map_groups
from tallyhouse.llm.hashing import mix64, run_start_mask
from tallyhouse.sources.workspace import materialize

PARCEL_SCHEMA = "shard int, parcel binary"
_MIN_SHARDS = 64


def shard_count(df: DataFrame, column: str, shard_bytes: int) -> int:
    """Return the number of shards needed for at most ``shard_bytes`` of ``column`` per shard."""
    total_bytes = df.agg(F.sum(octet_length(column))).first()[0] or 0
    return max(_MIN_SHARDS, -(-total_bytes // shard_bytes))


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard id by partitioning the hash space into equal, ordered ranges."""
    return (((keys >> 32) * np.uint64(num_shards)) >> 32).view(np.int64)


def serialize_entries(
    shard_ids: np.ndarray, keys: np.ndarray, *values: np.ndarray
) -> Columns:
    """Serialize entries into ``PARCEL_SCHEMA`` rows. The entries must be sorted by shard."""
    # Delta-encode the keys and split values into byte planes: deltas between sorted keys are
    # small, and bytes of equal significance compress well together.
    table = np.stack([keys.view(np.int64), *values], dtype="<i8")
    table[0, 1:] -= keys[:-1].view(np.int64)
    planes = table.view(np.uint8).reshape(len(table), len(keys), 8).transpose(0, 2, 1)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    table[0, starts] = keys[starts].view(np.int64)
    compress = zstandard.ZstdCompressor(level=1).compress
    bounds = itertools.pairwise([*starts, len(keys)])
    return shard_ids[starts], [
        compress(planes[:, :, low:high].copy().data) for low, high in bounds
    ]


def deserialize_entries(parcels: pa.Table, num_values: int) -> list[np.ndarray]:
    """Deserialize parcels into a key column and ``num_values`` value columns, sorted by key."""
    decompress = zstandard.ZstdDecompressor().decompress
    tables = []
    for payload in parcels["parcel"].to_pylist():
        planes = np.frombuffer(decompress(payload), np.uint8).reshape(
            1 + num_values, 8, -1
        )
        table = planes.transpose(0, 2, 1).copy().view("<i8")[:, :, 0]
        np.cumsum(table[0], out=table[0])
        tables.append(table)
    columns = [np.concatenate(parts) for parts in zip(*tables, strict=True)]
    # Limit peak memory: from here on, only one column at a time has two copies.
    tables.clear()
    columns[0] = columns[0].view(np.uint64)
    order = np.argsort(columns[0], kind="stable")
    return [columns.pop(0)[order] for _ in range(1 + num_values)]


def find_duplicate_entries(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    column_names: Sequence[str],
    sized_by: str,
    bytes_per_entry: int,
) -> DataFrame:
    """Materialize the entries with duplicate keys as a table of bigint ``column_names``.

    ``extract_entries`` returns a batch's keys and value columns, with about one entry per
    ``bytes_per_entry`` of the ``sized_by`` column. The output keys are rehashed. Each batch routes
    at most two entries per key by hash range. Any further entries are known duplicates and are
    salted across all shards, so hot keys do not cause skew.
    """
    num_shards = shard_count(df, sized_by, 2**19 * bytes_per_entry)

    def partition_entries(batch: pa.RecordBatch):
        keys, *values = extract_entries(batch)
        keys = mix64(keys)
        order = np.argsort(keys)
        salted = np.zeros(len(keys), bool)
        salted[order[2:]] = keys[order[2:]] == keys[order[:-2]]
        shard_ids = assign_shards(keys, num_shards)
        shard_ids[salted] = (
            shard_ids[salted] + np.flatnonzero(salted) + values[0][salted]
        ) % num_shards
        order = order[np.argsort(shard_ids[order], kind="stable")]
        yield serialize_entries(
            *[column[order] for column in (shard_ids, keys, salted, *values)]
        )

    def select_duplicates(parcels: pa.Table) -> Columns:
        keys, salted, *values = deserialize_entries(parcels, len(column_names))
        matches_previous = ~run_start_mask(keys)
        is_duplicate = matches_previous | np.roll(matches_previous, -1) | (salted > 0)
        return [column[is_duplicate] for column in (keys.view(np.int64), *values)]

    parcels_df = map_batches(
        df,
        partition_entries,
        PARCEL_SCHEMA,
        sized_by,
        min(BATCH_BYTES, 2**19 * bytes_per_entry),
    )
    schema = ", ".join(f"{name} long" for name in column_names)
    return materialize(
        map_groups(parcels_df, "shard", select_duplicates, schema), "repeats"
    )
