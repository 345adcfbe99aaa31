"""Helpers for processing text with NumPy inside Spark tasks, in batches of a few megabytes."""

import dataclasses
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.hashing import lengths_to_offsets, run_start_mask, hash_slices
from tallyhouse.shipping import ship_library

BATCH_BYTES = 4 * 2**20
WHITESPACE = b" \t\n\v\f\r"

# The columns of an output batch, each an Arrow array, a NumPy array or a list.
Columns = Sequence[pa.Array | np.ndarray | list]


@dataclasses.dataclass(frozen=True)
class WordBatch:
    """Word offsets for a batch. Text ``n`` spans word indices ``bounds[n]:bounds[n + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        return hash_slices(self.data, self.starts, self.ends)

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at the given indices."""
        spans = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return [self.data[start:end] for start, end in spans]


@dataclasses.dataclass(frozen=True)
class Texts:
    """Newline-terminated texts in a single buffer. Text ``n`` starts at ``offsets[n]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build the buffer from a string or binary column with no nulls."""
        values = column.cast(pa.large_binary()).to_pylist()
        return cls(
            b"\n".join([*values, b""]),
            lengths_to_offsets([len(value) + 1 for value in values]),
        )

    def lengths(self) -> np.ndarray:
        """Return the length of each text in bytes."""
        return np.diff(self.offsets) - 1

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def words(self, separators: bytes = WHITESPACE) -> WordBatch:
        """Split the texts into words on runs of ``separators``, which must include newline."""
        table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(b"\0" + self.data.translate(table), bool)
        starts, ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
        )
        return WordBatch(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    sized_by: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batches of roughly ``batch_bytes``.

    The ``sized_by`` column contains either each row's content or its size. Rows are never split, so
    a batch may exceed the target by one row.
    """
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch[sized_by]
            if not pa.types.is_integer(sizes.type):
                sizes = pc.binary_length(sizes)
            row_offsets = lengths_to_offsets(sizes.to_numpy())[:-1]
            split_points = [
                *np.flatnonzero(run_start_mask(row_offsets // batch_bytes)),
                len(batch),
            ]
            for start, end in itertools.pairwise(split_points):
                for columns in func(batch.slice(start, end - start)):
                    yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(key).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but cogroup two DataFrames. One side of a cogroup may be empty."""
    ship_library(left.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        batches = [
            _to_record_batch(columns, arrow_schema)
            for columns in func(left_group, right_group)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    # Re-alias the columns to avoid ambiguous references when one side is derived from the other.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(*keys) for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(process_cogroup, schema)


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose row ``n`` is ``values[bounds[n]:bounds[n + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
