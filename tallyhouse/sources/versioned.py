"""A versioned Parquet table with atomic commits and idempotent batch writes.

Plain Parquet folders cannot be updated, and overwriting one loses data if the job fails midway.
Each write goes to a new folder and is then published by a small commit file, which lists the
folders that make up the table. Partitions unaffected by a write are not rewritten.
"""

import collections
import json
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, floor, lit, pmod
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import ColumnLike, to_column, columns
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.tables import create_small_table
from tallyhouse.sources.workspace import materialize
from tallyhouse.tuning import largest_input_bytes

# Compact a partition once appends have fragmented it across more than this many folders.
MAX_FOLDERS = 100

# Above this size, a write has so many tasks that each would create a small file in every partition.
# Such writes are rebalanced by partition first, with large partitions still split across tasks.
DIRECT_WRITE_BYTES = 4 * 2**30

_PART = "part"


def partition_by_id_range(
    id_column: ColumnLike, ids_per_range: int = 2**26, num_partitions: int = 1024
) -> Column:
    """Partition by id range, so that a batch of recent ids affects few partitions."""
    return pmod(floor(to_column(id_column) / ids_per_range), lit(num_partitions))


class VersionedTable:
    """A table at ``path`` that supports a single writer and concurrent readers.

    ``partition_by`` maps each row to an integer partition id of bounded cardinality. Writes take an
    optional, increasing ``batch_id``. Writing an already committed batch is a no-op, so it is safe
    to retry after a failure.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Column | None = None
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._commits = self._root / "_commits"
        commit_files = [
            name for name in self._commits.children() if name.endswith(".json")
        ]
        self._version = (
            int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        )
        self._partition = coalesce(lit(partition_by).cast("bigint"), lit(0))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest() is not None

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return (self._latest() or {"version": 0})["version"]

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this batch, or a later one, has been committed."""
        commit = self._latest()
        return (
            batch_id is not None
            and commit is not None
            and batch_id <= commit["batch_id"]
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later writes do not affect the result."""
        commit = self._latest()
        if commit is None:
            raise FileNotFoundError(f"No table has been written to {self._root}")
        schema = StructType.fromJson(commit["schema"])
        paths = [
            f"{self._root}/{folder}/{_PART}={part}"
            for part, folder in commit["parts"]
            if partitions is None or part in partitions
        ]
        if not paths:
            return create_small_table(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def partitions(self) -> set[int]:
        """Return the ids of the non-empty partitions."""
        return set(self.folders_per_partition())

    def folders_per_partition(self) -> collections.Counter[int]:
        """Count the data folders that make up each partition."""
        commit = self._latest()
        return collections.Counter(
            part for part, _ in (commit["parts"] if commit else [])
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition ids of the rows in ``df``."""
        return {row[0] for row in df.select(self._partition).distinct().collect()}

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Materialize rows whose key is not in the table. The key must determine the partition."""
        incoming = materialize(df, "offered")
        if not self.exists():
            return incoming
        existing = self.read(self.partitions_of(incoming))
        return materialize(incoming.join(existing, list(key), "left_anti"), "unseen")

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace all rows."""
        self._write(df, lambda part: False, batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, then compact any partition that spans more than ``MAX_FOLDERS`` folders."""
        if self.exists():
            df = df.select(columns(self.read([]).columns))
        self._write(df, lambda part: True, batch_id)
        folder_counts = self.folders_per_partition()
        if fragmented := {
            part for part, count in folder_counts.items() if count > MAX_FOLDERS
        }:
            self.rewrite(fragmented, lambda existing: existing)

    def rewrite(
        self,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the given partitions with ``transform`` applied to their existing rows."""
        existing = self.read(partitions)
        updated = transform(existing).select(columns(existing.columns))
        self._write(updated, lambda part: part not in partitions, batch_id)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``df`` with ``merge_fn(existing, df)``.

        If the table does not exist yet, ``df`` is written as is.
        """
        if not self.exists():
            self.overwrite(df, batch_id)
        elif not self.has_batch(batch_id):
            new = materialize(df, "merge")
            self.rewrite(
                self.partitions_of(new), lambda old: merge_fn(old, new), batch_id
            )

    def upsert(
        self, df: DataFrame, key: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Insert rows, replacing those with the same key. The key must determine the partition."""
        self.merge(
            df,
            lambda old, new: old.join(new, list(key), "left_anti").unionByName(new),
            batch_id,
        )

    def unused_folders(self) -> list[str]:
        """List folders from superseded or failed writes for a retention job to delete between runs."""
        commit = self._latest()
        referenced = {folder for _, folder in commit["parts"]} if commit else set()
        data_folders = [
            name for name in self._root.children() if name.startswith("rows-")
        ]
        return [
            f"{self._root}/{name}" for name in data_folders if name not in referenced
        ]

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:012d}.json"

    def _latest(self) -> dict | None:
        while self._commit_file(self._version + 1).exists():
            self._version += 1
        return (
            json.loads(self._commit_file(self._version).read_text())
            if self._version
            else None
        )

    def _write(
        self, df: DataFrame, should_keep: Callable[[int], bool], batch_id: int | None
    ) -> None:
        if self.has_batch(batch_id):
            return
        previous_commit = self._latest() or {"version": 0, "batch_id": -1, "parts": []}
        folder = f"rows-{uuid.uuid4().hex}"
        target = self._root / folder
        output_df = df.withColumn(_PART, self._partition)
        if largest_input_bytes(df) > DIRECT_WRITE_BYTES:
            output_df = output_df.hint("rebalance", _PART)
        output_df.write.parquet(str(target), partitionBy=_PART)
        written_partitions = [
            int(name.split("=")[1]) for name in target.children() if "=" in name
        ]
        commit = {
            "version": previous_commit["version"] + 1,
            "batch_id": previous_commit["batch_id"] if batch_id is None else batch_id,
            "schema": df.schema.jsonValue(),
            "parts": [
                entry for entry in previous_commit["parts"] if should_keep(entry[0])
            ]
            + [[part, folder] for part in written_partitions],
        }
        self._commit_file(commit["version"]).publish_text(json.dumps(commit))
