"""Versioned merge-on-read tables, where each batch writes only the rows it changes.

Changes are appended, and reads reduce them to the current row per key. A partition is compacted
only when appends have fragmented it; see :meth:`VersionedTable.append`.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from tallyhouse.operators.changes import diff_tables
from tallyhouse.operators.duplicates import dedupe_keep_first
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.sources.workspace import materialize


class ReducedTable(VersionedTable):
    """A table that applies ``reduce`` to appended rows on read, e.g. to keep the latest per key.

    The key must determine the partition, and reducing incrementally must give the same result as
    reducing all rows at once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column,
        reduce: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, partition_by)
        self._reduce = reduce

    def read(
        self,
        partitions: Collection[int] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows, applying ``key_filter`` first so only those keys are reduced.

        The filter must keep or drop all rows of a key together. Each append must already be
        reduced, because a partition with a single append is read as is.
        """
        dir_counts = self.folders_per_partition()
        selected = (
            dir_counts.keys()
            if partitions is None
            else dir_counts.keys() & set(partitions)
        )
        unmerged = {partition for partition in selected if dir_counts[partition] > 1}
        df = key_filter(super().read(selected - unmerged))
        return (
            df.unionByName(self._reduce(key_filter(super().read(unmerged))))
            if unmerged
            else df
        )

    def appended(self) -> DataFrame:
        """Return the stored rows without reducing them, which may include superseded rows."""
        return super().read()

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows matching ``keys_df``, whose columns must determine the partition."""
        keys_df = materialize(keys_df.distinct(), "keys")

        def filter_by_keys(df: DataFrame) -> DataFrame:
            matched_df = lookup_join(
                df, keys_df, keys_df.columns, struct(*df.columns), "left_semi"
            )
            return matched_df.select(df.columns)

        return self.read(self.partitions_of(keys_df), filter_by_keys)


class KeyedTable:
    """A table with one row per ``key`` and last-write-wins semantics."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Column, key: Sequence[str]
    ):
        self._key = list(key)
        self._log = ReducedTable(spark, path, partition_by, self._newest)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._log.exists()

    def partitions(self) -> set[int]:
        """Return the partitions that have been written to."""
        return self._log.partitions()

    def unused_folders(self) -> list[str]:
        """List directories from old or failed writes for a retention job to delete between runs."""
        return self._log.unused_folders()

    def read(
        self,
        partitions: Collection[int] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """See :meth:`ReducedTable.read`."""
        return self._log.read(partitions, key_filter).drop("_version", "_deleted")

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """See :meth:`ReducedTable.lookup`."""
        return self._log.lookup(keys_df).drop("_version", "_deleted")

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace rows by key. Keys in ``df`` must be unique."""
        self._append(df.withColumn("_deleted", lit(False)), batch_id)

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace the current rows ``old_df`` with ``new_df``, writing only the differences."""
        diff_df = diff_tables(old_df, new_df, *self._key)
        changes_df = diff_df.withColumn("_deleted", col("effect") == "delete")
        self._append(changes_df.drop("effect"), batch_id)

    def _append(self, df: DataFrame, batch_id: int | None) -> None:
        self._log.append(
            df.withColumn("_version", lit(self._log.version() + 1)), batch_id
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return dedupe_keep_first(df, self._key, [desc("_version")]).filter(
            "NOT _deleted"
        )
