"""Shared support for streaming jobs: checkpointing, state tables and exactly-once processing."""

import abc
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.keyed import KeyedTable, ReducedTable
from tallyhouse.sources.tables import create_small_table
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.sources.workspace import temporary_results


class TableStream(abc.ABC):
    """A streaming job with its checkpoint and tables in ``folder``. Reuse the folder to resume.

    On restart, Spark replays the unfinished batch with the same id, and each table skips batches
    it has already committed. A job with several tables must therefore commit last any table whose
    pre-batch state it depends on.
    """

    output: VersionedTable | KeyedTable

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @abc.abstractmethod
    def apply(self, batch: DataFrame, batch_id: int | None) -> None:
        """Apply one micro-batch to the job's tables."""

    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""
        return self.output.read()

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the streaming query with a Spark trigger such as ``processingTime='5 minutes'``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_results():
                self.apply(batch, batch_id)

        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self._folder}/checkpoint").start()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        if not self.output.exists():
            self.apply(create_small_table(self._spark, [], stream.schema), None)
        return self.result()

    def _table(self, name: str, partition_by: Column | None = None) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._folder}/{name}", partition_by)

    def _reduced_table(
        self,
        name: str,
        partition_by: Column,
        reduce_fn: Callable[[DataFrame], DataFrame],
    ) -> ReducedTable:
        return ReducedTable(
            self._spark, f"{self._folder}/{name}", partition_by, reduce_fn
        )

    def _keyed_table(
        self, name: str, partition_by: Column, key: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self._spark, f"{self._folder}/{name}", partition_by, key)


def make_sum_merger(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that sums the non-key columns of existing and batch rows by key."""

    def merge_totals(existing: DataFrame, batch: DataFrame) -> DataFrame:
        fields = [field for field in existing.schema if field.name not in keys]
        sums = [
            F.sum(field.name).cast(field.dataType).alias(field.name) for field in fields
        ]
        return existing.unionByName(batch).groupBy(*keys).agg(*sums)

    return merge_totals
