"""Streaming jobs that ingest and deduplicate uploads and resent point-of-sale records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sha2, struct

from tallyhouse.functions.dates import month_index
from tallyhouse.operators.duplicates import dedupe_keep_first
from tallyhouse.plans.orders import loading
from tallyhouse.plans.orders.measures import line_count, revenue, units
from tallyhouse.sources.versioned import partition_by_id_range
from tallyhouse.sources.workbooks import extract_workbooks
from tallyhouse.sources.workspace import materialize
from tallyhouse.streaming.base import TableStream, make_sum_merger


class WorkbookIntakeStream(TableStream):
    """Build order lines and daily totals from uploaded archives, deduplicated by content hash."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.digests = self._table("archive_digests")
        self.lines = self._table(loading.LINES_TABLE, month_index("order_date"))
        self.unreadable = self._table(loading.UNREADABLE_TABLE)
        self.output = self._table("daily_totals")

    def apply(self, batch: DataFrame, batch_id: int | None) -> None:
        by_digest = batch.groupBy(sha2("zip_bytes", 256).alias("digest"))
        batch_digests = by_digest.agg(F.min("archive_id").alias("archive_id"))
        new_digests = self.digests.unseen(batch_digests, ["digest"])
        archives = loading.as_archives(
            batch.join(new_digests, "archive_id", "left_semi")
        )
        rows = materialize(
            loading.read_workbooks(extract_workbooks(archives)), "uploads"
        )

        lines = rows.filter(col("row_type") == "data").select(*loading.LINE_COLUMNS)
        errors = rows.dropna(subset="problem").select(*loading.UNREADABLE_COLUMNS)
        by_date = lines.dropna(subset="order_date").groupBy("order_date")
        self.lines.append(lines, batch_id)
        self.unreadable.append(errors, batch_id)
        totals = by_date.agg(line_count(), units(), revenue())
        self.output.merge(totals, make_sum_merger(["order_date"]), batch_id)
        self.digests.append(new_digests, batch_id)


class CurrentLinesStream(TableStream):
    """Keep the last received row per line_id, breaking ties by the other columns, descending."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self._reduced_table(
            "current_lines", partition_by_id_range("line_id"), self._current
        )

    def apply(self, batch: DataFrame, batch_id: int | None) -> None:
        self.output.append(self._current(batch), batch_id)

    @staticmethod
    def _current(lines: DataFrame) -> DataFrame:
        tiebreakers = [
            name for name in lines.columns if name not in ("line_id", "received_at")
        ]
        return dedupe_keep_first(
            lines, ["line_id"], [desc(c) for c in ("received_at", *tiebreakers)]
        )


class OrderTotalsStream(TableStream):
    """Aggregate order totals across batches, using the latest version of each resent line."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = self._reduced_table(
            "counted_lines", partition_by_id_range("order_id"), self._counted
        )
        self.output = self._keyed_table(
            "order_totals", partition_by_id_range("order_id"), ["order_id"]
        )

    def apply(self, batch: DataFrame, batch_id: int | None) -> None:
        incoming = batch.dropna(subset="order_id").withColumn(
            "first_received", col("received_at")
        )
        self.lines.append(self._counted(incoming), batch_id)

        is_first_batch = not self.output.exists()
        lines = (
            self.lines.read()
            if is_first_batch
            else self.lines.lookup(incoming.select("order_id"))
        )
        order_totals = lines.groupBy("order_id").agg(
            line_count(),
            units(),
            revenue().alias("order_value"),
            F.min("first_received").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        self.output.upsert(order_totals, batch_id)

    @staticmethod
    def _counted(lines: DataFrame) -> DataFrame:
        latest_lines = lines.groupBy("order_id", "line_id").agg(
            F.min("first_received").alias("first_received"),
            F.max(struct("received_at", "total_price", "quantity")).alias("latest"),
        )
        return latest_lines.select("order_id", "line_id", "first_received", "latest.*")
