"""Streaming jobs for property sales file ingestion and change data capture (CDC)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, lit, pmod, xxhash64

from tallyhouse.functions.matching import folded
from tallyhouse.operators.duplicates import dedupe_keep_first
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.property import maintenance
from tallyhouse.plans.property.cleaning import clean_sales
from tallyhouse.plans.property.loading import select_valid_sales
from tallyhouse.plans.property.schema import RAW_COLUMNS
from tallyhouse.sources.delimited import csv_records
from tallyhouse.sources.versioned import partition_by_id_range
from tallyhouse.sources.workspace import materialize
from tallyhouse.streaming.base import TableStream

_INDEX_COLUMNS = ("uniqueid", "parcelid", "change_id")


class RawSalesStream(TableStream):
    """Ingest raw sales CSVs, keeping the lowest file_id per sale regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self._reduced_table(
            "sales_raw",
            partition_by_id_range("uniqueid"),
            lambda sales: dedupe_keep_first(sales, ["uniqueid"], ["file_id"]),
        )

    def apply(self, batch: DataFrame, batch_id: int | None) -> None:
        files = batch.select("file_id", "file_name", "csv_text")
        sales = select_valid_sales(csv_records(files, "csv_text", RAW_COLUMNS))
        self.output.append(sales.select(*RAW_COLUMNS, "file_id"), batch_id)


class CleanSalesStream(TableStream):
    """Maintain the clean sales table from a stream of inserts, updates and deletes.

    The raw state and the clean table are hash-partitioned by parcel into ``buckets`` buckets. This
    count must not change for an existing folder. Each batch reads the buckets of the affected
    parcels, cleans those parcels again and writes only the differences. A narrow index tracks each
    sale's parcel and latest change, including deletes, so an older change that arrives out of order
    cannot overwrite it.

    Call :meth:`seed` before starting the stream.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        super().__init__(spark, folder)
        bucket = pmod(xxhash64("parcelid"), lit(buckets))
        self.index = self._reduced_table(
            "sales_index", partition_by_id_range("uniqueid"), _newest
        )
        self.state = self._keyed_table("sales_state", bucket, ["uniqueid", "parcelid"])
        self.output = self._keyed_table("sales_clean", bucket, ["uniqueid", "parcelid"])

    def seed(self, raw_sales: DataFrame) -> None:
        """Load the initial sales snapshot, skipping tables that already exist."""
        if not self.index.exists():
            self.index.append(
                maintenance.with_null_change_id(raw_sales).select(*_INDEX_COLUMNS)
            )
        if not self.state.exists():
            self.state.upsert(raw_sales.select(*RAW_COLUMNS))
        if not self.output.exists():
            self.output.upsert(clean_sales(raw_sales))

    def apply(self, batch: DataFrame, batch_id: int | None) -> None:
        indexed = self.index.lookup(batch.select("uniqueid")).toDF(
            "uniqueid", "left", "applied_id"
        )
        is_newer = col("applied_id").isNull() | (col("change_id") > col("applied_id"))
        incoming = maintenance.latest_changes(batch).join(indexed, "uniqueid", "left")
        changes = materialize(incoming.filter(is_newer), "changes")

        parcels = self._spellings(
            changes.select(explode(array("parcelid", "left"))).dropna()
        )
        before = materialize(self.state.lookup(parcels).select(*RAW_COLUMNS), "before")
        after = materialize(maintenance.apply_sale_changes(before, changes), "after")
        self.output.replace(self.output.lookup(parcels), clean_sales(after), batch_id)
        self.state.replace(before, after, batch_id)
        self.index.append(changes, batch_id)

    def _spellings(self, parcels: DataFrame) -> DataFrame:
        """Return the given parcel ids plus all stored variants with the same normalized key."""
        parcels = parcels.toDF("parcelid")
        join_key = folded("parcelid").alias("parcel")
        lookup_keys = materialize(parcels.select(join_key).distinct(), "parcels")
        indexed = self.index.appended().select("parcelid", "uniqueid", join_key)
        matched = lookup_join(indexed, lookup_keys, ["parcel"], "uniqueid", "left_semi")
        return materialize(
            matched.select("parcelid").union(parcels).distinct(), "spellings"
        )


def _newest(entries: DataFrame) -> DataFrame:
    return dedupe_keep_first(entries, ["uniqueid"], [desc("change_id")])
