"""Incremental inserts, updates and deletes for stored sales tables.

Every write is idempotent and makes a single atomic commit, so a failure leaves either the old or
the new version of the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tallyhouse.functions.matching import folded
from tallyhouse.operators.changes import apply_changes, diff_tables
from tallyhouse.operators.duplicates import dedupe_keep_first
from tallyhouse.operators.joins import delete_by_keys, lookup_join
from tallyhouse.plans.property.cleaning import clean_sales
from tallyhouse.plans.property.schema import RAW_COLUMNS
from tallyhouse.sources.versioned import VersionedTable, partition_by_id_range
from tallyhouse.sources.workspace import materialize


def sales_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a stored table of raw or clean sales."""
    return VersionedTable(spark, path, partition_by_id_range("uniqueid"))


def with_null_change_id(raw: DataFrame) -> DataFrame:
    """Add a null change_id to mark raw sales as original rows."""
    return raw.select(*RAW_COLUMNS, lit(None).cast("bigint").alias("change_id"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each sale by change_id, regardless of arrival order."""
    change_records = changes.select(*RAW_COLUMNS, "change_id", "withdrawn")
    return dedupe_keep_first(change_records, ["uniqueid"], [desc("change_id")])


def apply_sale_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply full-row upserts and deletes to ``sales``. Expects at most one change per sale."""
    upserts = changes.filter(~col("withdrawn")).select(sales.columns)
    return upserts.unionByName(sales.join(changes, "uniqueid", "left_anti"))


def delete_sales(table: VersionedTable, ids: DataFrame) -> None:
    """Delete the sales whose uniqueid appears in ``ids``."""
    ids = materialize(ids.select("uniqueid").distinct(), "ids")
    table.rewrite(
        table.partitions_of(ids), lambda sales: delete_by_keys(sales, ids, ["uniqueid"])
    )


def append_new_sales(table: VersionedTable, changes: DataFrame) -> None:
    """Insert the earliest version of each new sale, ignoring existing sales and withdrawals."""
    upserts = changes.filter(~col("withdrawn")).select(*RAW_COLUMNS, "change_id")
    first_versions = dedupe_keep_first(upserts, ["uniqueid"], ["change_id"])
    table.append(table.unseen(first_versions, ["uniqueid"]))


def merge_changes(table: VersionedTable, changes: DataFrame) -> None:
    """Merge the latest change for each sale. Batches must arrive in change_id order."""
    latest = materialize(latest_changes(changes), "changes")
    table.rewrite(
        table.partitions_of(latest), lambda sales: apply_sale_changes(sales, latest)
    )


def refresh_clean_table(
    clean_table: VersionedTable,
    raw: DataFrame,
    changes: DataFrame,
    batch_id: int | None = None,
) -> DataFrame:
    """Refresh the clean table built from ``raw``, given one change per sale, and return the diff.

    Address filling and deduplication are scoped to a parcel, so only the old and new parcels of
    changed sales are reprocessed, each in full.
    """
    raw = raw.select(*RAW_COLUMNS)
    old_rows = raw.join(changes, "uniqueid", "left_semi")
    affected = changes.select("parcelid").union(old_rows.select("parcelid"))
    parcels = materialize(
        affected.select(folded("parcelid").alias("_parcel")).distinct(), "parcels"
    )

    def filter_to_affected_parcels(sales: DataFrame) -> DataFrame:
        keyed = sales.withColumn("_parcel", folded("parcelid"))
        return lookup_join(keyed, parcels, ["_parcel"], "uniqueid", "left_semi").drop(
            "_parcel"
        )

    current = materialize(
        filter_to_affected_parcels(apply_sale_changes(raw, changes)), "current"
    )
    diff_plan = diff_tables(
        filter_to_affected_parcels(clean_table.read()), clean_sales(current), "uniqueid"
    )
    diff = materialize(diff_plan, "differences")
    clean_table.rewrite(
        clean_table.partitions_of(diff),
        lambda existing: apply_changes(existing, diff, "uniqueid"),
        batch_id,
    )
    return diff
