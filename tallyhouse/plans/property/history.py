"""Sale version history (SCD Type 2) for point-in-time queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.operators import scans
from tallyhouse.plans.property.maintenance import with_null_change_id
from tallyhouse.plans.property.schema import RAW_COLUMNS
from tallyhouse.sources.catalog import snapshot_table
from tallyhouse.sources.workspace import materialize

HISTORY_TABLE = "sales_history"


def sale_versions(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per contiguous interval in which a sale exists with unchanged values.

    version_no numbers a sale's versions from 1. valid_from is the change that created the version,
    or null for an original row. valid_to is the change that closed it, and ended_by is 'correction'
    or 'withdrawal'; both are null for the current version. No-op changes are ignored.
    """
    originals = with_null_change_id(raw).withColumn("withdrawn", lit(False))
    events = originals.unionByName(changes.select(originals.columns).distinct())
    # A withdrawn sale has null values. The outer struct distinguishes that from "no previous event".
    state = struct(when(~col("withdrawn"), struct(*RAW_COLUMNS)).alias("values"))
    states = materialize(
        events.select("uniqueid", "change_id", state.alias("state")), "states"
    )

    def scan_changes(df: DataFrame, **scan_cols: scans.Scan) -> DataFrame:
        return scans.scan_in_order(df, ["uniqueid"], ["change_id"], scan_cols)

    with_previous = scan_changes(states, before=scans.previous_value("state"))
    state_changes = with_previous.filter(
        ~col("state.values").eqNullSafe(col("before.values"))
    )
    is_present = col("state.values").isNotNull()
    end_reason = when(is_present, "correction").otherwise("withdrawal")
    version_end = struct(
        col("change_id").alias("valid_to"), end_reason.alias("ended_by")
    )
    versions = scan_changes(
        materialize(state_changes.drop("before"), "effective"),
        version_no=scans.running_sum(is_present.cast("int")),
        end=scans.next_value(version_end),
    )
    valid_from = col("change_id").alias("valid_from")
    return versions.filter(is_present).select(
        "state.values.*", "version_no", valid_from, "end.*"
    )


def store_history(raw: DataFrame, changes: DataFrame, database: str) -> DataFrame:
    """Overwrite the history table and return its stored rows."""
    return snapshot_table(sale_versions(raw, changes), f"{database}.{HISTORY_TABLE}")


def sales_as_of(history: DataFrame, change_id: int) -> DataFrame:
    """Return a snapshot of the sales as of ``change_id``, inclusive."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= change_id)
    not_expired = col("valid_to").isNull() | (col("valid_to") > change_id)
    return history.filter(has_started & not_expired).select(*RAW_COLUMNS)
