"""Incrementally maintained daily sales totals per shop, with support for late-arriving lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tallyhouse.functions.dates import month_index
from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.orders.measures import order_count, revenue, units
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.sources.workspace import materialize

_DAY = ["shop_id", "order_date"]


class DailySales:
    """Orders, units and revenue per shop and day, stored in ``folder``.

    Distinct order counts are not additive across loads, so a ledger with one row per order, day
    and load is stored alongside the totals. A refresh reads the ledger instead of rescanning
    earlier order lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = VersionedTable(
            spark, f"{folder}/ledger", month_index("order_date")
        )
        self._totals = VersionedTable(
            spark, f"{folder}/totals", month_index("order_date")
        )

    def add_load(self, lines_df: DataFrame, load_no: int) -> None:
        """Upsert totals for the affected days. ``load_no`` starts at 0; a replay is a no-op."""
        valid_df = lines_df.dropna(subset=_DAY)
        order_totals_df = valid_df.groupBy(*_DAY, "order_id").agg(units(), revenue())
        self._ledger.append(
            order_totals_df.withColumn("load_no", lit(load_no)), load_no
        )

        ledger_df = self._ledger.read()
        if self._totals.exists():
            affected_days_df = materialize(valid_df.select(*_DAY).distinct(), "days")
            pruned_df = self._ledger.read(self._ledger.partitions_of(affected_days_df))
            ledger_df = lookup_join(
                pruned_df, affected_days_df, _DAY, "order_id", "left_semi"
            )
        status = (
            when(F.max("load_no") == 0, "kept")
            .when(F.min("load_no") == load_no, "added")
            .otherwise("restated")
        )
        daily_totals_df = ledger_df.groupBy(*_DAY).agg(
            order_count(),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            status.alias("status"),
        )
        self._totals.upsert(daily_totals_df, _DAY, load_no)

    def read(self) -> DataFrame:
        """Return the daily totals.

        ``status`` is 'kept' for days seen only in the initial load, 'added' for days inserted by
        a later load, and 'restated' for days updated by a later load.
        """
        return self._totals.read()
