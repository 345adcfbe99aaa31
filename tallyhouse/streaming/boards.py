"""Streaming metrics over order lines. Late-arriving lines are aggregated by event (order) time."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    pmod,
    sequence,
)

from tallyhouse.functions.dates import (
    SECONDS_PER_HOUR,
    month_index,
    month_start,
    wall_clock_date,
    wall_clock_timestamp,
)
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.timelines import label_runs
from tallyhouse.plans.orders.measures import (
    line_count,
    order_count,
    revenue,
    get_timestamped_lines,
    units,
)
from tallyhouse.plans.orders.menu import TOP_SELLERS
from tallyhouse.sources.versioned import partition_by_id_range
from tallyhouse.sources.workspace import materialize
from tallyhouse.streaming.base import TableStream, make_sum_merger

LEADERBOARD_WINDOW_DAYS = 7
RUSH_GAP_SECONDS = 600
RUSH_MIN_ORDERS = 5


class HourlyUnitsStream(TableStream):
    """Aggregate line count, units and revenue per shop and clock hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self._table("hourly_totals", month_index("hour_start"))

    def apply(self, batch: DataFrame, batch_id: int | None) -> None:
        hour = wall_clock_timestamp(
            col("moment") - pmod("moment", lit(SECONDS_PER_HOUR))
        )
        by_shop_hour = get_timestamped_lines(batch).groupBy(
            "shop_id", hour.alias("hour_start")
        )
        totals = by_shop_hour.agg(line_count(), units(), revenue())
        self.output.merge(totals, make_sum_merger(["shop_id", "hour_start"]), batch_id)


class MonthlySummaryStream(TableStream):
    """Aggregate orders, units, revenue and late lines per calendar month.

    Orders are deduplicated per month across batches, so the distinct count stays exact.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.orders = self._table("counted_orders", partition_by_id_range("order_id"))
        self.output = self._table("monthly_summary")

    def apply(self, batch: DataFrame, batch_id: int | None) -> None:
        dated_lines = batch.dropna(subset="order_date")
        lines = dated_lines.withColumn("month_start", month_start("order_date"))
        key = ["month_start", "order_id"]
        new_orders = self.orders.unseen(lines.select(*key).dropna().distinct(), key)

        is_late = col("received_at").cast("date") > col("order_date")
        totals = lines.groupBy("month_start").agg(
            units().alias("total_quantity"),
            revenue().alias("total_price"),
            count_if(is_late).alias("late_lines"),
        )
        order_counts = new_orders.groupBy("month_start").agg(count("*").alias("orders"))
        deltas = totals.join(order_counts, "month_start", "left").fillna({"orders": 0})
        self.output.merge(
            self._with_average(deltas),
            lambda old, new: self._with_average(
                make_sum_merger(["month_start"])(old, new)
            ),
            batch_id,
        )
        self.orders.append(new_orders, batch_id)

    @staticmethod
    def _with_average(monthly_totals: DataFrame) -> DataFrame:
        average = safe_divide("total_price", "orders").alias("avg_order_value")
        return monthly_totals.select(
            "month_start",
            "orders",
            "total_quantity",
            "total_price",
            average,
            "late_lines",
        )


class BestSellersStream(TableStream):
    """Rank the top three sellers in each sliding seven-day window, keyed by last_day."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.periods = self._table("period_units", month_index("last_day"))
        self.output = self._table("best_sellers", month_index("last_day"))

    def apply(self, batch: DataFrame, batch_id: int | None) -> None:
        daily_units = batch.groupBy("order_date", "pizza_name").agg(units()).dropna()
        end_dates = array(
            *[date_add("order_date", days) for days in range(LEADERBOARD_WINDOW_DAYS)]
        )
        exploded = daily_units.withColumn("last_day", explode(end_dates))
        key = ["last_day", "pizza_name"]
        deltas = materialize(
            exploded.groupBy(*key).agg(F.sum("units").alias("units")), "periods"
        )
        self.periods.merge(deltas, make_sum_merger(key), batch_id)

        totals = self.periods.read(self.periods.partitions_of(deltas))
        ranked = top_per_group(
            totals, ["last_day"], [desc("units"), "pizza_name"], TOP_SELLERS
        )
        leaderboard = ranked.select("last_day", "position", "pizza_name", "units")
        self.output.upsert(leaderboard, ["last_day", "position"], batch_id)


class RushPeriodsStream(TableStream):
    """Detect rush periods: per-shop sessions of at least five orders with no gap over ten minutes.

    A late line can extend a session or merge two. Time is bucketed into ten-minute slots, so a
    shop's events in one slot always share a session. Each batch recomputes only the sessions that
    overlap or are adjacent to its own slots.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = self._table("order_events", _to_month_number("moment"))
        self.runs = self._keyed_table(
            "runs", _to_month_number("last"), ["shop_id", "last"]
        )
        self.output = self._keyed_table(
            "rushes", month_index("ended_at"), ["shop_id", "ended_at"]
        )

    def apply(self, batch: DataFrame, batch_id: int | None) -> None:
        lines = get_timestamped_lines(batch.dropna(subset="order_id"))
        self.events.append(
            lines.groupBy("shop_id", "moment", "order_id").agg(units()), batch_id
        )
        if not self.runs.exists():
            sessions = materialize(self._runs_of(self.events.read()), "runs")
            self.output.upsert(self._rushes(sessions), batch_id)
            self.runs.upsert(sessions, batch_id)
            return

        batch_slots = materialize(
            lines.select("shop_id", _floor_to_slot("moment")).distinct(), "arrivals"
        )
        stale_sessions = self._runs_near(batch_slots)
        slots = materialize(
            stale_sessions.select("shop_id", _explode_session_slots(0)).union(
                batch_slots
            ),
            "slots",
        )
        events = self.events.read(_collect_distinct_months(slots)).select(
            "*", _floor_to_slot("moment")
        )
        affected_events = lookup_join(
            events, slots, slots.columns, "order_id", "left_semi"
        )
        new_sessions = materialize(self._runs_of(affected_events), "runs")
        self.output.replace(
            self._rushes(stale_sessions), self._rushes(new_sessions), batch_id
        )
        self.runs.replace(stale_sessions, new_sessions, batch_id)

    def _runs_near(self, slots: DataFrame) -> DataFrame:
        """Return the stored sessions that overlap or are adjacent to ``slots``."""
        previous_slots = slots.withColumn("slot", col("slot") - RUSH_GAP_SECONDS)
        min_month = min(_collect_distinct_months(previous_slots), default=math.inf)
        shops = slots.select("shop_id").distinct()
        sessions = self.runs.read(
            {month for month in self.runs.partitions() if month >= min_month},
            lambda existing: lookup_join(
                existing, shops, ["shop_id"], "last", "left_semi"
            ),
        )
        matched = lookup_join(
            sessions.select("*", _explode_session_slots(1)),
            slots,
            slots.columns,
            "last",
        )
        return materialize(matched.select(sessions.columns).distinct(), "stale-runs")

    @staticmethod
    def _runs_of(events: DataFrame) -> DataFrame:
        sessionized = label_runs(events, ["shop_id"], "moment", RUSH_GAP_SECONDS)
        sessions = sessionized.groupBy("shop_id", "run_start").agg(
            F.max("moment").alias("last"), order_count(), F.sum("units").alias("units")
        )
        return sessions.withColumnRenamed("run_start", "moment")

    @staticmethod
    def _rushes(sessions: DataFrame) -> DataFrame:
        return sessions.filter(col("orders") >= RUSH_MIN_ORDERS).select(
            "shop_id",
            wall_clock_timestamp("moment").alias("started_at"),
            wall_clock_timestamp("last").alias("ended_at"),
            "orders",
            "units",
        )


def _to_month_number(time_col: str) -> Column:
    return month_index(wall_clock_date(time_col))


def _collect_distinct_months(slots: DataFrame) -> set[int]:
    return {
        row[0] for row in slots.select(_to_month_number("slot")).distinct().collect()
    }


def _floor_to_slot(time_col: str) -> Column:
    """Round a time in seconds down to the start of its slot."""
    return (col(time_col) - pmod(time_col, lit(RUSH_GAP_SECONDS))).alias("slot")


def _explode_session_slots(padding: int) -> Column:
    """Explode a session into one row per slot, with ``padding`` extra slots on each side."""
    offset = padding * RUSH_GAP_SECONDS
    step = lit(RUSH_GAP_SECONDS)
    return explode(
        sequence(
            _floor_to_slot("moment") - offset, _floor_to_slot("last") + offset, step
        )
    ).alias("slot")
