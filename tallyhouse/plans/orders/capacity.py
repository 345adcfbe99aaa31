"""Seating, table and kitchen capacity analysis. Assumes one guest per pizza."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, struct, when

from tallyhouse.functions.dates import (
    SECONDS_PER_HOUR,
    month_start,
    wall_clock_date,
    wall_clock_timestamp,
)
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.timelines import trailing_sums
from tallyhouse.plans.orders.measures import get_timestamped_lines, units

# Dining room capacity, the same for every shop.
TABLES = 15
SEATS = 60
SEATS_PER_TABLE = SEATS // TABLES


def summarize_party_sizes(lines: DataFrame) -> DataFrame:
    """Return each party size's frequency, seat utilization and whether it fits the dining room."""
    size = col("party_size")
    orders = lines.dropna(subset="order_id").groupBy("order_id")
    parties = orders.agg(F.sum("quantity").alias("party_size")).filter(size > 0)
    size_counts = parties.groupBy(size).agg(count("*").alias("orders"))
    return size_counts.withColumns(
        {
            "order_share": safe_divide(
                "orders", size_counts.agg(F.sum("orders")).scalar()
            ),
            "tables_needed": _tables_needed(size),
            "seat_use": safe_divide(size, _tables_needed(size) * SEATS_PER_TABLE),
            "fits": size <= SEATS,
        }
    )


def seating_peaks(lines: DataFrame, stay_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Compute peak seat and table demand and count over-capacity arrivals per shop and day.

    Each order is one party, arriving at the time of its earliest line. Parties count toward demand
    even when the shop is full.
    """
    parties = (
        get_timestamped_lines(lines.dropna(subset="order_id"))
        .groupBy("shop_id", "order_id")
        .agg(F.min("moment").alias("moment"), F.sum("quantity").alias("size"))
        .filter(col("size") > 0)
    )
    arrivals = parties.groupBy("shop_id", "moment").agg(
        count("*").alias("parties"),
        F.sum("size").alias("seats"),
        F.sum(_tables_needed(col("size"))).alias("tables"),
    )
    sum_columns = {"seats_taken": "seats", "tables_taken": "tables"}
    occupancy = trailing_sums(
        arrivals, ["shop_id"], "moment", stay_seconds, sum_columns
    )
    over_capacity = (col("seats_taken") > SEATS) | (col("tables_taken") > TABLES)
    return occupancy.groupBy(
        "shop_id", wall_clock_date("moment").alias("arrival_date")
    ).agg(
        F.sum("parties").alias("parties"),
        F.max("seats_taken").alias("peak_seats"),
        F.max("tables_taken").alias("peak_tables"),
        F.sum(when(over_capacity, col("parties")).otherwise(0)).alias(
            "crowded_arrivals"
        ),
    )


def kitchen_peaks(
    lines: DataFrame, window_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return the peak sliding-window pizza count and its earliest end time per shop and month."""
    sales = get_timestamped_lines(lines.filter(col("quantity") > 0))
    demand = sales.groupBy("shop_id", "moment").agg(units())
    loads = trailing_sums(
        demand, ["shop_id"], "moment", window_seconds, {"load": "units"}
    )
    month = month_start(wall_clock_date("moment")).alias("month_start")
    sort_key = struct("load", (-col("moment")).alias("earliness"))
    peaks = loads.groupBy("shop_id", month).agg(F.max(sort_key).alias("peak"))
    return peaks.select(
        "shop_id",
        "month_start",
        col("peak.load").alias("peak_units"),
        wall_clock_timestamp(-col("peak.earliness")).alias("peak_end"),
    )


def _tables_needed(guests: Column) -> Column:
    return ceil(guests / SEATS_PER_TABLE)
