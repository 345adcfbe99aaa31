"""Calendar columns and aggregate expressions shared by the order reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, year

from tallyhouse.functions.dates import (
    hour_of_day,
    month_name,
    wall_clock_seconds,
    weekday_name,
)
from tallyhouse.functions.numbers import sum_money, total
from tallyhouse.tuning import evaluate_once


def with_calendar(lines: DataFrame) -> DataFrame:
    """Add year, month, weekday and order_hour. Date and time are read independently."""
    return lines.withColumns(
        {
            "year": year("order_date"),
            "month": month_name("order_date"),
            "weekday": weekday_name("order_date"),
            "order_hour": hour_of_day("order_time"),
        }
    )


def get_timestamped_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a shop, date and valid time, adding ``moment`` in wall-clock seconds."""
    order_seconds = evaluate_once(wall_clock_seconds("order_date", "order_time"))
    return lines.withColumn("moment", order_seconds).dropna(
        subset=["shop_id", "moment"]
    )


def line_count() -> Column:
    """Count rows."""
    return count("*").alias("line_count")


def order_count() -> Column:
    """Compute the exact distinct order count."""
    return count_distinct("order_id").alias("orders")


def units() -> Column:
    """Sum the pizzas sold, net of refunds."""
    return total("quantity").alias("units")


def revenue() -> Column:
    """Compute exact total revenue, net of refunds."""
    return sum_money("total_price").alias("revenue")
