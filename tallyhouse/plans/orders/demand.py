"""Demand by time period and order value metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    ceil,
    col,
    count,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import inline_rows
from tallyhouse.functions.dates import MONTHS, WEEKDAYS, hour_of_day, month_start
from tallyhouse.functions.numbers import MONEY_SUM_TYPE, safe_divide, total
from tallyhouse.operators.aggregates import (
    aggregate_high_cardinality,
    group_sum,
    period_summary,
)
from tallyhouse.operators.quantiles import FIVE_NUMBERS, exact_quantiles
from tallyhouse.operators.sketches import distinct_sketch
from tallyhouse.operators.timelines import fill_calendar
from tallyhouse.plans.orders.measures import (
    line_count,
    order_count,
    revenue,
    units,
    with_calendar,
)

PEAK_HOURS = 4

_PERIOD_LABELS = {
    "month": MONTHS,
    "weekday": WEEKDAYS,
    "hour": [str(hour) for hour in range(24)],
}


def period_ranking(lines: DataFrame) -> DataFrame:
    """Rank months, weekdays and hours by line count across all years, with orders and units."""
    # Assign one bit per period so a single bitmask encodes all periods of a line or an order.
    periods = [
        (dim, label) for dim, labels in _PERIOD_LABELS.items() for label in labels
    ]
    month = F.month("order_date") - 1
    weekday = F.weekday("order_date") + len(MONTHS)
    hour = hour_of_day("order_time") + len(MONTHS) + len(WEEKDAYS)
    one = lit(1).cast("long")
    bits = [
        zeroifnull(call_function("shiftleft", one, n)) for n in (month, weekday, hour)
    ]
    encoded = lines.select("order_id", "quantity", sum(bits).alias("bits"))

    sales = encoded.groupBy("bits").agg(line_count(), units())
    with_order_id = encoded.dropna(subset="order_id")
    orders = aggregate_high_cardinality(
        with_order_id, ["order_id"], bit_or("bits").alias("bits")
    )
    orders = orders.groupBy("bits").agg(count("*").alias("orders"))
    period_rows = inline_rows(
        {"period": n, "dimension": dim, "label": label}
        for n, (dim, label) in enumerate(periods)
    )
    period_totals = (
        sales.unionByName(orders, allowMissingColumns=True)
        .select("*", period_rows)
        .filter(bit_get("bits", "period") == 1)
        .groupBy("period", "dimension", "label")
        .agg(*[total(name).alias(name) for name in ("line_count", "orders", "units")])
    )
    hour_key = when(col("dimension") == "hour", col("period"))
    rank_window = Window.partitionBy("dimension").orderBy(
        desc("line_count"), hour_key, "label"
    )
    position = row_number().over(rank_window).alias("position")
    return period_totals.select(
        "dimension", "label", "line_count", "orders", "units", position
    )


def weekday_hours(lines: DataFrame) -> DataFrame:
    """Sum units by weekday and hour, and rank the hours within each weekday.

    peak_units is the combined total of ranks 1-2 or ranks 3-4, and null for the remaining hours.
    """
    hours = group_sum(with_calendar(lines), ["weekday", "order_hour"], "quantity")
    rank_window = Window.partitionBy("weekday").orderBy(desc("units"), "order_hour")
    ranked = hours.withColumnRenamed("quantity", "units").withColumn(
        "position", row_number().over(rank_window)
    )
    pair_units = F.sum("units").over(
        Window.partitionBy("weekday", ceil(col("position") / 2))
    )
    return ranked.withColumn(
        "peak_units", when(col("position") <= PEAK_HOURS, pair_units)
    )


def daily_trend(lines: DataFrame) -> DataFrame:
    """Return gap-filled daily totals per shop, with 7-day average and year-to-date revenue."""
    keys = ["shop_id", "order_date"]
    daily = (
        lines.dropna(subset=keys).groupBy(*keys).agg(line_count(), units(), revenue())
    )
    week = Window.partitionBy("shop_id").orderBy("order_date").rowsBetween(-6, 0)
    year = Window.partitionBy("shop_id", F.year("order_date")).orderBy("order_date")
    return fill_calendar(daily, ["shop_id"], "order_date").withColumns(
        {
            "avg_revenue_7d": safe_divide(
                F.sum("revenue").over(week), count("*").over(week)
            ),
            "revenue_ytd": F.sum("revenue").over(year).cast(MONEY_SUM_TYPE),
        }
    )


def order_value_averages(lines: DataFrame) -> DataFrame:
    """Divide revenue by the maximum order id and by the distinct order count.

    The two averages differ if the id sequence has gaps.
    """
    totals = lines.agg(
        revenue(), F.max("order_id").alias("max_order_id"), order_count()
    )
    return totals.withColumns(
        {
            "avg_by_max_id": safe_divide("revenue", "max_order_id"),
            "avg_by_orders": safe_divide("revenue", "orders"),
        }
    )


def month_summary(lines: DataFrame) -> DataFrame:
    """Summarize orders, units, revenue and average order value by month name across all years."""
    months = period_summary(
        with_calendar(lines), ["month"], "order_id", "quantity", "total_price"
    )
    return months.withColumn("total_price", col("total_price").cast(MONEY_SUM_TYPE))


def order_value_spread(lines: DataFrame) -> DataFrame:
    """Compute exact order value quartiles per calendar month, using each order's earliest date."""
    orders = (
        lines.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(month_start(F.min("order_date")).alias("month_start"), revenue())
        .dropna(subset="month_start")
    )
    value = col("revenue").cast("double")
    quartiles = exact_quantiles(orders, ["month_start"], value, FIVE_NUMBERS)
    return quartiles.withColumnsRenamed({"value_count": "orders", "mean": "mean_value"})


def daily_order_sketches(lines: DataFrame) -> DataFrame:
    """Return the line count and an HLL sketch of order ids (at most 8 KB) per day and category."""
    keys = ["order_date", "pizza_category"]
    valid = lines.dropna(subset=["order_id", *keys])
    return valid.groupBy(*keys).agg(
        line_count(), distinct_sketch("order_id").alias("order_ids")
    )


def estimate_order_counts(sketches: DataFrame) -> DataFrame:
    """Cube line counts and approximate order counts by month and category. Null keys mean "all"."""
    estimate = hll_sketch_estimate(hll_union_agg("order_ids"))
    return (
        sketches.withColumn("month_start", month_start("order_date"))
        .cube("month_start", "pizza_category")
        .agg(F.sum("line_count").alias("line_count"), estimate.alias("approx_orders"))
    )
