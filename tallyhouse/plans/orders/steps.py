"""Individual steps of the sales analysis, for ad hoc exploration of the order lines.

Every function takes a SparkSession and the directory containing the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators import aggregates, profiling, ranking
from tallyhouse.operators.joins import align_aggregates
from tallyhouse.plans.orders.demand import month_summary
from tallyhouse.plans.orders.measures import with_calendar
from tallyhouse.plans.orders.queries import (
    order_lines,
    upload_folder,
    uploaded_archives,
)
from tallyhouse.sources.archives import zip_extract
from tallyhouse.sources.workbooks import xlsx_load, extract_workbooks


def unpacked_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every member of the uploaded archives, including its binary content."""
    return zip_extract(spark, upload_folder(spark, data_dir))


def inferred_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of all workbooks with a merged, inferred schema."""
    return xlsx_load(extract_workbooks(uploaded_archives(spark, data_dir)))


def first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five order lines."""
    return ranking.head(order_lines(spark, data_dir))


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's ordinal position, data type and non-null count."""
    return profiling.schema_profile(order_lines(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column."""
    return profiling.null_counts(order_lines(spark, data_dir))


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, excluding the first occurrence of each."""
    return profiling.duplicate_row_count(order_lines(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric columns."""
    return profiling.describe_stats(order_lines(spark, data_dir))


def line_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year of each order line."""
    return _load_lines_with_calendar(spark, data_dir).select(
        "line_id", "order_date", "year"
    )


def line_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month name of each order line."""
    return _load_lines_with_calendar(spark, data_dir).select(
        "line_id", "order_date", "month"
    )


def line_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday name of each order line."""
    return _load_lines_with_calendar(spark, data_dir).select(
        "line_id", "order_date", "weekday"
    )


def line_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of each order line, or null if the time is invalid."""
    return _load_lines_with_calendar(spark, data_dir).select(
        "line_id", "order_time", "order_hour"
    )


def paid_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit price charged on each order line."""
    unit_price = safe_divide("total_price", "quantity")
    return order_lines(spark, data_dir).select(
        "line_id", unit_price.alias("unit_price")
    )


def pizza_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of pizza id, name and category in the order lines."""
    label_cols = ["pizza_id", "pizza_name", "pizza_category"]
    return order_lines(spark, data_dir).select(label_cols).distinct()


def lines_per_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by quantity, most frequent first."""
    return aggregates.value_counts(order_lines(spark, data_dir), "quantity")


def units_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per category."""
    return aggregates.group_sum(
        order_lines(spark, data_dir), ["pizza_category"], "quantity"
    )


def hours_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per hour of the day, busiest first."""
    hourly_df = aggregates.group_sum(
        _load_lines_with_calendar(spark, data_dir), ["order_hour"], "quantity"
    )
    return ranking.sort_by_measure(hourly_df, "quantity", ["order_hour"])


def weekday_hour_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per weekday and hour."""
    return aggregates.group_sum(
        _load_lines_with_calendar(spark, data_dir),
        ["weekday", "order_hour"],
        "quantity",
    )


def friday_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per hour on Fridays, busiest first."""
    keys = ["weekday", "order_hour"]
    friday_df = aggregates.filter_by_label(
        weekday_hour_units(spark, data_dir), keys, "Friday"
    )
    return ranking.sort_by_measure(friday_df, "quantity", keys)


def peak_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold across the two busiest hours, and across the next two."""
    lines_df = _load_lines_with_calendar(spark, data_dir)

    def sum_rank_range(start: int, stop: int) -> DataFrame:
        total_df = ranking.rank_slice_sum(
            lines_df, ["order_hour"], "quantity", start, stop
        )
        return total_df.select(
            lit(f"{start + 1}-{stop}").alias("positions"), "quantity"
        )

    return sum_rank_range(0, 2).union(sum_rank_range(2, 4))


def best_selling_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pizza names by units sold."""
    return ranking.top_k(order_lines(spark, data_dir), ["pizza_name"], "quantity")


def worst_selling_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom three pizza ids by units sold."""
    return ranking.bottom_k(order_lines(spark, data_dir), ["pizza_id"], "quantity")


def revenue_per_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue divided by the maximum order id."""
    return aggregates.avg_order_value(
        order_lines(spark, data_dir), "total_price", "order_id"
    )


def year_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales summary grouped by year and month."""
    lines_df = _load_lines_with_calendar(spark, data_dir)
    period_cols = ["year", "month"]
    return aggregates.period_summary(
        lines_df, period_cols, "order_id", "quantity", "total_price"
    )


def monthly_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly orders, units and revenue separately, then join them on month."""
    lines_df = _load_lines_with_calendar(spark, data_dir)
    aggregate_dfs = [
        aggregates.group_nunique(lines_df, ["month"], "order_id").toDF(
            "month", "orders"
        ),
        aggregates.group_sum(lines_df, ["month"], "quantity"),
        aggregates.group_sum(lines_df, ["month"], "total_price"),
    ]
    return align_aggregates(aggregate_dfs, ["month"])


def orders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct order count per month."""
    order_counts_df = aggregates.group_nunique(
        _load_lines_with_calendar(spark, data_dir), ["month"], "order_id"
    )
    return order_counts_df.toDF("month", "orders")


def monthly_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary with the column names that shop managers use."""
    summary_df = month_summary(order_lines(spark, data_dir))
    return summary_df.toDF(
        "month", "orders", "pizzas_sold", "takings", "takings_per_order"
    )


def _load_lines_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_calendar(order_lines(spark, data_dir))
