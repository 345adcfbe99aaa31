"""DuckDB reference SQL for ``steps``, with each constant named after its function."""

from tallyhouse.plans.orders.queries_sql import (
    AVERAGE_ORDER_VALUE,
    LINES,
    MONTHLY_SALES_SUMMARY,
    ORDER_LINES_PREVIEW,
    ORDER_PROFILE,
    REVENUE,
    SALES_REPORT,
    UNITS,
)

FIRST_LINES = f"SELECT * EXCLUDE (position) FROM ({ORDER_LINES_PREVIEW})"

COLUMN_OVERVIEW = f"""
SELECT column_name, ordinal, data_type, row_count, non_null_count FROM ({ORDER_PROFILE})"""

MISSING_VALUES = f"SELECT column_name, null_count FROM ({ORDER_PROFILE})"

REPEATED_ROWS = f"SELECT DISTINCT duplicate_rows FROM ({ORDER_PROFILE})"

NUMERIC_SUMMARY = f"""
SELECT column_name, non_null_count AS value_count, mean, stddev, min_value, p25, p50, p75, max_value
FROM ({ORDER_PROFILE}) WHERE data_type IN ('bigint', 'decimal(18,2)')"""

LINE_YEARS = f"{LINES} SELECT line_id, order_date, year FROM lines"

LINE_MONTHS = f"{LINES} SELECT line_id, order_date, month FROM lines"

LINE_WEEKDAYS = f"{LINES} SELECT line_id, order_date, weekday FROM lines"

LINE_HOURS = f"{LINES} SELECT line_id, order_time, order_hour FROM lines"

PAID_UNIT_PRICES = """
SELECT line_id, total_price::DOUBLE / nullif(quantity, 0) AS unit_price FROM order_lines"""

PIZZA_LABELS = "SELECT DISTINCT pizza_id, pizza_name, pizza_category FROM order_lines"

LINES_PER_QUANTITY = """
SELECT quantity, count(*) AS count FROM order_lines WHERE quantity IS NOT NULL GROUP BY quantity"""

UNITS_PER_CATEGORY = f"""
SELECT pizza_category, {UNITS} AS quantity FROM order_lines
WHERE pizza_category IS NOT NULL GROUP BY pizza_category"""

HOURS_BY_UNITS = f"""{LINES}
SELECT order_hour, {UNITS} AS quantity FROM lines WHERE order_hour IS NOT NULL GROUP BY ALL"""

WEEKDAY_HOUR_UNITS = f"""{LINES}
SELECT weekday, order_hour, {UNITS} AS quantity FROM lines WHERE moment IS NOT NULL GROUP BY ALL"""

FRIDAY_HOURS = f"SELECT * FROM ({WEEKDAY_HOUR_UNITS}) WHERE weekday = 'Friday'"

PEAK_VOLUMES = f"""
SELECT label AS positions, value::BIGINT AS quantity FROM ({SALES_REPORT})
WHERE section = 'peak_units'"""

BEST_SELLING_NAMES = f"""
SELECT pizza_name, {UNITS} AS quantity FROM order_lines WHERE pizza_name IS NOT NULL
GROUP BY pizza_name ORDER BY 2 DESC, 1 LIMIT 3"""

WORST_SELLING_IDS = f"""
SELECT pizza_id, {UNITS} AS quantity FROM order_lines WHERE pizza_id IS NOT NULL
GROUP BY pizza_id ORDER BY 2, 1 LIMIT 3"""

REVENUE_PER_ORDER_ID = (
    f"SELECT avg_by_max_id AS avg_order_value FROM ({AVERAGE_ORDER_VALUE})"
)

YEAR_MONTH_SUMMARY = f"""{LINES}
SELECT year, month, count(DISTINCT order_id) AS orders, {UNITS} AS total_quantity,
       {REVENUE} AS total_price, {REVENUE}::DOUBLE / nullif(orders, 0) AS avg_order_value
FROM lines WHERE month IS NOT NULL GROUP BY year, month"""

MONTHLY_FIGURES = f"""
SELECT month, orders, total_quantity AS quantity, total_price FROM ({MONTHLY_SALES_SUMMARY})"""

ORDERS_PER_MONTH = f"SELECT month, orders FROM ({MONTHLY_SALES_SUMMARY})"

MONTHLY_BOARD = f"""
SELECT * FROM ({MONTHLY_SALES_SUMMARY}) t(month, orders, pizzas_sold, takings, takings_per_order)"""
