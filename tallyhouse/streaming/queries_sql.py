"""DuckDB batch SQL equivalents of the final output of each streaming job in ``queries``."""

from tallyhouse.plans.orders.queries_sql import LINES, REVENUE, UNITS
from tallyhouse.plans.property.queries_sql import CHANGED_CLEAN_SALES, COLUMNS, LOADING

STREAM_PROPERTY_LOAD = f"{LOADING} SELECT {COLUMNS}, file_id FROM accepted"

STREAM_PROPERTY_CLEAN = CHANGED_CLEAN_SALES

STREAM_ORDER_DEDUPE = """
SELECT * FROM order_lines
QUALIFY row_number() OVER (
    PARTITION BY line_id
    ORDER BY received_at DESC, order_id DESC NULLS LAST, shop_id DESC NULLS LAST,
             order_date DESC NULLS LAST, order_time DESC NULLS LAST, pizza_id DESC NULLS LAST,
             pizza_name DESC NULLS LAST, pizza_category DESC NULLS LAST, quantity DESC NULLS LAST,
             total_price DESC NULLS LAST) = 1"""

STREAM_ORDER_TOTALS = """
SELECT order_id, count(DISTINCT line_id) AS line_count,
       coalesce(sum(quantity) FILTER (counts), 0)::BIGINT AS units,
       coalesce(sum(total_price) FILTER (counts), 0)::DECIMAL(28, 2) AS order_value,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_id ORDER BY received_at DESC,
                                   total_price DESC NULLS LAST, quantity DESC NULLS LAST) = 1
             AS counts
      FROM order_lines WHERE order_id IS NOT NULL)
GROUP BY order_id"""

STREAM_HOURLY_UNITS = f"""{LINES}
SELECT shop_id, date_trunc('hour', moment) AS hour_start, count(*) AS line_count, {UNITS} AS units,
       {REVENUE} AS revenue
FROM lines WHERE shop_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL"""

STREAM_MONTHLY_SUMMARY = f"""{LINES}
SELECT month_start, count(DISTINCT order_id) AS orders, {UNITS} AS total_quantity,
       {REVENUE} AS total_price, {REVENUE}::DOUBLE / nullif(orders, 0) AS avg_order_value,
       count(*) FILTER (received_at::DATE > order_date) AS late_lines
FROM lines WHERE month_start IS NOT NULL GROUP BY month_start"""

STREAM_BEST_SELLERS = f"""
SELECT last_day,
       row_number() OVER (PARTITION BY last_day ORDER BY {UNITS} DESC, pizza_name)::INTEGER
           AS position,
       pizza_name, {UNITS} AS units
FROM (SELECT *, order_date + unnest(range(7))::INTEGER AS last_day FROM order_lines)
WHERE last_day IS NOT NULL AND pizza_name IS NOT NULL
GROUP BY last_day, pizza_name QUALIFY position <= 3"""

STREAM_RUSH_PERIODS = f"""{LINES},
gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY shop_id ORDER BY moment) AS gap
    FROM lines WHERE shop_id IS NOT NULL AND order_id IS NOT NULL AND moment IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 600 SECONDS)
        OVER (PARTITION BY shop_id ORDER BY moment) AS run
    FROM gaps
)
SELECT shop_id, min(moment) AS started_at, max(moment) AS ended_at,
       count(DISTINCT order_id) AS orders, {UNITS} AS units
FROM runs GROUP BY shop_id, run HAVING orders >= 5"""
