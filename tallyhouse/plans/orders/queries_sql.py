"""DuckDB reference SQL for the jobs in ``queries``, with each constant named after its job.

The statements favour clarity over speed, and expect each input table as a view.
"""

LINES = """
WITH lines AS (
    SELECT *, year(order_date)::INTEGER AS year, monthname(order_date) AS month,
           dayname(order_date) AS weekday, hour(clock)::INTEGER AS order_hour,
           date_trunc('month', order_date)::DATE AS month_start, order_date + clock AS moment
    FROM (SELECT *, CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
                    THEN try_cast(order_time AS TIME) END AS clock FROM order_lines)
)"""
UNITS = "coalesce(sum(quantity), 0)::BIGINT"
REVENUE = "coalesce(sum(total_price), 0)::DECIMAL(28, 2)"

_WHOLE_ROW = """line_id, order_id NULLS FIRST, shop_id NULLS FIRST, order_date NULLS FIRST,
    order_time NULLS FIRST, pizza_id NULLS FIRST, pizza_name NULLS FIRST,
    pizza_category NULLS FIRST, quantity NULLS FIRST, total_price NULLS FIRST, received_at"""

ORDER_LINES_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY {_WHOLE_ROW})::INTEGER AS position, * FROM order_lines
QUALIFY position <= 5"""

ORDER_LINES_DISTINCT = "SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL"

_COLUMN_TYPES = {
    "line_id": "bigint",
    "order_id": "bigint",
    "shop_id": "bigint",
    "order_date": "date",
    "order_time": "string",
    "pizza_id": "string",
    "pizza_name": "string",
    "pizza_category": "string",
    "quantity": "bigint",
    "total_price": "decimal(18,2)",
    "received_at": "timestamp_ntz",
}

ORDER_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{dtype}' AS data_type, count(*) AS row_count,
       count({name}) AS non_null_count, count(*) - count({name}) AS null_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS duplicate_rows,
       avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max_value
FROM (SELECT *, {name if dtype.startswith(("bigint", "decimal")) else "NULL"}::DOUBLE AS v
      FROM order_lines)"""
    for ordinal, (name, dtype) in enumerate(_COLUMN_TYPES.items(), 1)
)

ORDER_LINE_VALIDATION = f"""
SELECT line_id, rule, count(*) AS row_count
FROM (UNPIVOT (
    SELECT line_id,
           {" OR ".join(f"l.{name} IS NULL" for name in _COLUMN_TYPES)} AS missing_value,
           NOT regexp_full_match(order_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}') AS bad_time,
           quantity <= 0 AS bad_quantity,
           l.pizza_id IS NOT NULL AND m.pizza_id IS NULL AS unknown_pizza,
           l.pizza_name <> m.pizza_name OR l.pizza_category <> m.pizza_category AS label_mismatch,
           total_price <> quantity * unit_price AS price_mismatch,
           count(*) OVER (PARTITION BY line_id) > 1 AS repeated_line
    FROM order_lines l LEFT JOIN pizza_menu m ON l.pizza_id = m.pizza_id
) ON COLUMNS(* EXCLUDE (line_id)) INTO NAME rule VALUE broken)
WHERE broken GROUP BY ALL"""


def _menu_matches_sql(lines: str) -> str:
    return f"""
SELECT pizza_id, min(menu_id) AS menu_id
FROM (SELECT l.pizza_id, m.pizza_id AS menu_id,
             levenshtein(lower(strip_accents(trim(m.pizza_id, ' '))),
                         lower(strip_accents(trim(l.pizza_id, ' ')))) AS edits
      FROM (SELECT DISTINCT pizza_id FROM {lines} ANTI JOIN pizza_menu USING (pizza_id)) l,
           pizza_menu m
      QUALIFY edits <= 1 AND edits = min(edits) OVER (PARTITION BY l.pizza_id))
GROUP BY pizza_id HAVING count(*) = 1"""


def _phone_menu_matches_sql(lines: str) -> str:
    normalized_id = r"""regexp_replace(
        trim(regexp_replace(lower(strip_accents(pizza_id)), '[\x09-\x0D\p{Z}]+', ' ', 'g'), ' '),
        '[ _./\p{Pd}]+', '_', 'g') AS spelling"""
    # DuckDB measures edit distance in bytes, so encode each character as a single byte based on
    # its position in the menu id.
    encoded_ids = ", ".join(f"""coalesce(array_to_string(
            [chr(1 + instr(m.spelling, {col}[n + 1])::INTEGER) FOR n IN range(length({col}))],
            ''), '')""" for col in ("l.spelling", "m.spelling"))
    return f"""
SELECT pizza_id, min(menu_id) AS menu_id
FROM (SELECT l.pizza_id, m.pizza_id AS menu_id, damerau_levenshtein({encoded_ids}) AS edits
      FROM (SELECT DISTINCT pizza_id, {normalized_id}
            FROM {lines} ANTI JOIN pizza_menu USING (pizza_id)) l,
           (SELECT pizza_id, {normalized_id} FROM pizza_menu) m
      QUALIFY edits <= 2 AND edits = min(edits) OVER (PARTITION BY l.pizza_id))
GROUP BY pizza_id HAVING count(*) = 1"""


def _off_menu_ids_sql(lines: str, matches_sql: str) -> str:
    return f"""
SELECT pizza_id, menu_id, count(*) AS line_count, {UNITS} AS units
FROM {lines} ANTI JOIN pizza_menu USING (pizza_id)
     LEFT JOIN ({matches_sql}) USING (pizza_id)
WHERE pizza_id IS NOT NULL GROUP BY pizza_id, menu_id"""


PIZZA_ID_REPAIR = _off_menu_ids_sql("order_lines", _menu_matches_sql("order_lines"))

PHONE_ORDER_MATCHES = _off_menu_ids_sql(
    "phone_order_lines", _phone_menu_matches_sql("phone_order_lines")
)

_REPAIRED = ", ".join(
    f"if(m.{c} IS DISTINCT FROM l.{c}, '{c}', NULL)" for c in _COLUMN_TYPES
)
_FILLED = ", ".join(
    f"""coalesce({c}, if(order_id IS NULL, NULL,
        arg_min({c}, line_id) FILTER ({c} IS NOT NULL) OVER (PARTITION BY order_id))) AS {c}"""
    for c in ("shop_id", "order_date", "order_time")
)

ORDER_CLEAN = f"""{LINES},
latest AS (
    SELECT *, count(*) OVER (PARTITION BY line_id) AS copies FROM lines
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC,
        {", ".join(f"{c} DESC NULLS LAST" for c in _COLUMN_TYPES)}) = 1
),
blanked AS (
    SELECT * REPLACE (if(clock IS NULL, NULL, order_time) AS order_time,
        nullif(pizza_id, '') AS pizza_id, nullif(pizza_name, '') AS pizza_name,
        nullif(pizza_category, '') AS pizza_category)
    FROM latest
),
mended AS (
    SELECT line_id, order_id, {_FILLED}, coalesce(r.menu_id, b.pizza_id) AS pizza_id,
           coalesce(m.pizza_name, b.pizza_name) AS pizza_name,
           coalesce(m.pizza_category, b.pizza_category) AS pizza_category, quantity,
           coalesce(total_price, try_cast(quantity * unit_price AS DECIMAL(18, 2))) AS total_price,
           received_at, copies
    FROM blanked b LEFT JOIN ({_menu_matches_sql("blanked")}) r ON r.pizza_id = b.pizza_id
         LEFT JOIN pizza_menu m ON m.pizza_id = coalesce(r.menu_id, b.pizza_id)
)
SELECT m.*, list_filter([{_REPAIRED}], lambda name: name IS NOT NULL) AS repaired
FROM mended m JOIN latest l USING (line_id)"""

ARRIVAL_DELAYS = f"""{LINES}
SELECT shop_id, hour(received_at)::INTEGER AS arrival_hour, count(*) AS line_count,
       count(*) FILTER (received_at::DATE > order_date) AS late_lines, count(delay) AS timed_lines,
       quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.99) AS p99_delay,
       max(delay) AS max_delay
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(moment)) / 1e6)::BIGINT AS delay FROM lines)
WHERE shop_id IS NOT NULL GROUP BY shop_id, arrival_hour"""

ORDER_ID_GAPS = """
SELECT lag(order_id) OVER (ORDER BY order_id) + 1 AS gap_start, order_id - 1 AS gap_end,
       order_id - gap_start AS missing_ids
FROM (SELECT DISTINCT order_id FROM order_lines WHERE order_id IS NOT NULL)
QUALIFY missing_ids > 0"""

ORDER_CALENDAR_COLUMNS = (
    f"{LINES} SELECT * EXCLUDE (clock, month_start, moment) FROM lines"
)

BUSIEST_PERIODS = LINES + " UNION ALL ".join(
    f"""
SELECT '{dimension}' AS dimension, {key}::TEXT AS label, count(*) AS line_count,
       count(DISTINCT order_id) AS orders, {UNITS} AS units,
       row_number() OVER (ORDER BY count(*) DESC, {key})::INTEGER AS position
FROM lines WHERE {key} IS NOT NULL GROUP BY {key}"""
    for dimension, key in (
        ("month", "month"),
        ("weekday", "weekday"),
        ("hour", "order_hour"),
    )
)

UNITS_BY_WEEKDAY_HOUR = f"""{LINES},
ranked AS (
    SELECT weekday, order_hour, {UNITS} AS units,
           row_number() OVER (PARTITION BY weekday ORDER BY {UNITS} DESC, order_hour)::INTEGER
               AS position
    FROM lines WHERE moment IS NOT NULL GROUP BY weekday, order_hour
)
SELECT *, CASE WHEN position <= 2 THEN sum(units) FILTER (position <= 2) OVER day
               WHEN position <= 4 THEN sum(units) FILTER (position IN (3, 4)) OVER day
          END::BIGINT AS peak_units
FROM ranked WINDOW day AS (PARTITION BY weekday)"""

AVERAGE_ORDER_VALUE = f"""
SELECT {REVENUE} AS revenue, max(order_id) AS max_order_id, count(DISTINCT order_id) AS orders,
       revenue::DOUBLE / nullif(max_order_id, 0) AS avg_by_max_id,
       revenue::DOUBLE / nullif(orders, 0) AS avg_by_orders
FROM order_lines"""

MONTHLY_SALES_SUMMARY = f"""{LINES}
SELECT month, count(DISTINCT order_id) AS orders, {UNITS} AS total_quantity,
       {REVENUE} AS total_price, {REVENUE}::DOUBLE / nullif(orders, 0) AS avg_order_value
FROM lines WHERE month IS NOT NULL GROUP BY month"""

ORDER_VALUE_QUARTILES = f"""{LINES}
SELECT month_start, count(*) AS orders, avg(v) AS mean_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max_value
FROM (SELECT min(month_start) AS month_start, {REVENUE}::DOUBLE AS v
      FROM lines WHERE order_id IS NOT NULL GROUP BY order_id)
WHERE month_start IS NOT NULL GROUP BY month_start"""

DAILY_SALES_TREND = f"""
WITH calendar AS (
    SELECT shop_id, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS order_date
    FROM order_lines WHERE shop_id IS NOT NULL GROUP BY shop_id
),
daily AS (
    SELECT shop_id, order_date, count(line_id) AS line_count, {UNITS} AS units, {REVENUE} AS revenue
    FROM calendar LEFT JOIN order_lines USING (shop_id, order_date) GROUP BY ALL
)
SELECT *, (sum(revenue) OVER week)::DOUBLE / count(*) OVER week AS avg_revenue_7d,
       sum(revenue)
           OVER (PARTITION BY shop_id, year(order_date) ORDER BY order_date)::DECIMAL(28, 2)
           AS revenue_ytd
FROM daily WINDOW week AS (PARTITION BY shop_id ORDER BY order_date ROWS 6 PRECEDING)"""

DAILY_SALES_LATE_REFRESH = f"""
SELECT shop_id, order_date, count(DISTINCT order_id) AS orders, {UNITS} AS units,
       {REVENUE} AS revenue,
       CASE WHEN max(received_at) < TIMESTAMP '2024-07-01' THEN 'kept'
            WHEN min(received_at) >= TIMESTAMP '2024-07-01' THEN 'added'
            ELSE 'restated' END AS status
FROM order_lines WHERE shop_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY shop_id, order_date"""

BEST_AND_WORST_SELLERS = " UNION ALL ".join(
    f"""
SELECT '{key}' AS grouped_by, '{side}' AS side,
       row_number() OVER (ORDER BY {UNITS} {direction}, {key})::INTEGER AS position,
       {key} AS label, {UNITS} AS units
FROM order_lines WHERE {key} IS NOT NULL GROUP BY {key} QUALIFY position <= 3"""
    for key in ("pizza_name", "pizza_id")
    for side, direction in (("best", "DESC"), ("worst", "ASC"))
)


def _section_sql(
    name: str, key: str, value: str, order: str = "DESC", where: str = "true"
) -> str:
    order_by = f"{value} {order}, {key}" if order else key
    return f"""
SELECT '{name}' AS section, {key}::TEXT AS label,
       row_number() OVER (ORDER BY {order_by})::INTEGER AS position, ({value})::DOUBLE AS value
FROM lines WHERE {key} IS NOT NULL AND {where} GROUP BY {key}"""


_ORDERS = "count(DISTINCT order_id)"
_SECTIONS = (
    _section_sql("lines_month", "month", "count(*)"),
    _section_sql("lines_weekday", "weekday", "count(*)"),
    _section_sql("lines_hour", "order_hour", "count(*)"),
    _section_sql("lines_quantity", "quantity", "count(*)"),
    _section_sql("units_hour", "order_hour", UNITS),
    _section_sql("units_friday_hour", "order_hour", UNITS, where="weekday = 'Friday'"),
    _section_sql("units_category", "pizza_category", UNITS),
    _section_sql("best_name", "pizza_name", UNITS) + " QUALIFY position <= 3",
    _section_sql("worst_name", "pizza_name", UNITS, "ASC") + " QUALIFY position <= 3",
    _section_sql("best_id", "pizza_id", UNITS) + " QUALIFY position <= 3",
    _section_sql("worst_id", "pizza_id", UNITS, "ASC") + " QUALIFY position <= 3",
    _section_sql("month_orders", "month", _ORDERS, order=""),
    _section_sql("month_units", "month", UNITS, order=""),
    _section_sql("month_revenue", "month", REVENUE, order=""),
    _section_sql(
        "month_average", "month", f"{REVENUE}::DOUBLE / nullif({_ORDERS}, 0)", order=""
    ),
)

SALES_REPORT = f"""{LINES},
sections AS ({" UNION ALL ".join(_SECTIONS)})
SELECT * FROM sections
UNION ALL SELECT 'peak_units', '1-2', 1, coalesce(sum(value), 0) FROM sections
    WHERE section = 'units_hour' AND position IN (1, 2)
UNION ALL SELECT 'peak_units', '3-4', 2, coalesce(sum(value), 0) FROM sections
    WHERE section = 'units_hour' AND position IN (3, 4)
UNION ALL SELECT 'order_value', 'all', 1, {REVENUE}::DOUBLE / nullif(max(order_id), 0) FROM lines"""

SHOP_MONTH_BEST_SELLERS = f"""{LINES},
ranked AS (
    SELECT shop_id, month_start, row_number()
               OVER (PARTITION BY shop_id, month_start ORDER BY {UNITS} DESC, pizza_name)::INTEGER
               AS position,
           pizza_name, {UNITS} AS units
    FROM lines WHERE shop_id IS NOT NULL AND month_start IS NOT NULL AND pizza_name IS NOT NULL
    GROUP BY shop_id, month_start, pizza_name
)
SELECT a.*, b.position AS previous_position
FROM ranked a LEFT JOIN ranked b ON b.shop_id = a.shop_id AND b.pizza_name = a.pizza_name
    AND b.month_start = a.month_start - INTERVAL 1 MONTH
WHERE a.position <= 3"""

MENU_PERFORMANCE = f"""
WITH pizzas AS (
    SELECT coalesce(m.pizza_id, l.pizza_id) AS pizza_id, m.pizza_name,
           CASE WHEN l.pizza_id IS NULL THEN 'unsold' WHEN m.pizza_id IS NULL THEN 'off_menu'
                ELSE 'sold' END AS status,
           {UNITS} AS units, {REVENUE} AS revenue
    FROM pizza_menu m FULL JOIN order_lines l ON l.pizza_id = m.pizza_id GROUP BY ALL
)
SELECT *, row_number() OVER ranking::INTEGER AS position,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS revenue_share,
       (sum(revenue) OVER ranking)::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM pizzas WHERE pizza_id IS NOT NULL WINDOW ranking AS (ORDER BY revenue DESC, pizza_id)"""

SALES_ROLLUP = f"""
SELECT (3 - grouping(pizza_category) - grouping(pizza_name) - grouping(pizza_id))::INTEGER AS depth,
       pizza_category, pizza_name, pizza_id, count(*) AS line_count, {UNITS} AS units,
       {REVENUE} AS revenue, count(DISTINCT order_id) AS orders
FROM order_lines GROUP BY ROLLUP (pizza_category, pizza_name, pizza_id) HAVING count(*) > 0"""

PIZZA_PAIRS = """
WITH items AS (
    SELECT order_id, pizza_id, count(*) OVER (PARTITION BY pizza_id) AS orders
    FROM (SELECT DISTINCT order_id, pizza_id FROM order_lines)
    WHERE order_id IS NOT NULL AND pizza_id IS NOT NULL
)
SELECT a.pizza_id AS pizza_a, b.pizza_id AS pizza_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b, count(*) / a.orders AS confidence,
       count(*) / a.orders / (b.orders / (SELECT count(DISTINCT order_id) FROM items)) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.pizza_id < b.pizza_id
GROUP BY a.pizza_id, b.pizza_id, a.orders, b.orders"""

FREQUENT_BASKETS = """
WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, pizza_name FROM order_lines
    WHERE order_id IS NOT NULL AND pizza_name IS NOT NULL
),
baskets AS (SELECT count(DISTINCT order_id) AS n FROM items),
sets AS (
    SELECT order_id, [pizza_name] AS pizzas, count(*) OVER (PARTITION BY pizza_name) AS orders
    FROM items
    UNION ALL
    SELECT order_id, list_append(pizzas, pizza_name),
           count(*) OVER (PARTITION BY pizzas, pizza_name)
    FROM sets JOIN items USING (order_id)
    WHERE pizza_name > pizzas[-1] AND orders >= 10 AND orders * 500 >= (SELECT n FROM baskets)
)
SELECT DISTINCT pizzas, len(pizzas)::INTEGER AS set_size, orders,
       orders / (SELECT n FROM baskets) AS support
FROM sets WHERE orders >= 10 AND orders * 500 >= (SELECT n FROM baskets)"""

PARTY_SIZES = f"""
SELECT party_size, count(*) AS orders, count(*) / sum(count(*)) OVER () AS order_share,
       (party_size + 3) // 4 AS tables_needed, party_size / (4 * tables_needed) AS seat_use,
       party_size <= 60 AS fits
FROM (SELECT {UNITS} AS party_size FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id)
WHERE party_size > 0 GROUP BY party_size"""

SEAT_OCCUPANCY = f"""{LINES},
parties AS (
    SELECT shop_id, min(moment) AS arrival, {UNITS} AS size FROM lines
    WHERE shop_id IS NOT NULL AND order_id IS NOT NULL AND moment IS NOT NULL
    GROUP BY shop_id, order_id HAVING size > 0
),
loads AS (
    SELECT *, sum(size) OVER present AS seats, sum((size + 3) // 4) OVER present AS tables
    FROM parties
    WINDOW present AS (PARTITION BY shop_id ORDER BY arrival RANGE INTERVAL 3599 SECONDS PRECEDING)
)
SELECT shop_id, arrival::DATE AS arrival_date, count(*) AS parties,
       max(seats)::BIGINT AS peak_seats,
       max(tables)::BIGINT AS peak_tables,
       count(*) FILTER (seats > 60 OR tables > 15) AS crowded_arrivals
FROM loads GROUP BY ALL"""

KITCHEN_PEAK_LOAD = f"""{LINES},
loads AS (
    SELECT shop_id, month_start, moment, sum(quantity)
        OVER (PARTITION BY shop_id ORDER BY moment RANGE INTERVAL 3599 SECONDS PRECEDING) AS made
    FROM lines WHERE shop_id IS NOT NULL AND moment IS NOT NULL AND quantity > 0
)
SELECT shop_id, month_start, max(made)::BIGINT AS peak_units,
       first(moment ORDER BY made DESC, moment) AS peak_end
FROM loads GROUP BY ALL"""
