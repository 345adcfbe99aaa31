"""Menu sales rankings, category rollups and market basket analysis."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    col,
    desc,
    explode,
    flatten,
    get,
    lag,
    lit,
    row_number,
    size,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import inline_rows
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import MONEY_SUM_TYPE, sum_money, safe_divide, total
from tallyhouse.operators import scans
from tallyhouse.operators.baskets import distinct_baskets, frequent_itemsets, item_pairs
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.plans.orders.measures import line_count, revenue, units

TOP_SELLERS = 3

_MENU_LEVELS = ("pizza_category", "pizza_name", "pizza_id")


def top_and_bottom_sellers(lines: DataFrame, k: int = TOP_SELLERS) -> DataFrame:
    """Return the ``k`` 'best' and 'worst' sellers, separately by pizza_name and by pizza_id."""
    groupings = ["pizza_name", "pizza_id"]
    sales = (
        lines.groupBy(*groupings)
        .agg(units())
        .unpivot("units", groupings, "grouped_by", "label")
        .dropna(subset="label")
        .groupBy("grouped_by", "label")
        .agg(F.sum("units").alias("units"))
    )
    sides = [
        {"side": "best", "rank": -col("units")},
        {"side": "worst", "rank": col("units")},
    ]
    candidates = sales.select("*", inline_rows(sides))
    ranked = top_per_group(candidates, ["grouped_by", "side"], ["rank", "label"], k)
    return ranked.select("grouped_by", "side", "position", "label", "units")


def monthly_top_sellers(lines: DataFrame, k: int = TOP_SELLERS) -> DataFrame:
    """Return the top ``k`` sellers per shop and month, with their previous calendar month rank."""
    keys = ["shop_id", "month_start", "pizza_name"]
    with_month = lines.withColumn("month_start", month_start("order_date"))
    sales = with_month.groupBy(*keys).agg(units()).dropna(subset=keys)
    by_units = Window.partitionBy("shop_id", "month_start").orderBy(
        desc("units"), "pizza_name"
    )
    by_month = Window.partitionBy("shop_id", "pizza_name").orderBy("month_start")
    sold_last_month = lag("month_start").over(by_month) == add_months("month_start", -1)
    return (
        sales.withColumn("position", row_number().over(by_units))
        .withColumn(
            "previous_position", when(sold_last_month, lag("position").over(by_month))
        )
        .filter(col("position") <= k)
        .select(
            "shop_id",
            "month_start",
            "position",
            "pizza_name",
            "units",
            "previous_position",
        )
    )


def revenue_ranking(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Rank each pizza_id by revenue, with its share and status ('sold', 'unsold' or 'off_menu')."""
    sales = lines.dropna(subset="pizza_id").groupBy("pizza_id").agg(units(), revenue())
    menu_entries = menu.select("pizza_id", "pizza_name", lit(True).alias("listed"))
    status = (
        when(col("listed").isNull(), "off_menu")
        .when(col("units").isNull(), "unsold")
        .otherwise("sold")
    )
    pizzas = sales.join(menu_entries, "pizza_id", "full").select(
        "pizza_id",
        "pizza_name",
        status.alias("status"),
        zeroifnull("units").alias("units"),
        zeroifnull("revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
    )
    ranked = scans.scan_in_order(
        pizzas,
        [],
        [desc("revenue"), "pizza_id"],
        {
            "position": scans.row_number(),
            "so_far": scans.running_sum("revenue"),
            "overall": scans.group_sum("revenue"),
        },
    )
    return ranked.select(
        *pizzas.columns,
        col("position").cast("int"),
        safe_divide("revenue", "overall").alias("revenue_share"),
        safe_divide("so_far", "overall").alias("cumulative_share"),
    )


def category_rollup(lines: DataFrame) -> DataFrame:
    """Roll up totals by category, name and id. ``depth`` distinguishes subtotals from null labels.

    A native rollup with a distinct order count would shuffle every line once per level. Instead,
    each order is shuffled once as a set of pizzas and counted once in each group containing any of
    them.
    """
    pizzas = lines.withColumn("path", array(*_MENU_LEVELS))
    sales = pizzas.groupBy(*_MENU_LEVELS).agg(line_count(), units(), revenue())
    sales = sales.withColumn("group", explode(_rollup_prefixes(array(*_MENU_LEVELS))))
    group_keys = array_distinct(flatten(transform("items", _rollup_prefixes)))
    orders = distinct_baskets(pizzas, "order_id", "path").withColumn(
        "group", explode(group_keys)
    )
    totals = (
        sales.unionByName(orders, allowMissingColumns=True)
        .groupBy("group")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            total("weight").alias("orders"),
        )
    )
    labels = [
        get("group", depth).alias(name) for depth, name in enumerate(_MENU_LEVELS)
    ]
    return totals.select(size("group").alias("depth"), *labels, *totals.columns[1:])


def pair_cooccurrence(lines: DataFrame) -> DataFrame:
    """Return order counts, confidence and lift for each pair of pizza ids ordered together."""
    return item_pairs(lines, "order_id", "pizza_id").toDF(
        "pizza_a",
        "pizza_b",
        "orders_both",
        "orders_a",
        "orders_b",
        "confidence",
        "lift",
    )


def bundle_candidates(
    lines: DataFrame, min_orders: int = 10, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return the frequent itemsets of pizza names that meet ``min_orders`` and ``min_support``."""
    itemsets = frequent_itemsets(
        lines, "order_id", "pizza_name", min_orders, min_support
    )
    return itemsets.toDF("pizzas", "set_size", "orders", "support")


def _rollup_prefixes(path: Column) -> Column:
    return array(*[F.slice(path, 1, depth) for depth in range(len(_MENU_LEVELS) + 1)])
