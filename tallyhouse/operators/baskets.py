"""Market basket analysis. Baskets are deduplicated first, so each is exploded only once."""

import functools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tallyhouse.functions.columns import columns
from tallyhouse.functions.numbers import safe_divide, total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.workspace import materialize


def distinct_baskets(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return each distinct basket as sorted ``items``, with its occurrence count as ``weight``."""
    line_items = (
        df.select(columns([basket_col, item_col])).toDF("basket", "item").dropna()
    )
    baskets = line_items.groupBy("basket").agg(
        sort_array(collect_set("item")).alias("items")
    )
    return materialize(
        baskets.groupBy("items").agg(count("*").alias("weight")), "baskets"
    )


def item_pairs(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Compute co-occurrence metrics for every pair of items that appear in the same basket.

    Columns: item_a < item_b, baskets_both, baskets_a, baskets_b, confidence and lift. Pairs are
    aggregated map-side as they are generated, and no minimum support is applied.
    """
    baskets = distinct_baskets(df, basket_col, item_col)
    exploded_df = baskets.select("*", posexplode("items").alias("at", "item_a"))
    pair_counts = (
        exploded_df.select(
            "item_a", explode(_remaining_items()).alias("item_b"), "weight"
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("baskets_both"))
    )
    item_counts = exploded_df.groupBy("item_a").agg(F.sum("weight").alias("baskets_a"))
    joined_df = pair_counts.join(item_counts, "item_a").join(
        item_counts.toDF("item_b", "baskets_b"), "item_b"
    )
    confidence = safe_divide("baskets_both", "baskets_a")
    support_b = safe_divide("baskets_b", baskets.agg(F.sum("weight")).scalar())
    return joined_df.select(
        "item_a",
        "item_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        (confidence / support_b).alias("lift"),
    )


def frequent_itemsets(
    df: DataFrame, basket_col: str, item_col: str, min_count: int, min_support: Fraction
) -> DataFrame:
    """Find all itemsets that occur in at least ``min_count`` baskets and meet ``min_support``.

    Columns: itemset (sorted), set_size, baskets and support. Each pass extends the itemsets by one
    item and prunes the infrequent ones. Unlike FP-growth, no step needs all of an item's baskets
    in a single task.
    """
    baskets = distinct_baskets(df, basket_col, item_col)
    basket_count = baskets.agg(total("weight")).first()[0]
    threshold = max(min_count, math.ceil(basket_count * min_support))

    # Each row pairs a frequent itemset (the prefix) with the suffix of a basket that contains it.
    projected_df = baskets.withColumn("itemset", F.slice("items", 1, 0))
    levels = []
    while not levels or not projected_df.isEmpty():
        candidates = projected_df.select(
            "*", posexplode("items").alias("at", "item")
        ).withColumn("itemset", concat("itemset", array("item")))
        counts_df = candidates.groupBy("itemset").agg(F.sum("weight").alias("baskets"))
        levels.append(
            materialize(counts_df.filter(col("baskets") >= threshold), "itemsets")
        )
        extendable_df = candidates.filter(col("at") + 1 < size("items"))
        frequent_df = lookup_join(
            extendable_df, levels[-1], ["itemset"], "items", "left_semi"
        )
        suffix_groups = frequent_df.groupBy(
            "itemset", _remaining_items().alias("items")
        )
        projected_df = materialize(
            suffix_groups.agg(F.sum("weight").alias("weight")), "baskets"
        )

    return functools.reduce(DataFrame.union, levels).select(
        "itemset",
        size("itemset").alias("set_size"),
        "baskets",
        safe_divide("baskets", lit(basket_count)).alias("support"),
    )


def _remaining_items() -> Column:
    return F.slice("items", col("at") + 2, size("items"))
