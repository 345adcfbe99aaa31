"""Deduplicate and repair raw point-of-sale rows into a clean table with one row per line_id."""

import dataclasses
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.dates import is_valid_time
from tallyhouse.operators.cleaning import blank_to_null
from tallyhouse.operators.constraints import violated_rules
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.profiling import null_counts
from tallyhouse.plans.orders.quality import menu_matches
from tallyhouse.sources.catalog import snapshot_table
from tallyhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

CLEAN_TABLE = "lines_clean"
GAPS_TABLE = "lines_clean_gaps"

# Order-level columns, shared by all lines of an order.
_ORDER_COLUMNS = ("shop_id", "order_date", "order_time")


@dataclasses.dataclass(frozen=True)
class CleaningResult:
    """The saved clean lines and their remaining null counts per column."""

    lines: DataFrame
    gaps: DataFrame


def clean_lines(raw: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the latest row per line_id, repaired using the rest of its order and the menu.

    Adds ``copies`` (the line's raw row count) and ``repaired`` (the names of the changed columns).
    """
    valid_time = when(is_valid_time("order_time"), col("order_time"))
    lines = _deduplicate_lines(raw).select("sent.*", "copies", "sent")
    lines = blank_to_null(lines).withColumn("order_time", valid_time)
    lines = _repair_from_menu(_fill_from_order(lines), menu)
    changed = {name: ~col(name).eqNullSafe(col("sent")[name]) for name in raw.columns}
    return lines.select(
        *raw.columns, "copies", violated_rules(changed).alias("repaired")
    )


def run_cleaning(raw: DataFrame, menu: DataFrame, database: str) -> CleaningResult:
    """Overwrite the clean table and its null count report. The raw table is not modified."""
    lines = snapshot_table(clean_lines(raw, menu), f"{database}.{CLEAN_TABLE}")
    null_report = snapshot_table(
        null_counts(lines.select(raw.columns)), f"{database}.{GAPS_TABLE}"
    )
    log.info(
        "Cleaned %s.%s; %s counts the values still missing",
        database,
        CLEAN_TABLE,
        GAPS_TABLE,
    )
    return CleaningResult(lines, null_report)


def _deduplicate_lines(raw: DataFrame) -> DataFrame:
    """Return the latest row (``sent``) and the row count (``copies``) per line_id.

    Ties on received_at go to the greatest row, comparing the remaining columns in order.
    """
    other_columns = [name for name in raw.columns if name != "received_at"]
    latest = raw.groupBy("line_id").agg(
        F.max(struct("received_at", *other_columns)).alias("sent"),
        count("*").alias("copies"),
    )
    return materialize(latest.drop("line_id"), "latest-lines")


def _fill_from_order(lines: DataFrame) -> DataFrame:
    """Fill nulls in order-level columns with the order's first non-null value by line_id."""
    has_null = greatest(*map(isnull, _ORDER_COLUMNS))
    incomplete = materialize(
        lines.filter(has_null).select("order_id").dropna().distinct(), "orders"
    )
    first_non_nulls = [
        min_by(name, when(col(name).isNotNull(), col("line_id"))).alias(name)
        for name in _ORDER_COLUMNS
    ]
    candidate_lines = lookup_join(
        lines, incomplete, ["order_id"], "line_id", "left_semi"
    )
    fill_values = candidate_lines.groupBy("order_id").agg(
        struct(*first_non_nulls).alias("offer")
    )
    joined = lookup_join(
        lines, materialize(fill_values, "offers"), ["order_id"], "line_id", "left"
    )
    return joined.withColumns(
        {name: coalesce(name, f"offer.{name}") for name in _ORDER_COLUMNS}
    )


def _repair_from_menu(lines: DataFrame, menu: DataFrame) -> DataFrame:
    matches = materialize(menu_matches(lines, menu), "matches")
    matched = lookup_join(lines, matches, ["pizza_id"], "line_id", "left")
    matched = matched.withColumn("pizza_id", coalesce("menu_id", "pizza_id"))
    entry = struct("pizza_name", "pizza_category", "unit_price").alias("entry")
    joined = lookup_join(
        matched, menu.select("pizza_id", entry), ["pizza_id"], "line_id", "left"
    )
    # Guard against overflow. A price has at most 16 integer digits, well below this limit.
    in_range = F.abs(col("quantity").cast("double") * col("entry.unit_price")) < 1e18
    price = when(in_range, col("quantity") * col("entry.unit_price"))
    return joined.withColumns(
        {
            "pizza_name": coalesce("entry.pizza_name", "pizza_name"),
            "pizza_category": coalesce("entry.pizza_category", "pizza_category"),
            "total_price": coalesce("total_price", price.try_cast("decimal(18,2)")),
        }
    )
