"""Data quality for order lines: previews, row-level validation, fuzzy matching and delays."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    char_length,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from tallyhouse.functions.columns import columns
from tallyhouse.functions.dates import (
    hour_of_day,
    is_valid_time,
    timestamp_seconds,
    wall_clock_seconds,
)
from tallyhouse.functions.matching import folded
from tallyhouse.functions.text import plain_capitals
from tallyhouse.operators.aggregates import aggregate_high_cardinality
from tallyhouse.operators.constraints import violated_rules
from tallyhouse.operators.joins import SLICE_ROWS, lookup_join
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.ranking import head
from tallyhouse.operators.spelling import (
    deletion_keys,
    assign_one_edit_groups,
    two_edit_distance,
)
from tallyhouse.plans.orders.measures import line_count, units
from tallyhouse.sources.catalog import route_to_tables
from tallyhouse.sources.workspace import materialize
from tallyhouse.tuning import (
    repartition_across_cores,
    evaluate_once,
    repartition_by_row_count,
)

SOUND_TABLE = "sound_lines"
QUARANTINE_TABLE = "quarantined_lines"
_BROADCAST_IDS = 1_000_000
_SPACES = r"[\x09-\x0D\p{Z}]+"
_SEPARATORS = r"[ _./\p{Pd}]+"


def preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows with their position, sorted by all columns for determinism."""
    rows = sort_array(collect_list(struct(*columns(lines.columns))))
    numbered = head(lines, n).agg(posexplode(rows).alias("index", "row"))
    return numbered.select((col("index") + 1).alias("position"), "row.*")


def with_rule_violations(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the validation rules that each row violates."""
    id_counts = aggregate_high_cardinality(
        lines, ["line_id"], count("*").alias("times_sent")
    )
    duplicates = materialize(id_counts.filter(col("times_sent") > 1), "repeated-lines")
    entry = struct("pizza_name", "pizza_category", "unit_price").alias("entry")
    counted = _with_duplicate_counts(lines, duplicates)
    joined = lookup_join(
        counted, menu.select("pizza_id", entry), ["pizza_id"], "line_id", "left"
    )

    expected_price = col("quantity") * col("entry.unit_price")
    name_mismatch = col("pizza_name") != col("entry.pizza_name")
    category_mismatch = col("pizza_category") != col("entry.pizza_category")
    rules = {
        "missing_value": greatest(*map(isnull, columns(lines.columns))),
        "bad_time": ~is_valid_time("order_time"),
        "bad_quantity": col("quantity") <= 0,
        "unknown_pizza": col("pizza_id").isNotNull() & col("entry").isNull(),
        "label_mismatch": name_mismatch | category_mismatch,
        "price_mismatch": col("total_price") != expected_price,
        "repeated_line": col("times_sent").isNotNull(),
    }
    return joined.select(*lines.columns, violated_rules(rules).alias("rules"))


def validate_lines(lines: DataFrame, menu: DataFrame, database: str) -> DataFrame:
    """Route lines to the valid or quarantine table, and count violations per line_id and rule."""
    _, quarantined = route_to_tables(
        with_rule_violations(lines, menu),
        f"{database}.validated_lines",
        when(size("rules") == 0, SOUND_TABLE).otherwise(QUARANTINE_TABLE),
        {SOUND_TABLE: lines.columns, QUARANTINE_TABLE: [*lines.columns, "rules"]},
    )
    violations = quarantined.select("line_id", explode("rules").alias("rule"))
    return aggregate_high_cardinality(
        violations, ["line_id", "rule"], count("*").alias("row_count")
    )


def menu_matches(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Fuzzy-match each off-menu pizza_id to a menu_id, keeping only unambiguous matches.

    Matching ignores case, accents and surrounding spaces. If there is no exact match, it falls back
    to entries at edit distance 1 (one deletion, insertion or substitution).
    """
    entries = menu.select(col("pizza_id").alias("menu_id"))
    unmatched = (
        lines.select("pizza_id").dropna().distinct().join(menu, "pizza_id", "left_anti")
    )
    ids = unmatched.unionByName(entries, allowMissingColumns=True)
    ids = materialize(
        ids.withColumn("id", trim(coalesce("pizza_id", "menu_id"))), "pizza-ids"
    )

    def match_on_key(keyed: DataFrame, edits: int) -> DataFrame:
        source, target = (
            keyed.select(name, "key").dropna() for name in ("pizza_id", "menu_id")
        )
        return source.join(target, "key").select(
            "pizza_id", "menu_id", lit(edits).alias("edits")
        )

    normalized = ids.withColumn("spelling", plain_capitals("id"))
    has_both_sides = least(count("pizza_id"), count("menu_id")) > 0
    edit_groups = assign_one_edit_groups(
        normalized, "spelling", promising=has_both_sides
    )
    candidates = match_on_key(ids.withColumn("key", folded("id")), 0).union(
        match_on_key(edit_groups.withColumnRenamed("edit_group", "key"), 1)
    )
    return _keep_unique_best_matches(candidates)


def typed_menu_matches(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Fuzzy-match manually entered ids, with more tolerance than :func:`menu_matches`.

    Matching ignores case, accents, surrounding whitespace and separator type. An id matches the
    unique nearest entry within edit distance 2, where an adjacent transposition is one edit.
    """

    def normalize(column: str) -> Column:
        trimmed = trim(regexp_replace(plain_capitals(column), _SPACES, " "))
        return regexp_replace(trimmed, _SEPARATORS, "_")

    entries = menu.select(col("pizza_id").alias("menu_id"))
    entries = entries.withColumn("listed", evaluate_once(normalize("menu_id")))
    entries = materialize(
        entries.withColumn("key", explode(deletion_keys("listed"))), "menu-ids"
    )
    max_length = entries.agg(F.max(char_length("listed"))).first()[0] or 0

    unmatched = (
        lines.select("pizza_id").dropna().distinct().join(menu, "pizza_id", "left_anti")
    )
    normalized = repartition_across_cores(unmatched, "pizza_id").withColumn(
        "typed", evaluate_once(normalize("pizza_id"))
    )
    # Longer ids cannot be within two edits of any menu entry.
    normalized = normalized.filter(char_length("typed") <= max_length + 2)
    keyed = normalized.withColumn("key", explode(deletion_keys("typed")))
    pairs = lookup_join(keyed, entries, ["key"], "pizza_id").drop("key").distinct()
    candidates = pairs.withColumn(
        "edits", evaluate_once(two_edit_distance("typed", "listed"))
    )
    return _keep_unique_best_matches(candidates.dropna(subset="edits"))


def off_menu_ids(
    lines: DataFrame,
    menu: DataFrame,
    matcher: Callable[[DataFrame, DataFrame], DataFrame] = menu_matches,
) -> DataFrame:
    """Return each off-menu pizza_id with its line count, units and matched menu_id, if any."""
    sales = (
        lines.dropna(subset="pizza_id").groupBy("pizza_id").agg(line_count(), units())
    )
    off_menu = materialize(sales.join(menu, "pizza_id", "left_anti"), "off-menu")
    matched = off_menu.join(matcher(off_menu, menu), "pizza_id", "left")
    return matched.select("pizza_id", "menu_id", "line_count", "units")


def delays_by_hour(lines: DataFrame) -> DataFrame:
    """Summarize row counts and order-to-arrival delay in seconds per shop and arrival hour."""
    keys = ["shop_id", "arrival_hour"]
    delay = timestamp_seconds("received_at") - wall_clock_seconds(
        "order_date", "order_time"
    )
    arrivals = lines.dropna(subset="shop_id").select(
        "shop_id",
        hour_of_day("received_at").alias("arrival_hour"),
        (col("received_at").cast("date") > col("order_date")).alias("is_late"),
        evaluate_once(delay).alias("delay"),
    )
    counts = arrivals.groupBy(*keys).agg(
        line_count(),
        count_if("is_late").alias("late_lines"),
        count("delay").alias("timed_lines"),
        F.max("delay").alias("max_delay"),
    )
    quantiles = exact_quantiles(
        arrivals, keys, "delay", {"median_delay": 0.5, "p99_delay": 0.99}
    )
    return counts.join(quantiles, keys, "left").select(
        *keys,
        "line_count",
        "late_lines",
        "timed_lines",
        "median_delay",
        "p99_delay",
        "max_delay",
    )


def _with_duplicate_counts(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add ``times_sent`` for duplicate ids. Above the broadcast limit, broadcast only hot keys."""
    if repeated.count() <= _BROADCAST_IDS:
        return lines.join(broadcast(repeated), "line_id", "left")
    hot_keys = broadcast(repeated.filter(col("times_sent") > SLICE_ROWS))
    row_count = lines.count()
    unskewed = repartition_by_row_count(
        lines.join(hot_keys, "line_id", "left_anti"), row_count, "line_id"
    )
    id_counts = repartition_by_row_count(repeated, row_count, "line_id").hint(
        "shuffle_hash"
    )
    return unskewed.join(id_counts, "line_id", "left").unionByName(
        lines.join(hot_keys, "line_id")
    )


def _keep_unique_best_matches(candidates: DataFrame) -> DataFrame:
    best_matches = candidates.groupBy("pizza_id").agg(
        F.min(struct("edits", "menu_id"))["menu_id"].alias("menu_id"),
        F.max(struct(-col("edits"), "menu_id"))["menu_id"].alias("rival"),
    )
    return best_matches.filter(col("menu_id") == col("rival")).drop("rival")
