"""Audit reports and data quality checks for the sales cleaning pipeline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, row_number, when

from tallyhouse.functions.columns import inline_rows
from tallyhouse.functions.dates import parse_long_date, parse_loose_date
from tallyhouse.functions.matching import folded
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import (
    delimiter_count,
    inner_text,
    empty_to_null,
    recode_values,
    register_functions,
)
from tallyhouse.operators.cleaning import is_blank, split_first_last
from tallyhouse.operators.duplicates import find_duplicates, with_match_keys
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.property.cleaning import (
    fill_addresses,
    has_unparseable_date,
    nullify_blanks,
)
from tallyhouse.plans.property.schema import (
    VACANCY_FLAG_MAPPING,
    PROPERTY_PARTS,
    RAW_SCHEMA,
    SALE_KEY,
)
from tallyhouse.sources.workspace import materialize


def date_statuses(raw: DataFrame) -> DataFrame:
    """Return each sale's raw and parsed date, with a status of 'ok', 'blank' or 'invalid'."""
    parsed = raw.select(
        "uniqueid", "saledate", parse_long_date("saledate").alias("newsaledate")
    )
    return parsed.withColumn(
        "status",
        when(col("newsaledate").isNotNull(), "ok")
        .when(empty_to_null("saledate").isNull(), "blank")
        .otherwise("invalid"),
    )


def propose_missing_dates(raw: DataFrame) -> DataFrame:
    """Return a proposed_date and its ``source`` for each sale whose cleaned date is null.

    The source is 'own_text' if lenient parsing succeeds, or 'same_deed' if all dated sales on the
    same deed share one date. Otherwise both columns are null.
    """
    deed_key = folded(empty_to_null("legalreference")).alias("deed")
    sales = raw.select(
        "uniqueid", "saledate", deed_key, parse_long_date("saledate").alias("date")
    )
    sales = materialize(sales, "sale-dates")
    deeds = sales.groupBy("deed").agg(
        F.min("date").alias("deed_date"), F.max("date").alias("last")
    )
    single_date_deeds = deeds.filter(col("deed_date") == col("last"))
    undated = sales.filter(col("date").isNull()).withColumn(
        "date", parse_loose_date("saledate")
    )
    source = when(col("date").isNotNull(), "own_text").when(
        col("deed_date").isNotNull(), "same_deed"
    )
    proposed_date = coalesce("date", "deed_date")
    return skew_join(undated, single_date_deeds, ["deed"], "uniqueid", "left").select(
        "uniqueid",
        "saledate",
        proposed_date.alias("proposed_date"),
        source.alias("source"),
    )


def address_sources(raw: DataFrame) -> DataFrame:
    """Return each sale's address and fill status: 'present', 'filled' (from donor_id) or 'unfilled'."""
    status = (
        when(col("donor_id").isNotNull(), "filled")
        .when(col("propertyaddress").isNull(), "unfilled")
        .otherwise("present")
    )
    filled = fill_addresses(nullify_blanks(raw), donor_col="donor_id")
    output_cols = ["uniqueid", "parcelid", "propertyaddress"]
    return filled.select(*output_cols, status.alias("status"), "donor_id")


def property_address_parts(raw: DataFrame) -> DataFrame:
    """Split each property address into street and city, with any discarded text in lost_text."""
    addresses = raw.select(
        "uniqueid", empty_to_null("propertyaddress").alias("propertyaddress")
    )
    address_parts = split_first_last(addresses, "propertyaddress", ",", *PROPERTY_PARTS)
    return address_parts.withColumn("lost_text", inner_text("propertyaddress", ","))


def owner_address_parts(raw: DataFrame) -> DataFrame:
    """Split each owner address into street, city and state using ``nth_token`` in Spark SQL."""
    spark = raw.sparkSession
    register_functions(spark)
    return spark.sql(
        """
        SELECT uniqueid, owneraddress,
               nth_token(owneraddress, ',', 1) AS newowneraddress,
               nth_token(owneraddress, ',', 2) AS newownercity,
               nth_token(owneraddress, ',', 3) AS newownerstate
        FROM {sales}
        WHERE owneraddress <> ''
        """,
        sales=raw,
    )


def count_flag_values(raw: DataFrame) -> DataFrame:
    """Count sales per vacancy flag 'before' and 'after' recoding, ranked by ascending count."""
    raw_counts = raw.groupBy(empty_to_null("soldasvacant").alias("flag")).count()
    stages = [
        {"stage": "before", "spelling": col("flag")},
        {
            "stage": "after",
            "spelling": recode_values("flag", VACANCY_FLAG_MAPPING, folded),
        },
    ]
    stage_counts = (
        raw_counts.select(inline_rows(stages), "count")
        .groupBy("stage", folded("spelling").alias("key"))
        .agg(
            F.min("spelling").alias("soldasvacant"), F.sum("count").alias("sale_count")
        )
    )
    rank_window = Window.partitionBy("stage").orderBy("sale_count", "soldasvacant")
    position = row_number().over(rank_window)
    return stage_counts.select(
        "stage", position.alias("position"), "soldasvacant", "sale_count"
    )


def removed_duplicates(raw: DataFrame) -> DataFrame:
    """Return each dropped duplicate with the retained sale's id and whether their owners differ."""
    owner_cols = ("ownername", "owneraddress")
    filled = fill_addresses(nullify_blanks(raw)).select(
        "uniqueid", *SALE_KEY, *owner_cols
    )
    keyed, key_cols = with_match_keys(filled, SALE_KEY, folded)
    sales = materialize(keyed.select("uniqueid", *key_cols, *owner_cols), "sale-keys")
    same_name, same_address = (
        folded(c).eqNullSafe(folded(col("kept")[c])) for c in owner_cols
    )
    return find_duplicates(sales, key_cols, ["uniqueid"]).select(
        "uniqueid",
        col("kept.uniqueid").alias("kept_id"),
        "row_num",
        "group_size",
        (~(same_name & same_address)).alias("owner_differs"),
    )


def checks_by_stage(raw: DataFrame) -> DataFrame:
    """Check for missing addresses and duplicate sales after each cleaning stage.

    The stages are nullifying blanks, filling addresses and deduplicating. The table is scanned
    once and aggregated by sale key; every stage is computed from that aggregate.
    """
    grouped = nullify_blanks(raw).groupBy(*SALE_KEY)
    grouped = grouped.agg(F.min("uniqueid").alias("uniqueid"), count("*").alias("rows"))
    grouped = materialize(grouped, "sales-as-written")
    # Deduplication keeps one row per group of filled sales, so both stages share the same groups.
    post_fill_counts = {"filled": col("rows"), "deduplicated": lit(1)}
    pre_fill_checks = _check_sales(grouped, {"blanked": col("rows")})
    return pre_fill_checks.union(
        _check_sales(fill_addresses(grouped), post_fill_counts)
    )


def _check_sales(sales: DataFrame, stage_counts: dict[str, Column]) -> DataFrame:
    """Return one row per check and stage, given each stage's row count per sale key."""
    keyed, key_cols = with_match_keys(sales, SALE_KEY, folded)
    groups = keyed.groupBy(*key_cols).agg(
        F.sum("rows").alias("rows"), (count("propertyaddress") == 0).alias("lacking")
    )
    checks = [
        {
            "stage": stage,
            "check_name": name,
            "rows_checked": total(row_count),
            "violations": total(violations),
        }
        for stage, row_count in stage_counts.items()
        for name, violations in [
            ("missing_address", when(col("lacking"), row_count)),
            ("duplicate_sale", row_count - 1),
        ]
    ]
    return groups.agg(inline_rows(checks)).withColumn("passed", col("violations") == 0)


def count_rule_effects(raw: DataFrame) -> DataFrame:
    """Count the raw rows that each cleaning rule modifies, drops text from or removes, per column."""
    recoded = recode_values("soldasvacant", VACANCY_FLAG_MAPPING, folded)
    row_rules = {
        **{
            ("blanked", field.name): is_blank(field)
            for field in RAW_SCHEMA
            if field.nullable
        },
        ("date_unreadable", "saledate"): has_unparseable_date(),
        ("piece_lost", "owneraddress"): delimiter_count("owneraddress", ",") >= 3,
        ("flag_recoded", "soldasvacant"): recoded != col("soldasvacant"),
    }
    row_effects = _aggregate_effects(
        raw, {rule: count_if(condition) for rule, condition in row_rules.items()}
    )

    filled = fill_addresses(nullify_blanks(raw), donor_col="donor_id")
    keyed, key_cols = with_match_keys(filled, SALE_KEY, folded)
    group_counts = keyed.groupBy(*key_cols).agg(
        count("donor_id").alias("filled"),
        count_if(delimiter_count("propertyaddress", ",") >= 2).alias("cut"),
        (count("*") - 1).alias("removed"),
    )
    group_rules = {
        ("address_filled", "propertyaddress"): total("filled"),
        ("piece_lost", "propertyaddress"): total("cut"),
        ("duplicate_removed", "uniqueid"): total("removed"),
    }
    return row_effects.union(_aggregate_effects(group_counts, group_rules))


def _aggregate_effects(df: DataFrame, count_exprs: dict) -> DataFrame:
    rows = [
        {"rule": rule, "column_name": col_name, "affected_rows": count_expr}
        for (rule, col_name), count_expr in count_exprs.items()
    ]
    return df.agg(inline_rows(rows))
