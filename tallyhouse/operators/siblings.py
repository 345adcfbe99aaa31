"""Imputation and consistency checks across *siblings*: rows with the same key and different ids.

To avoid a row-level self-join, each operator first aggregates a key's rows to its distinct values,
so cost scales with the output size. Rows with a null key have no siblings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    count,
    lit,
    min_by,
    nullif,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.columns import to_column, columns
from tallyhouse.functions.matching import MatchKeyFn, exact
from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import FAN_OUT_SLICE_ROWS, skew_join
from tallyhouse.sources.workspace import materialize
from tallyhouse.tuning import add_optimization_barrier


def fill_from_siblings(
    df: DataFrame,
    key: str,
    id_col: str,
    col: str,
    match: MatchKeyFn = exact,
    donor_col: str | None = None,
) -> DataFrame:
    """Fill nulls in ``col`` from the donor: the lowest-id sibling with a non-null value.

    If set, ``donor_col`` is added with the donor's id. Only rows with a null ``col`` are shuffled
    with all their columns.
    """
    has_value = to_column(col).isNotNull()
    # Aggregating ids by raw key allows a hash aggregate. Key variants are then matched only for
    # keys with missing values, and only their donors' values are fetched.
    key_variants = df.groupBy(to_column(key).alias("_spelling")).agg(
        F.min(when(has_value, to_column(id_col))).alias("_donor"),
        bool_and(has_value).alias("_complete"),
    )
    key_variants = add_optimization_barrier(key_variants).withColumn(
        "_key", match("_spelling")
    )
    incomplete_keys = key_variants.join(
        key_variants.filter("NOT _complete").select("_key"), "_key", "left_semi"
    )
    candidates = df.filter(has_value).select(columns([key, id_col, col]))
    candidates = incomplete_keys.join(
        candidates.toDF("_spelling", "_donor", "_value"), ["_spelling", "_donor"]
    )
    donors = candidates.groupBy("_key").agg(
        F.min(struct("_donor", "_value")).alias("_first")
    )
    donors = donors.select("_key", "_first.*")

    null_rows = df.filter(~has_value).withColumn("_key", match(key))
    filled = skew_join(null_rows, donors, ["_key"], id_col, "left").withColumn(
        col, F.col("_value")
    )
    result = df.filter(has_value).unionByName(
        filled.select(*columns(df.columns), "_donor"), allowMissingColumns=True
    )
    return (
        result.withColumnRenamed("_donor", donor_col)
        if donor_col
        else result.drop("_donor")
    )


def sibling_candidates(
    df: DataFrame, key: str, id_col: str, col: str, match: MatchKeyFn = exact
) -> DataFrame:
    """Return the distinct sibling values, including null, for each row where ``col`` is null.

    Columns: the row's id and key, donor_id (the lowest sibling id with that value), candidate (that
    sibling's raw value) and sibling_count.
    """
    rows = _with_match_keys(df, key, id_col, col, match)
    null_rows = rows.filter(F.col("value").isNull()).select("_key", "id", "key")

    # A row is not its own sibling, so the null candidate also needs the second-lowest id.
    window = Window.partitionBy("_key").orderBy("id")
    second_ids = (
        null_rows.withColumn("place", row_number().over(window))
        .filter(F.col("place") == 2)
        .select("_key", F.col("id").alias("second_id"))
    )
    candidates = _distinct_values(rows).drop("key").join(second_ids, "_key", "left")
    joined = skew_join(
        null_rows, candidates, ["_key"], "id", slice_rows=FAN_OUT_SLICE_ROWS
    )
    donor_id = coalesce(nullif("first_id", "id"), "second_id")
    return joined.select(
        F.col("id").alias(id_col),
        F.col("key").alias(key),
        donor_id.alias("donor_id"),
        F.col("value").alias("candidate"),
        (F.col("holders") - F.col("value").isNull().cast("int")).alias("sibling_count"),
    ).filter(F.col("sibling_count") > 0)


def sibling_pairs(
    df: DataFrame,
    key: str,
    id_col: str,
    col: str,
    match: MatchKeyFn = exact,
    filled: bool = False,
) -> DataFrame:
    """Return the distinct ordered pairs of values, including null, from two different siblings.

    Columns: the key, value_a and value_b, each as its smallest raw variant within the key. With
    ``filled``, return the pairs that would exist after :func:`fill_from_siblings`, still in a
    single pass over the rows.
    """
    min_variants = [F.min(name).alias(name) for name in ("key", "value")]
    values = (
        _with_match_keys(df, key, id_col, col, match)
        .groupBy("_key", "_value")
        .agg(*min_variants, count("*").alias("holders"), F.min("id").alias("first_id"))
    )
    values = materialize(values.drop("_value"), "sibling-values")
    has_value = F.col("value").isNotNull()
    key_stats = values.groupBy("_key").agg(
        F.min("key").alias("key"),
        F.sum("holders").alias("members"),
        total(when(~has_value, F.col("holders"))).alias("lacking"),
        F.min(when(has_value & lit(filled), F.col("first_id"))).alias("donor"),
    )
    left_values = skew_join(
        values.drop("key"), key_stats.filter("members > 1"), ["_key"], "value"
    )
    right_values = values.select("_key", F.col("value").alias("value_b"))
    pairs = skew_join(
        left_values, right_values, ["_key"], "value", slice_rows=FAN_OUT_SLICE_ROWS
    )

    # If there is a donor, rows with a null value count towards the donor's value.
    filled_count = when(
        F.col("first_id") == F.col("donor"), F.col("lacking")
    ).otherwise(0)
    exists_after_fill = F.col("donor").isNull() | (
        has_value & F.col("value_b").isNotNull()
    )
    has_two_rows = ~F.col("value").eqNullSafe(F.col("value_b")) | (
        F.col("holders") + filled_count > 1
    )
    return pairs.filter(exists_after_fill & has_two_rows).select(
        F.col("key").alias(key), F.col("value").alias("value_a"), "value_b"
    )


def sibling_conflicts(
    df: DataFrame, key: str, id_col: str, col: str, match: MatchKeyFn = exact
) -> DataFrame:
    """Find keys with conflicting values and compare the donor value with the most frequent one.

    Columns: donor_id, the donor's raw key and donor_value, value_count, missing_count,
    majority_value, majority_count and donor_is_majority. Frequency ties are broken by lowest id.
    """
    has_value = F.col("value").isNotNull()
    donor = struct("first_id", "key", "value")
    majority = struct((-F.col("holders")).alias("rank"), "first_id", "value")
    summary = (
        _distinct_values(_with_match_keys(df, key, id_col, col, match))
        .groupBy("_key")
        .agg(
            F.min(when(has_value, donor)).alias("donor"),
            F.min(when(has_value, majority)).alias("majority"),
            count("value").alias("value_count"),
            total(when(~has_value, F.col("holders"))).alias("missing_count"),
        )
    )
    return summary.filter(F.col("value_count") > 1).select(
        F.col("donor.first_id").alias("donor_id"),
        F.col("donor.key").alias(key),
        F.col("donor.value").alias("donor_value"),
        "value_count",
        "missing_count",
        F.col("majority.value").alias("majority_value"),
        (-F.col("majority.rank")).alias("majority_count"),
        (F.col("donor.first_id") == F.col("majority.first_id")).alias(
            "donor_is_majority"
        ),
    )


def _with_match_keys(
    df: DataFrame, key: str, id_col: str, col: str, match: MatchKeyFn
) -> DataFrame:
    rows = df.select(columns([key, id_col, col])).toDF("key", "id", "value")
    match_keys = {"_key": match("key"), "_value": match("value")}
    return rows.filter(F.col("key").isNotNull()).withColumns(match_keys)


def _distinct_values(df: DataFrame) -> DataFrame:
    """Aggregate by key and value to a row count, the lowest id and that row's raw key and value."""
    return df.groupBy("_key", "_value").agg(
        count("*").alias("holders"),
        F.min("id").alias("first_id"),
        min_by("key", "id").alias("key"),
        min_by("value", "id").alias("value"),
    )
