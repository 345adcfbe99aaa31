"""Comparing two states of a keyed table, and turning one into the other."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tallyhouse.functions.columns import columns


def table_differences(old: DataFrame, new: DataFrame, *key: str) -> DataFrame:
    """The rows on which two tables differ, after an ``effect`` of 'insert', 'update' or 'delete'.

    A delete shows the old values and the others show the new ones. Nulls match.
    """
    row = struct(*columns(old.columns))
    before, after = col("_old"), col("_new")
    paired = old.select(*columns(key), row.alias("_old")).join(
        new.select(*columns(key), row.alias("_new")), list(key), "full"
    )
    effect = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    differing = paired.filter(~before.eqNullSafe(after))
    return differing.select(
        effect.alias("effect"), coalesce(after, before).alias("_row")
    ).select("effect", "_row.*")


def apply_differences(table: DataFrame, differences: DataFrame, key: str) -> DataFrame:
    """Apply the result of :func:`table_differences`."""
    current = differences.filter(col("effect") != "delete").drop("effect")
    return current.unionByName(table.join(differences, key, "left_anti"))
