"""Not-null, length and primary key constraints, which Parquet tables do not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, char_length, when

from tallyhouse.functions.columns import ColumnLike, to_column
from tallyhouse.operators.duplicates import dedupe_keep_first


def enforce_constraints(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnLike],
    not_null: Sequence[str] = (),
    max_length: Mapping[str, int] | None = None,
) -> DataFrame:
    """Drop rows that violate a constraint, then deduplicate by primary key, keeping the first."""
    for name in (*key, *not_null):
        df = df.filter(to_column(name).isNotNull())
    for name, limit in (max_length or {}).items():
        df = df.filter(
            to_column(name).isNull() | (char_length(to_column(name)) <= limit)
        )
    return dedupe_keep_first(df, key, order_by)


def violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of the rules whose condition is true, in order. Null is not a violation."""
    return array_remove(
        array(
            *[
                when(is_violated, name).otherwise("")
                for name, is_violated in rules.items()
            ]
        ),
        "",
    )
