"""Helpers for normalizing document tables and merging operator results back into them.

All operators follow the same rules:

* Null text is treated as an empty string, and text is never truncated.
* Only the columns named exactly ``doc_id`` and ``text`` are read, so other columns may have any
  name, including the name of a result column.
* An empty input produces an empty result with the usual schema.
* Row-wise operators return one row per input row, regardless of its id. Operators that compare
  documents drop rows with a null id and deduplicate by id, keeping the row with the
  lexicographically greatest text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, max_by, struct

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.workspace import materialize


def select_with_record(df: DataFrame, *column_names: str) -> DataFrame:
    """Select ``column_names`` by exact name, plus the full row as a ``record`` struct."""
    positional_df = df.toDF(*[f"c{position}" for position in range(len(df.columns))])
    selected_columns = [
        col(f"c{df.columns.index(name)}").alias(name) for name in column_names
    ]
    return positional_df.select(*selected_columns, struct("*").alias("record"))


def to_document_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Project each row to ``doc_id``, a non-null ``text``, ``extra_columns`` and ``record``."""
    return select_with_record(docs, "doc_id", "text", *extra_columns).withColumns(
        {
            "doc_id": col("doc_id").cast("long"),
            "text": coalesce(col("text").cast("string"), lit("")),
        }
    )


def to_unique_documents(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Like :func:`to_document_rows`, but deduplicated by id. Only duplicate ids are regrouped."""
    df = to_document_rows(docs, *extra_columns).filter(col("doc_id").isNotNull())
    duplicate_ids_df = (
        df.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if not duplicate_ids_df.count():
        return df
    duplicate_ids_df = materialize(duplicate_ids_df, "repeated-ids")
    unique_df = lookup_join(df, duplicate_ids_df, ["doc_id"], "text", "left_anti")
    duplicates_df = lookup_join(df, duplicate_ids_df, ["doc_id"], "text", "left_semi")
    sort_key = struct("text", col("record").cast("string"))
    deduplicated_df = duplicates_df.groupBy("doc_id").agg(
        max_by(struct(*df.columns), sort_key).alias("row")
    )
    return unique_df.unionByName(deduplicated_df.select("row.*"))


def clear_record_text(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Null the text in ``record`` (built from ``column_names``) to avoid transferring it twice."""
    field = df.schema["record"].dataType[column_names.index("text")]
    cleared_record = col("record").withField(field.name, lit(None).cast(field.dataType))
    return df.withColumn("record", cleared_record)


def restore_columns(
    df: DataFrame, column_names: Sequence[str], rewritten: bool = False
) -> DataFrame:
    """Expand ``record`` back into its original ``column_names``.

    If ``rewritten``, take the text from the ``text`` column and recompute ``n_chars`` if present.
    """
    fields = df.schema["record"].dataType
    values = [col("record")[field.name] for field in fields]
    if rewritten:
        values[column_names.index("text")] = col("text")
        if "n_chars" in column_names:
            position = column_names.index("n_chars")
            values[position] = length("text").cast(fields[position].dataType)
    return df.select(*values).toDF(*column_names)


def materialize_and_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "inner",
    spread_by: str = "doc_id",
) -> DataFrame:
    """Materialize and join ``lookup_df``, broadcasting it if small, otherwise salting hot keys."""
    return lookup_join(df, materialize(lookup_df, on), [on], spread_by, how)


def bounded_sample(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest ``row_hash``, a 64-bit hash unique to each row.

    Hashes too high to be selected are filtered out first. Otherwise every task would send its own
    top ``max_rows`` rows to a single partition.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(row_hash)
        .limit(max_rows)
    )
