"""Helpers for referencing columns and exploding one row into several."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct

ColumnLike = Column | str


def quote_identifier(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_column(value: ColumnLike) -> Column:
    """Convert a literal column name to a Column. Column expressions pass through unchanged."""
    return col(quote_identifier(value)) if isinstance(value, str) else value


def columns(values: Iterable[ColumnLike]) -> list[ColumnLike]:
    """Quote column names for ``select``, ``groupBy``, etc., leaving expressions unchanged."""
    return [
        quote_identifier(value) if isinstance(value, str) else value for value in values
    ]


def inline_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator column that emits one row per mapping of names to Columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))
