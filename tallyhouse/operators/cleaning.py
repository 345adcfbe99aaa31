"""Row-level cleaning transforms. Each is a single projection, so chained steps run in one pass."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, raise_error, substring_index, when
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from tallyhouse.functions.columns import to_column, quote_identifier
from tallyhouse.functions.numbers import parse_number
from tallyhouse.functions.text import empty_to_null, nth_token


def is_blank(field: StructField) -> Column:
    """Check whether a value is an empty string or a numeric zero. Whitespace is not blank."""
    return expr(_blank_predicate_sql(field))


def blank_to_null(
    df: DataFrame, exclude: Collection[str] = (), zero_as_null: bool = False
) -> DataFrame:
    """Replace empty strings, and optionally zeros, with null in all columns not in ``exclude``.

    Use ``zero_as_null`` for tables whose loader wrote 0 for missing numbers.
    """
    target_types = (StringType, NumericType) if zero_as_null else StringType
    return df.withColumns(
        {
            field.name: expr(
                f"if({_blank_predicate_sql(field)}, NULL, {quote_identifier(field.name)})"
            )
            for field in df.schema
            if field.name not in exclude and isinstance(field.dataType, target_types)
        }
    )


def is_invalid_number(field: StructField) -> Column:
    """Check whether a string is non-empty and cannot be parsed as the field's numeric type."""
    return (
        empty_to_null(field.name).isNotNull()
        & parse_number(field.name, field.dataType).isNull()
    )


def coerce_types(df: DataFrame, schema: StructType, strict: bool = False) -> DataFrame:
    """Cast string columns to the numeric types declared in ``schema``.

    Empty strings become null. Other unparseable values also become null, or fail the job if
    ``strict`` is set.
    """
    parsed_cols = {}
    for field in schema:
        if isinstance(field.dataType, NumericType):
            parsed = parse_number(field.name, field.dataType)
            if strict:
                message = concat(
                    lit(f"Not a number in {field.name}: "), to_column(field.name)
                )
                parsed = when(is_invalid_number(field), raise_error(message)).otherwise(
                    parsed
                )
            parsed_cols[field.name] = parsed
    return df.withColumns(parsed_cols)


def update_columns(
    df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None
) -> DataFrame:
    """Apply ``assignments`` with SQL UPDATE semantics.

    All expressions are evaluated against the original row. Rows not matching ``where`` are
    unchanged.
    """
    if where is not None:
        assignments = {
            name: when(where, value).otherwise(to_column(name))
            for name, value in assignments.items()
        }
    return df.withColumns(dict(assignments))


def split_first_last(
    df: DataFrame,
    col: str,
    delimiter: str,
    first_col: str,
    last_col: str,
    trim: bool = False,
) -> DataFrame:
    """Add columns for the first and last tokens of a delimited string.

    If the delimiter is absent, both hold the whole string. Any middle tokens are discarded.
    """
    tokens = {
        first_col: substring_index(to_column(col), delimiter, 1),
        last_col: substring_index(to_column(col), delimiter, -1),
    }
    return df.withColumns(
        {name: F.trim(token) if trim else token for name, token in tokens.items()}
    )


def split_to_columns(
    df: DataFrame, col: str, delimiter: str, output_cols: Sequence[str]
) -> DataFrame:
    """Split ``col`` and assign its tokens to ``output_cols`` in order; see ``nth_token``."""
    return df.withColumns(
        {name: nth_token(col, delimiter, n) for n, name in enumerate(output_cols, 1)}
    )


def _blank_predicate_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"octet_length({quote_identifier(field.name)}) = 0"
    return (
        f"{quote_identifier(field.name)} = 0"
        if isinstance(field.dataType, NumericType)
        else "false"
    )
