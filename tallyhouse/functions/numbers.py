"""Numeric parsing and null-safe sums and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, try_divide, when
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StructField

from tallyhouse.functions.columns import ColumnLike, to_column

MONEY_SUM_TYPE = "decimal(28,2)"

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def parse_number(text: ColumnLike, data_type: DataType) -> Column:
    """Parse plain digits, with an optional sign and surrounding spaces, as the given numeric type.

    Non-integral types also accept a fractional part. Any other input returns null, such as
    ``120,000``, ``$5``, ``1e3`` or an out-of-range value.
    """
    text = to_column(text)
    pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _DECIMAL_PATTERN
    )
    number = when(text.rlike(pattern), text.try_cast(data_type))
    if isinstance(data_type, FloatType | DoubleType):
        return when(F.abs(number) < float("inf"), number)
    return number


def nan_to_null(field: StructField) -> Column:
    """Replace NaN with null in the field's column, so that aggregates ignore both."""
    value = to_column(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        return when(~isnan(value), value)
    return value


def positive_or_null(value: ColumnLike) -> Column:
    """Return the value if it is positive, otherwise null."""
    value = to_column(value)
    return when(value > 0, value)


def total(value: ColumnLike) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(to_column(value)), lit(0))


def sum_money(value: ColumnLike) -> Column:
    """Return :func:`total` as an exact decimal, independent of summation order."""
    return total(value).cast(MONEY_SUM_TYPE)


def safe_divide(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Divide as doubles without rounding, returning null if the divisor is 0 or null."""
    return try_divide(
        to_column(dividend).cast("double"), to_column(divisor).cast("double")
    )
