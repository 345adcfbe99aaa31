"""Read multiple XLSX workbooks into a single typed DataFrame.

:func:`read_sheet_rows` reads the raw cells of one sheet per workbook. :func:`infer_columns` and
:func:`with_typed_columns` infer and apply a schema using native Spark expressions. Use
:func:`read_sheet_cells` for workbooks with an unknown layout.
"""

import functools
import itertools
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    date_from_unix_date,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    lit,
    lpad,
    raise_error,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.columns import columns
from tallyhouse.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_seconds,
    wall_clock_timestamp,
)
from tallyhouse.sources import decoding
from tallyhouse.sources.archives import unpack
from tallyhouse.sources.workspace import materialize
from tallyhouse.tuning import add_optimization_barrier, repartition_across_cores

# Excel's column limit per sheet.
MAX_COLUMNS = 16_384
# Each workbook is held in a single binary value, which Spark limits to less than 2 GiB.
MAX_WORKBOOK_BYTES = 2**31 - 2**27

# Serial numbers in Excel's 1900 date system for: the nonexistent 29 February 1900; 1 January 1970;
# 31 December 9999; and 1 January 1904, which is day 0 of the 1904 date system.
_FALSE_LEAP_DAY = 60
_UNIX_EPOCH = 25_569
_MAX_DATE_SERIAL = 2_958_465
_EPOCH_1904_OFFSET = 1_462


def extract_workbooks(
    archives: DataFrame, max_bytes: int = MAX_WORKBOOK_BYTES
) -> DataFrame:
    """Extract ``*.xlsx`` archive members as member_no, member and content, and repartition them.

    An unreadable archive yields one row with only a ``reason``, to be reported downstream. A
    workbook larger than ``max_bytes`` fails the job instead of being silently dropped. Other
    members have no size limit.
    """
    source_cols = columns(name for name in archives.columns if name != "content")
    members = unpack(archives, "%.xlsx", max_bytes).filter(col("status") != "empty")
    size_error = raise_error(
        concat("member", lit(f" is larger than {max_bytes} bytes"))
    )
    content = (
        when(col("chunk_no") > 0, size_error).otherwise(col("content")).alias("content")
    )
    workbooks = members.select(*source_cols, "member_no", "member", content, "reason")
    return repartition_across_cores(workbooks, *source_cols, "member_no")


def read_sheet_rows(files: DataFrame, sheet: int | str = 0) -> DataFrame:
    """Read the non-empty rows of one sheet from each workbook in the ``content`` column.

    ``sheet`` is a name or a zero-based index in tab order. Adds row_type ('header', 'data' or
    'unreadable'), sheet_row, date1904, cells (a map from column name to kind and raw value) and
    reason (the error for an unreadable workbook). Formula cells return their cached value.
    """
    decode = functools.partial(decoding.named_rows, sheet=sheet)
    return _decode_files(files, decode, decoding.SHEET_FIELDS)


def read_sheet_cells(files: DataFrame, sheet: int | str | None = None) -> DataFrame:
    """Return one typed row per non-empty cell below row 1, from one ``sheet`` or all sheets.

    Adds sheet_name, the one-based sheet_no, sheet_row and column_no, the ``header`` from row 1, and
    a ``kind`` that indicates which value is set: text_value for 'text', 'error' and 'boolean',
    number_value for 'number' and 'time' (a fraction of a day), datetime_value for 'datetime'. An
    unreadable workbook yields one row with only a ``reason``.
    """
    decode = functools.partial(decoding.placed_rows, sheet=sheet)
    rows = _decode_files(files, decode, decoding.CELL_FIELDS)
    cells = rows.withColumn("cell", explode_outer("cells")).drop("cells")
    cells = add_optimization_barrier(
        cells.withColumn("moment", _parse_cell_value(col("cell"), "timestamp"))
    )
    kind = col("cell.kind")
    value = col("cell.value")
    is_date = kind.isin("date", "iso_date")
    boolean_text = when(kind == "boolean", value.isin("1", "true").cast("string"))
    return cells.select(
        *columns(rows.drop("date1904", "cells", "reason").columns),
        "cell.column_no",
        "cell.header",
        when(is_date, "datetime").otherwise(kind).alias("kind"),
        boolean_text.when(kind.isin("text", "error"), value).alias("text_value"),
        when(kind.isin("number", "time"), value.try_cast("double")).alias(
            "number_value"
        ),
        when(is_date, _cell_to_timestamp(col("moment"))).alias("datetime_value"),
        "reason",
    )


def with_typed_columns(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Replace date1904 and cells from :func:`read_sheet_rows` with the columns in ``schema``.

    Supported types are 'string', 'bigint', 'date', 'timestamp' (no time zone, second precision),
    'time' (an ``HH:mm:ss`` string) and Spark's fractional types. Missing, empty, error and
    type-mismatched cells become null. Duplicate names (case-insensitive) get a suffix, e.g. ``_2``.
    """
    other_cols = [name for name in rows.columns if name not in ("date1904", "cells")]
    dtypes = {f"_cell_{n}": dtype for n, dtype in enumerate(schema.values())}
    cells = rows.withColumns({c: col("cells")[name] for c, name in zip(dtypes, schema)})
    parsed = cells.withColumns(
        {c: _parse_cell_value(col(c), dtype) for c, dtype in dtypes.items()}
    )
    converters = {
        "date": _cell_to_date,
        "timestamp": _cell_to_timestamp,
        "time": _day_fraction_to_time,
    }
    values = [
        converters[dtype](col(c)) if dtype in converters else c
        for c, dtype in dtypes.items()
    ]
    typed = add_optimization_barrier(parsed.drop("cells")).select(
        *columns(other_cols), *values
    )
    return typed.toDF(*_deduplicate_names([*other_cols, *schema]))


def infer_columns(rows: DataFrame) -> DataFrame:
    """Count cells by kind for each column from :func:`read_sheet_rows` and infer its type."""
    kind = col("cell.kind")
    number = col("cell.value").try_cast("double")
    cells = rows.select(explode("cells").alias("column_name", "cell")).withColumn(
        "kind",
        when(kind == "number", when(number % 1 == 0, "whole").otherwise("fraction"))
        .when(kind == "iso_date", "date")
        .when(kind.isin("error", "boolean"), "other")
        .otherwise(kind),
    )
    counts = cells.groupBy("column_name").agg(
        count_if(col("kind") == "header").alias("workbooks"),
        *[
            count_if(col("kind") == name).alias(f"{name}_cells")
            for name in ("text", "whole", "fraction", "date", "time", "other")
        ],
    )
    numeric_count = col("whole_cells") + col("fraction_cells")
    max_count = greatest("text_cells", numeric_count, "date_cells", "time_cells")
    return counts.withColumn(
        "inferred_type",
        when(col("text_cells") == max_count, "string")
        .when(
            numeric_count == max_count,
            when(col("fraction_cells") > 0, "double").otherwise("bigint"),
        )
        .when(col("date_cells") == max_count, "date")
        .otherwise("time"),
    )


def xlsx_load(
    files: DataFrame, schema: Mapping[str, str] | None = None, sheet: int | str = 0
) -> DataFrame:
    """Load the data rows of one sheet from all readable workbooks.

    The sheet's columns follow the other columns of ``files``. Without a ``schema``, column names
    and types are inferred from every cell, and the columns are sorted by name.
    """
    rows = read_sheet_rows(files, sheet)
    if schema is None:
        rows = materialize(rows, "sheets")
        inferred_cols = infer_columns(rows).orderBy("column_name").take(MAX_COLUMNS + 1)
        if len(inferred_cols) > MAX_COLUMNS:
            raise ValueError(
                f"The workbooks have over {MAX_COLUMNS} headers; name the columns."
            )
        schema = {row.column_name: row.inferred_type for row in inferred_cols}
    data_rows = rows.filter(col("row_type") == "data")
    return with_typed_columns(data_rows.drop("row_type", "reason"), schema)


def _decode_files(files: DataFrame, decode: Callable, fields: str) -> DataFrame:
    """Decode the files, preserving any upstream error in ``reason``."""
    if "reason" not in files.columns:
        return decoding.expand_files(files, decode, fields)
    rows = decoding.expand_files(
        files.withColumnRenamed("reason", "_reason"), decode, fields
    )
    return rows.withColumn("reason", coalesce("_reason", "reason")).drop("_reason")


def _deduplicate_names(names: Iterable[str]) -> list[str]:
    seen = {}
    for name in names:
        candidates = itertools.chain(
            [name], (f"{name}_{n}" for n in itertools.count(2))
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen[unique_name.lower()] = unique_name
    return list(seen.values())


def _parse_cell_value(cell: Column, data_type: str) -> Column:
    """Parse a cell value. Dates and timestamps become a struct with ``serial`` or ``iso`` set."""
    if data_type == "string":
        return when(cell["kind"] == "text", cell["value"])
    numeric_text = when(cell["kind"].isin("number", "date", "time"), cell["value"])
    number = numeric_text.try_cast("double")
    if data_type == "bigint":
        integer = when(number % 1 == 0, number.try_cast("bigint"))
        return coalesce(numeric_text.try_cast("bigint"), integer)
    if data_type in ("date", "timestamp"):
        iso = when(cell["kind"] == "iso_date", cell["value"]).try_cast("timestamp_ntz")
        return struct(number.alias("serial"), iso.alias("iso"))
    return number if data_type == "time" else numeric_text.try_cast(data_type)


def _cell_to_date(stored: Column) -> Column:
    return coalesce(_serial_to_date(stored["serial"]), stored["iso"].cast("date"))


def _cell_to_timestamp(stored: Column) -> Column:
    midnight = (
        unix_date(_serial_to_date(stored["serial"])).cast("bigint") * SECONDS_PER_DAY
    )
    serial_seconds = midnight + floor(stored["serial"] % 1 * SECONDS_PER_DAY + 0.5)
    iso_seconds = timestamp_seconds(stored["iso"] + expr("INTERVAL 0.5 SECOND"))
    return wall_clock_timestamp(coalesce(serial_seconds, iso_seconds))


def _serial_to_date(serial: Column) -> Column:
    days = floor(when(serial.between(0, _MAX_DATE_SERIAL + 1), serial))
    day = (
        when(col("date1904"), days + _EPOCH_1904_OFFSET)
        .when(days > _FALSE_LEAP_DAY, days)
        .when(days.between(1, _FALSE_LEAP_DAY - 1), days + 1)
    )
    return when(
        day <= _MAX_DATE_SERIAL, date_from_unix_date((day - _UNIX_EPOCH).cast("int"))
    )


def _day_fraction_to_time(fraction: Column) -> Column:
    """Format a day fraction as ``HH:mm:ss``. The last half second of a day rounds to 00:00:00."""
    valid_fraction = when((fraction >= 0) & (fraction < 1), fraction)
    seconds = floor(valid_fraction * SECONDS_PER_DAY + 0.5) % SECONDS_PER_DAY
    parts = (floor(seconds / SECONDS_PER_HOUR), floor(seconds / 60) % 60, seconds % 60)
    hour, minute, second = (lpad(part.cast("string"), 2, "0") for part in parts)
    return concat(hour, lit(":"), minute, lit(":"), second)
