"""Date and wall-clock time expressions, independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    get,
    hour,
    lit,
    minute,
    month,
    raise_error,
    regexp_replace,
    second,
    substring,
    trim,
    trunc,
    try_to_date,
    typeof,
    unix_date,
    weekday,
    when,
    year,
)

from tallyhouse.functions.columns import ColumnLike, to_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Spark datetime format and validation regex for long dates such as 'March 7, 2019'.
LONG_DATE_FORMAT = "MMMM d, yyyy"
_LONG_DATE_PATTERN = rf"(?i)\A(?:{'|'.join(MONTHS)}) [0-9]{{1,2}}, (?!0000)[0-9]{{4}}\z"

# Other unambiguous date formats, matched after normalizing whitespace, commas and periods to
# single spaces.
_LOOSE_DATE_PATTERNS = {
    "MMMM d yyyy": "[a-z]{4,9} [0-9]{1,2} [0-9]{4}",
    "MMM d yyyy": "[a-z]{3} [0-9]{1,2} [0-9]{4}",
    "yyyy-MM-dd": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# HH:mm:ss from 00:00:00 to 23:59:59.
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_date(
    text: ColumnLike, fmt: str = LONG_DATE_FORMAT, strict: bool = True
) -> Column:
    """Parse a date with a Spark format. Invalid input raises if ``strict``, else returns null."""
    text = to_column(text)
    date = try_to_date(text, fmt)
    if not strict:
        return date
    parse_error = raise_error(concat(lit(f"Not a date of the form '{fmt}': "), text))
    return when(text.isNotNull(), coalesce(date, parse_error))


def parse_long_date(text: ColumnLike) -> Column:
    """Parse a date in the exact form ``March 7, 2019``, ignoring case; otherwise return null."""
    text = to_column(text)
    return parse_date(when(text.rlike(_LONG_DATE_PATTERN), text), strict=False)


def parse_loose_date(text: ColumnLike) -> Column:
    """Like :func:`parse_long_date`, but also accept short month names, any spacing and ISO dates."""
    normalized = trim(regexp_replace(to_column(text), r"[\s,.]+", " "))
    candidates = [
        parse_date(
            when(normalized.rlike(rf"(?i)\A(?!.*0000){pattern}\z"), normalized),
            fmt,
            strict=False,
        )
        for fmt, pattern in _LOOSE_DATE_PATTERNS.items()
    ]
    return coalesce(*candidates)


def month_name(date: ColumnLike) -> Column:
    """Return the full English month name of a date."""
    return get(lit(list(MONTHS)), month(to_column(date)) - 1)


def weekday_name(date: ColumnLike) -> Column:
    """Return the full English weekday name of a date."""
    return get(lit(list(WEEKDAYS)), weekday(to_column(date)))


def month_start(date: ColumnLike) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(to_column(date), "month")


def month_index(date: ColumnLike) -> Column:
    """Return the number of months since year zero, so consecutive months differ by one."""
    date = to_column(date)
    return year(date) * 12 + month(date) - 1


def is_valid_time(time: ColumnLike) -> Column:
    """Check whether a string is a valid time of day in exact ``HH:mm:ss`` format."""
    return to_column(time).rlike(_TIME_PATTERN)


def hour_of_day(time: ColumnLike) -> Column:
    """Extract the hour (0-23) of a timestamp or valid ``HH:mm:ss`` string; otherwise return null.

    Time-zone-aware timestamps are evaluated in the session time zone.
    """
    text = to_column(time).cast("string")
    # The type is known at planning time, so Spark prunes the unused branch.
    is_timestamp = typeof(to_column(time)).startswith("timestamp")
    timestamp_hour = when(is_timestamp, hour(to_column(time).try_cast("timestamp_ntz")))
    return timestamp_hour.when(is_valid_time(text), _two_digits(text, 1))


def wall_clock_seconds(date: ColumnLike, time: ColumnLike) -> Column:
    """Convert a date and a valid ``HH:mm:ss`` string to seconds since 1970, ignoring DST."""
    seconds = (_two_digits(time, 1) * 60 + _two_digits(time, 4)) * 60 + _two_digits(
        time, 7
    )
    midnight = unix_date(to_column(date)).cast("bigint") * SECONDS_PER_DAY
    return when(is_valid_time(time), midnight + seconds)


def timestamp_seconds(timestamp: ColumnLike) -> Column:
    """Convert a ``timestamp_ntz`` to a :func:`wall_clock_seconds` value, rounding down."""
    timestamp = to_column(timestamp)
    midnight = unix_date(timestamp.cast("date")).cast("bigint") * SECONDS_PER_DAY
    return (
        midnight + (hour(timestamp) * 60 + minute(timestamp)) * 60 + second(timestamp)
    )


def wall_clock_date(seconds: ColumnLike) -> Column:
    """Convert a :func:`wall_clock_seconds` value to a date."""
    return date_from_unix_date(floor(to_column(seconds) / SECONDS_PER_DAY).cast("int"))


def wall_clock_timestamp(seconds: ColumnLike) -> Column:
    """Convert a :func:`wall_clock_seconds` value to a ``timestamp_ntz``."""
    elapsed = to_column(seconds) * expr("INTERVAL 1 SECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


def _two_digits(time: ColumnLike, position: int) -> Column:
    return substring(to_column(time), position, 2).try_cast("int")
