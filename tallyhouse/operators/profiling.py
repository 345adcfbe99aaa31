"""Column-level profiling for flat tables, with one output row per column. NaN counts as null."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    char_length,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    stddev_samp,
    timestamp_diff,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.columns import inline_rows, to_column
from tallyhouse.functions.dates import wall_clock_timestamp
from tallyhouse.functions.numbers import nan_to_null, total
from tallyhouse.operators.cleaning import is_blank
from tallyhouse.operators.duplicates import count_row_occurrences
from tallyhouse.operators.quantiles import QUARTILES, column_quantiles
from tallyhouse.operators.sketches import distinct_sketch
from tallyhouse.sources.tables import create_small_table

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 4_000

_STATISTICS = ("mean", "stddev", "min_value", *QUARTILES, "max_value")


def schema_profile(df: DataFrame) -> DataFrame:
    """Return the ordinal, data_type, row_count and non_null_count of each column."""
    return _aggregate_per_column(
        df, df.schema.fields, lambda field: _schema_stats(df, field)
    )


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return the null_count of each column."""
    fields = [df.schema[name] for name in cols or df.columns]
    return _aggregate_per_column(
        df, fields, lambda f: {"null_count": count_if(nan_to_null(f).isNull())}
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Return one row with duplicate_rows, the exact duplicate count excluding first occurrences."""
    return count_row_occurrences(df, "_copies").agg(
        total(col("_copies") - 1).alias("duplicate_rows")
    )


def describe_stats(
    df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True
) -> DataFrame:
    """Return the value_count, mean, sample stddev, min, max and quartiles of numeric columns.

    Exact quartiles are interpolated. Approximate quartiles take a single pass and are actual column
    values with a rank error of at most 0.025%. Date and timestamp columns are included only if
    listed in ``cols``, and are reported as microseconds since the Unix epoch.
    """
    temporal_fields = [
        df.schema[name] for name in cols or () if _is_temporal(df.schema[name])
    ]
    df = df.withColumns(
        {field.name: _epoch_microseconds(field) for field in temporal_fields}
    )
    fields = [df.schema[name] for name in cols or df.columns]
    fields = [field for field in fields if isinstance(field.dataType, NumericType)]
    if not fields:
        stats_ddl = ", ".join(f"{name} double" for name in _STATISTICS)
        schema = f"column_name string, value_count bigint, {stats_ddl}"
        return create_small_table(df.sparkSession, [], schema)

    def build_aggregates(field: StructField) -> dict[str, Column]:
        value = nan_to_null(field).cast("double")
        estimates = percentile_approx(
            value, list(QUARTILES.values()), _QUANTILE_ACCURACY
        )
        quartiles = (
            {} if exact else {name: estimates[i] for i, name in enumerate(QUARTILES)}
        )
        return {"value_count": count(value), **_moments(field), **quartiles}

    stats = _aggregate_per_column(df, fields, build_aggregates)
    if exact:
        stats = _with_quartiles(df, stats)
    return stats.select("column_name", "value_count", *_STATISTICS)


def table_profile(df: DataFrame) -> DataFrame:
    """Return data types, null counts, the duplicate row count and exact statistics in one table."""
    stats = _aggregate_per_column(
        df, df.schema.fields, lambda f: _schema_stats(df, f) | _moments(f)
    )
    return _with_quartiles(df, stats).select(
        *stats.drop(*_STATISTICS).columns,
        (col("row_count") - col("non_null_count")).alias("null_count"),
        duplicate_row_count(df).scalar().alias("duplicate_rows"),
        *_STATISTICS,
    )


def value_profile(df: DataFrame) -> DataFrame:
    """Return each column's null_count, blank_count and value distribution metrics.

    The metrics exclude nulls and blanks: an exact distinct_count, top_count (the frequency of the
    most common value) and, for string columns, max_length.
    """
    unpivoted = df.select(
        inline_rows(
            {
                "ordinal": i,
                "blank": is_blank(field),
                "value": nan_to_null(field).cast("string"),
            }
            for i, field in enumerate(df.schema)
        )
    )
    counts = unpivoted.groupBy("ordinal", "blank", "value").count()
    is_null = col("value").isNull()
    row_count = col("count")
    is_populated = ~is_null & ~col("blank")
    profile = counts.groupBy("ordinal").agg(
        F.sum(when(is_null, row_count)).alias("null_count"),
        F.sum(when(col("blank"), row_count)).alias("blank_count"),
        count_if(is_populated).alias("distinct_count"),
        F.max(when(is_populated, row_count)).alias("top_count"),
        F.max(when(is_populated, char_length("value"))).alias("max_length"),
    )
    column_metadata = create_small_table(
        df.sparkSession,
        [
            (i, f.name, isinstance(f.dataType, StringType))
            for i, f in enumerate(df.schema)
        ],
        "ordinal int, column_name string, is_text boolean",
    )
    count_cols = ("null_count", "blank_count", "distinct_count", "top_count")
    return column_metadata.join(profile, "ordinal", "left").select(
        "column_name",
        *[zeroifnull(name).alias(name) for name in count_cols],
        when(col("is_text"), col("max_length")).alias("max_length"),
    )


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return exact non_null_count and approx_distinct per column, in one pass without a shuffle."""

    def build_aggregates(field: StructField) -> dict[str, Column]:
        return {
            "non_null_count": count(to_column(field.name)),
            "approx_distinct": hll_sketch_estimate(distinct_sketch(field.name)),
        }

    return _aggregate_per_column(df, df.schema.fields, build_aggregates)


def _schema_stats(df: DataFrame, field: StructField) -> dict[str, object]:
    return {
        "ordinal": df.columns.index(field.name) + 1,
        "data_type": field.dataType.simpleString(),
        "row_count": count("*"),
        "non_null_count": count(nan_to_null(field)),
    }


def _moments(field: StructField) -> dict[str, Column]:
    """Build the single-pass mean, stddev, min and max aggregates; null for non-numeric columns."""
    agg_fns = {
        "mean": avg,
        "stddev": stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    if not isinstance(field.dataType, NumericType):
        return dict.fromkeys(agg_fns, lit(None).cast("double"))
    return {
        name: agg_fn(nan_to_null(field).cast("double"))
        for name, agg_fn in agg_fns.items()
    }


def _with_quartiles(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add exact quartiles to ``stats``, which must contain each numeric column's min and max."""
    rows = stats.collect()
    local_stats = create_small_table(df.sparkSession, rows, stats.schema)
    ranges = {
        r.column_name: (r.min_value, r.max_value)
        for r in rows
        if r.min_value is not None
    }
    if not ranges:
        return local_stats.withColumns(
            dict.fromkeys(QUARTILES, lit(None).cast("double"))
        )
    return local_stats.join(
        column_quantiles(df, ranges, QUARTILES), "column_name", "left"
    )


def _aggregate_per_column(
    df: DataFrame,
    fields: Sequence[StructField],
    build_aggregates: Callable[[StructField], Mapping[str, object]],
) -> DataFrame:
    """Compute the aggregates of all fields in one pass and return one row per field."""
    return df.agg(
        inline_rows(
            {"column_name": field.name, **build_aggregates(field)} for field in fields
        )
    )


def _is_temporal(field: StructField) -> bool:
    return isinstance(field.dataType, DateType | TimestampType | TimestampNTZType)


def _epoch_microseconds(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType):
        return unix_micros(to_column(field.name))
    timestamp = to_column(field.name).cast("timestamp_ntz")
    return timestamp_diff("MICROSECOND", wall_clock_timestamp(lit(0)), timestamp)
