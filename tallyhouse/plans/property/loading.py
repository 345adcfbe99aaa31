"""Ingest CSV files into the typed raw table and report rejected records and values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    char_length,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from tallyhouse.functions.columns import inline_rows
from tallyhouse.functions.numbers import parse_number
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.cleaning import coerce_types, is_invalid_number
from tallyhouse.operators.constraints import enforce_constraints
from tallyhouse.plans.property.schema import (
    MAX_PARCEL_LENGTH,
    MEASURES,
    RAW_COLUMNS,
    RAW_SCHEMA,
    REQUIRED_COLUMNS,
)
from tallyhouse.sources.catalog import create_table, snapshot_table
from tallyhouse.sources.delimited import read_csv_records
from tallyhouse.sources.folders import read_files
from tallyhouse.sources.workspace import materialize

RAW_TABLE = "sales_raw"
QUARANTINE_TABLE = "sales_quarantine"

_ORIGIN_COLUMNS = ["file_id", "file_name", "record_no"]


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV records under ``folder`` as strings, prefixed with source file and position."""
    return read_csv_records(spark, folder, RAW_COLUMNS)


def select_valid_sales(records: DataFrame) -> DataFrame:
    """Cast records to the raw schema and keep those that satisfy the table constraints.

    For duplicate ids, keep the first record ordered by file id, file name and record number.
    """
    return enforce_constraints(
        coerce_types(records, RAW_SCHEMA),
        key=["uniqueid"],
        order_by=[asc_nulls_last(name) for name in _ORIGIN_COLUMNS],
        not_null=REQUIRED_COLUMNS,
        max_length={"parcelid": MAX_PARCEL_LENGTH},
    )


def load_raw_table(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Recreate the raw table from the CSV files in ``folder`` and return its stored rows."""
    sales = select_valid_sales(read_deliveries(spark, folder))
    return create_table(sales, f"{database}.{RAW_TABLE}", RAW_SCHEMA)


def quarantine_rejects(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Write rejected records to the quarantine table and return all validation errors.

    A rejected record is reported once, with its first error. A loaded record is reported once per
    unparseable numeric value.
    """
    is_rejected = col("problem").isNotNull()
    validated = _validate_records(read_deliveries(spark, folder))
    error_records = materialize(
        validated.filter(is_rejected | (size("numbers") > 0)), "findings"
    )
    rejected = snapshot_table(
        error_records.filter(is_rejected).drop("numbers"),
        f"{database}.{QUARANTINE_TABLE}",
    )
    is_id_error = col("problem").endswith("_id")
    error_details = {
        "column_name": when(is_id_error, "uniqueid").otherwise("parcelid"),
        "problem": col("problem"),
        "raw_value": empty_to_null(
            when(is_id_error, col("uniqueid")).otherwise(col("parcelid"))
        ),
    }
    origin_cols = ["file_id", col("record_no").cast("int")]
    return rejected.select(*origin_cols, inline_rows([error_details])).unionByName(
        error_records.filter(~is_rejected).select(*origin_cols, inline("numbers"))
    )


def summarize_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, loaded, rejected and duplicate records and unparseable numbers per file."""
    problem = col("problem")
    count_exprs = {
        "records": count("*"),
        "loaded": count_if(problem.isNull()),
        "rejected": count_if(problem != "repeated_id"),
        "repeated": count_if(problem == "repeated_id"),
        "bad_numbers": F.sum(when(problem.isNull(), size("numbers"))),
    }
    per_file = _validate_records(read_deliveries(spark, folder)).groupBy("file_name")
    file_counts = per_file.agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    files = read_files(spark, folder, "csv").select("file_name", "file_id")
    return files.join(file_counts, "file_name", "left").fillna(
        0, subset=list(count_exprs)
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Add each record's rejection reason (``problem``) and numeric parse errors (``numbers``)."""
    records = materialize(records, "records")
    join_keys = ["file_name", "record_no"]
    loaded = select_valid_sales(records).select(*join_keys, lit(True).alias("loaded"))
    problem = (
        when(
            parse_number("uniqueid", RAW_SCHEMA["uniqueid"].dataType).isNull(), "bad_id"
        )
        .when(col("parcelid").isNull(), "null_parcel")
        .when(char_length("parcelid") > MAX_PARCEL_LENGTH, "long_parcel")
        .when(col("loaded").isNull(), "repeated_id")
    )
    parse_errors = array_compact(
        array(*[_number_parse_error(name) for name in MEASURES])
    )
    return records.join(loaded, join_keys, "left").select(
        *records.columns, problem.alias("problem"), parse_errors.alias("numbers")
    )


def _number_parse_error(col_name: str) -> Column:
    error_details = struct(
        lit(col_name).alias("column_name"),
        lit("bad_number").alias("problem"),
        col(col_name).alias("raw_value"),
    )
    return when(is_invalid_number(RAW_SCHEMA[col_name]), error_details)
