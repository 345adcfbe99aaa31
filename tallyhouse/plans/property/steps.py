"""Individual steps of the property pipeline, for inspecting each step's effect on the full table.

Every function takes a SparkSession and the directory containing the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    explode,
    instr,
    lit,
    ltrim,
    nullif,
    replace,
    sequence,
    substr,
    substring_index,
)

from tallyhouse.functions.dates import parse_long_date
from tallyhouse.functions.matching import folded
from tallyhouse.functions.text import delimiter_count, nth_token, recode_values
from tallyhouse.operators import duplicates
from tallyhouse.operators.aggregates import group_count
from tallyhouse.operators.cleaning import (
    coerce_types,
    split_first_last,
    split_to_columns,
    update_columns,
)
from tallyhouse.operators.joins import delete_by_keys
from tallyhouse.operators.ranking import sort_by_measure
from tallyhouse.plans.property import audit, cleaning, loading, schema
from tallyhouse.plans.property.queries import blanked_sales, delivery_folder, raw_sales
from tallyhouse.sources.catalog import create_table, scratch_database, snapshot_table
from tallyhouse.sources.delimited import csv_load, csv_records
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.workspace import materialize


def delivered_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all source CSV records as strings using the bulk reader."""
    return csv_load(spark, delivery_folder(spark, data_dir), schema.RAW_SCHEMA)


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source records with numeric columns cast, before validation."""
    return coerce_types(_read_records(spark, data_dir), schema.RAW_SCHEMA)


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that satisfy the table constraints, with their source file and position."""
    return loading.select_valid_sales(_read_records(spark, data_dir))


def declared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw sales to a table with the declared schema in a new database."""
    table_name = f"{scratch_database(spark)}.{loading.RAW_TABLE}"
    return create_table(raw_sales(spark, data_dir), table_name, schema.RAW_SCHEMA)


def working_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the raw table to a working table that later steps may overwrite."""
    table_name = f"{scratch_database(spark)}.{cleaning.WORKING_TABLE}"
    return snapshot_table(raw_sales(spark, data_dir), table_name)


def price_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's price and assessed value (land plus building)."""
    assessed = col("landvalue").cast("bigint") + col("buildingvalue")
    return raw_sales(spark, data_dir).select(
        "uniqueid", "saleprice", assessed.alias("assessed")
    )


def sales_without_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with a missing property address."""
    sales = blanked_sales(spark, data_dir)
    return sales.filter(col("propertyaddress").isNull()).select("uniqueid", "parcelid")


def widened_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the clean table's derived columns to the raw sales as typed nulls."""
    column_types = {"newsaledate": "date"} | dict.fromkeys(
        schema.PROPERTY_PARTS + schema.OWNER_PARTS, "string"
    )
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in column_types.items()
    }
    return raw_sales(spark, data_dir).withColumns(null_columns)


def respelled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the vacancy flag in the raw sales, updating only abbreviated values."""
    flag_col = "soldasvacant"
    return update_columns(
        raw_sales(spark, data_dir),
        {flag_col: recode_values(flag_col, schema.VACANCY_FLAG_MAPPING, folded)},
        where=folded(flag_col).isin(*schema.VACANCY_FLAG_MAPPING),
    )


def narrowed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales without the four columns dropped during cleaning."""
    return raw_sales(spark, data_dir).drop(*schema.DROPPED_COLUMNS)


def streets_and_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split property addresses into street (before the first comma) and city (after the last)."""
    addresses = blanked_sales(spark, data_dir).select("uniqueid", "propertyaddress")
    return split_first_last(addresses, "propertyaddress", ",", *schema.PROPERTY_PARTS)


def mail_address_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first three comma-separated tokens of each owner address into columns."""
    addresses = blanked_sales(spark, data_dir).select("uniqueid", "owneraddress")
    return split_to_columns(addresses, "owneraddress", ",", schema.OWNER_PARTS)


def mail_address_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode owner addresses into one row per token, including tokens after the third."""
    positions = sequence(lit(1), delimiter_count("owneraddress", ",") + 1)
    exploded = blanked_sales(spark, data_dir).withColumn("piece_no", explode(positions))
    token = nth_token("owneraddress", ",", col("piece_no"))
    return exploded.select("uniqueid", "piece_no", token.alias("piece"))


def mail_address_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text before the second comma and after the last comma of each owner address."""
    return raw_sales(spark, data_dir).select(
        "uniqueid",
        substring_index("owneraddress", ",", 2).alias("street_and_city"),
        substring_index("owneraddress", ",", -1).alias("last_piece"),
    )


def mail_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner address's length and the text after the street, with commas removed."""
    after_street = substr("owneraddress", instr("owneraddress", ",") + 1)
    return raw_sales(spark, data_dir).select(
        "uniqueid",
        char_length("owneraddress").alias("address_length"),
        ltrim(replace(after_street, lit(","))).alias("locality"),
    )


def named_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's owner name, with empty strings replaced by null."""
    owner_name = nullif("ownername", lit(""))
    return raw_sales(spark, data_dir).select("uniqueid", owner_name.alias("ownername"))


def contact_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's mailing address, falling back to the property address."""
    address = coalesce("owneraddress", "propertyaddress")
    return blanked_sales(spark, data_dir).select(
        "uniqueid", address.alias("contact_address")
    )


def sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sale date, returning null for unparseable values."""
    sale_date = parse_long_date("saledate")
    return raw_sales(spark, data_dir).select("uniqueid", sale_date.alias("newsaledate"))


def standard_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's raw and standardized vacancy flag."""
    flag = recode_values("soldasvacant", schema.VACANCY_FLAG_MAPPING, folded)
    return raw_sales(spark, data_dir).select(
        "uniqueid", "soldasvacant", flag.alias("flag")
    )


def sales_per_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per raw vacancy flag, sorted by ascending count."""
    counts = group_count(
        blanked_sales(spark, data_dir), "soldasvacant", "uniqueid", folded
    )
    return sort_by_measure(counts, "count", ["soldasvacant"], ascending=True)


def sales_per_standard_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per standardized vacancy flag, sorted by ascending count."""
    flag = recode_values("soldasvacant", schema.VACANCY_FLAG_MAPPING, folded).alias(
        "flag"
    )
    counts = group_count(blanked_sales(spark, data_dir), flag, "uniqueid", folded)
    return sort_by_measure(counts, "count", ["flag"], ascending=True)


def filled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales after filling missing property addresses."""
    return cleaning.fill_addresses(blanked_sales(spark, data_dir))


def numbered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers partitioned by the deduplication key and ordered by ``uniqueid``."""
    keys = _materialize_sale_keys(spark, data_dir)
    numbered = duplicates.with_row_number(keys, schema.SALE_KEY, ["uniqueid"], folded)
    return numbered.select("uniqueid", "row_num")


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of the rows that deduplication removes."""
    keys = _materialize_sale_keys(spark, data_dir)
    duplicate_rows = duplicates.find_duplicates(
        keys, schema.SALE_KEY, ["uniqueid"], folded
    )
    return duplicate_rows.select("uniqueid")


def deduplicated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing addresses and deduplicate the sales, keeping the raw columns."""
    return cleaning.remove_duplicates(filled_sales(spark, data_dir))


def raw_without_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates from the raw sales by ID, leaving the remaining rows unchanged."""
    return delete_by_keys(
        raw_sales(spark, data_dir), duplicate_ids(spark, data_dir), ["uniqueid"]
    )


def final_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing addresses and duplicates that remain after cleaning."""
    checks = audit.checks_by_stage(raw_sales(spark, data_dir))
    return checks.filter(col("stage") == "deduplicated").select(
        "check_name", "violations"
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    files = load_table(spark, data_dir, "property_files").drop("received_at")
    return csv_records(files, "csv_text", schema.RAW_COLUMNS)


def _materialize_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = filled_sales(spark, data_dir).select("uniqueid", *schema.SALE_KEY)
    return materialize(keys, "sale-keys")
