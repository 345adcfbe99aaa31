"""Property sales jobs. Each takes a SparkSession and the directory containing the input tables.

Jobs that write tables use temporary storage. To persist the tables, call the underlying function
with your own database or directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from tallyhouse.functions.matching import folded
from tallyhouse.operators import dependencies, profiling, siblings
from tallyhouse.operators.ranking import sample_per_group
from tallyhouse.plans.property import (
    addresses,
    audit,
    cleaning,
    history,
    linkage,
    loading,
    maintenance,
    market,
    origins,
)
from tallyhouse.plans.property.schema import MEASURES, REQUIRED_COLUMNS
from tallyhouse.sources.catalog import scratch_database, snapshot_table
from tallyhouse.sources.folders import write_files
from tallyhouse.sources.tables import load_table, table_path
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.sources.workspace import materialize, new_scratch_path

_ADDRESS_BY_PARCEL = {
    "key": "parcelid",
    "id_col": "uniqueid",
    "col": "propertyaddress",
    "match": folded,
}


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sales table."""
    return load_table(spark, data_dir, "property_sales")


def blanked_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales with empty strings and zeros replaced by null."""
    return cleaning.nullify_blanks(raw_sales(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales without persisting them."""
    return cleaning.clean_sales(raw_sales(spark, data_dir))


def delivery_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the CSV files stored in property_files to a temporary directory and return its path."""
    files = load_table(spark, data_dir, "property_files")
    temp_dir = new_scratch_path(spark, "deliveries")
    file_name = format_string("%d.csv", "file_id")
    return write_files(files, f"{temp_dir}/files", file_name, "csv_text")


def property_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source CSV files into a typed raw table, enforcing its constraints."""
    return loading.load_raw_table(
        spark, delivery_folder(spark, data_dir), scratch_database(spark)
    )


def property_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records rejected by the load and report unparseable numeric values."""
    csv_dir = delivery_folder(spark, data_dir)
    return loading.quarantine_rejects(spark, csv_dir, scratch_database(spark))


def property_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loaded, rejected and duplicate record counts for each source file."""
    return loading.summarize_load(spark, delivery_folder(spark, data_dir)).drop(
        "file_name"
    )


def property_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate a copy of the raw table, and return the persisted clean table."""
    return cleaning.run_cleaning(
        raw_sales(spark, data_dir), scratch_database(spark)
    ).table


def property_files_to_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from CSV files through the raw table to the validated clean table."""
    csv_dir = delivery_folder(spark, data_dir)
    return cleaning.run_property_job(spark, csv_dir, scratch_database(spark)).table


def property_blanks_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a working copy of the raw table with blank values replaced by null."""
    database = scratch_database(spark)
    source = f"{database}.{loading.RAW_TABLE}"
    target = f"{database}.{cleaning.WORKING_TABLE}"
    spark.catalog.createTable(
        source, table_path(spark, data_dir, "property_sales"), "parquet"
    )
    return cleaning.copy_table_nullifying_blanks(
        spark, source, target, spare=REQUIRED_COLUMNS
    )


def property_cleaning_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing addresses and duplicate sales before and after filling and deduplication."""
    return audit.checks_by_stage(raw_sales(spark, data_dir))


def sale_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse long-format sale dates and report the parse status of each."""
    return audit.date_statuses(raw_sales(spark, data_dir))


def sale_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose dates for undated sales using lenient parsing or other sales on the same deed."""
    return audit.propose_missing_dates(raw_sales(spark, data_dir))


def address_fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidates for each missing address from other sales of the same parcel."""
    return siblings.sibling_candidates(
        blanked_sales(spark, data_dir), **_ADDRESS_BY_PARCEL
    )


def address_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing addresses from other sales of the same parcel and record the source sale."""
    return audit.address_sources(raw_sales(spark, data_dir))


def sibling_address_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct address pairs among sales of the same parcel after filling addresses."""
    sales = blanked_sales(spark, data_dir)
    pairs = siblings.sibling_pairs(sales, **_ADDRESS_BY_PARCEL, filled=True)
    return pairs.toDF("parcelid", "address_a", "address_b")


def parcel_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels with conflicting addresses and flag whether the fill uses the most common."""
    conflicts = siblings.sibling_conflicts(
        blanked_sales(spark, data_dir), **_ADDRESS_BY_PARCEL
    )
    return conflicts.toDF(
        *[name.replace("value", "address") for name in conflicts.columns]
    )


def property_address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the property address split, including any text it would discard."""
    return audit.property_address_parts(raw_sales(spark, data_dir))


def owner_address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split owner addresses into street, city and state with the SQL function ``nth_token``."""
    return audit.owner_address_parts(raw_sales(spark, data_dir))


def vacant_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per sold-as-vacant flag value before and after standardization."""
    return audit.count_flag_values(raw_sales(spark, data_dir))


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List removed duplicates and flag those whose owner details differ from the retained row."""
    return audit.removed_duplicates(raw_sales(spark, data_dir))


def cleaning_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in which each cleaning rule changes or discards data."""
    return audit.count_rule_effects(raw_sales(spark, data_dir))


def property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for nulls, blanks, distinct values, skew and maximum length."""
    return profiling.value_profile(raw_sales(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional dependencies between raw columns and count the values they could impute."""
    return dependencies.column_dependencies(raw_sales(spark, data_dir), folded)


def approx_property_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize numeric columns in one pass with approximate quartiles, treating zeros as null."""
    sales = blanked_sales(spark, data_dir)
    return profiling.describe_stats(sales, MEASURES, exact=False).drop("stddev")


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 42
) -> DataFrame:
    """Draw a reproducible sample stratified by land use, for manual review of the rules."""
    return sample_per_group(
        raw_sales(spark, data_dir), "landuse", "uniqueid", size, seed
    )


def property_delete_withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every sale that was ever withdrawn from a versioned copy of the raw table."""
    table = _create_versioned_copy(raw_sales(spark, data_dir))
    maintenance.delete_sales(
        table, _load_changes(spark, data_dir).filter(col("withdrawn"))
    )
    return table.read()


def property_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new sales to a versioned copy of the raw table, skipping existing IDs."""
    table = _create_versioned_copy(
        maintenance.with_null_change_id(raw_sales(spark, data_dir))
    )
    maintenance.append_new_sales(table, _load_changes(spark, data_dir))
    return table.read()


def property_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new sales, corrections and withdrawals into a versioned copy of the raw table."""
    table = _create_versioned_copy(
        maintenance.with_null_change_id(raw_sales(spark, data_dir))
    )
    maintenance.merge_changes(table, _load_changes(spark, data_dir))
    return table.read()


def property_clean_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a persisted clean table with the latest changes and return the changed rows."""
    raw = raw_sales(spark, data_dir)
    latest = materialize(
        maintenance.latest_changes(_load_changes(spark, data_dir)), "changes"
    )
    return maintenance.refresh_clean_table(
        _create_versioned_copy(cleaning.clean_sales(raw)), raw, latest
    )


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each sale, with validity ranges bounded by change IDs."""
    raw = raw_sales(spark, data_dir)
    changes = _load_changes(spark, data_dir)
    return history.store_history(raw, changes, scratch_database(spark))


def buyer_origins_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by buyer state and city in a new session with no session-level setup."""
    database = scratch_database(spark)
    origins.publish_sales(raw_sales(spark, data_dir), database)
    totals = origins.buyer_origins(spark.newSession(), database)
    snapshot_table(totals, f"{database}.buyer_origins")
    return spark.table(f"{database}.buyer_origins")


def near_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate sales that remain after cleaning."""
    return linkage.find_near_duplicates(clean_sales(spark, data_dir))


def owner_name_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each owner name at edit distance 1 from a more frequent name."""
    return linkage.suggest_name_corrections(raw_sales(spark, data_dir))


def approx_frequent_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyers that appear in at least 0.1% of sales."""
    return linkage.frequent_owners(raw_sales(spark, data_dir))


def parcel_deed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sales into connected components linked by shared parcels or deeds."""
    return linkage.group_related_sales(raw_sales(spark, data_dir))


def owner_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyers that appear under multiple names."""
    return linkage.find_buyer_networks(raw_sales(spark, data_dir))


def address_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize property and owner addresses."""
    return addresses.standardize_addresses(raw_sales(spark, data_dir))


def parcel_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each parcel's sale history, with ownership periods and price changes."""
    return market.sale_chains(clean_sales(spark, data_dir))


def city_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clean sales by city and year."""
    return market.city_prices(clean_sales(spark, data_dir))


def multi_parcel_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each multi-parcel deed's price across the parcels that repeat it."""
    return market.allocate_deed_prices(clean_sales(spark, data_dir))


def absentee_owner_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's share of parcels whose owner has a different mailing address."""
    return market.absentee_owners(clean_sales(spark, data_dir))


def sale_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers, such as nominal or mistyped prices."""
    return market.find_price_outliers(clean_sales(spark, data_dir))


def _load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "property_changes")


def _create_versioned_copy(sales: DataFrame) -> VersionedTable:
    spark = sales.sparkSession
    table = maintenance.sales_table(spark, new_scratch_path(spark, "sales"))
    table.overwrite(sales)
    return table
