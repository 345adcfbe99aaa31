"""Cleaning pipeline that transforms the raw sales table into the clean table.

Step order matters. The address fill only replaces nulls, so blanks are nullified first.
Deduplication uses the filled address and the raw date string, so it runs after the fill and before
those columns are dropped. Text comparison ignores case and accents to match the source database.
"""

import dataclasses
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, lag

from tallyhouse.functions.dates import parse_long_date
from tallyhouse.functions.matching import MatchKeyFn, folded
from tallyhouse.functions.text import empty_to_null, recode_values, register_functions
from tallyhouse.operators.cleaning import (
    blank_to_null,
    split_first_last,
    split_to_columns,
)
from tallyhouse.operators.duplicates import dedupe_keep_first, with_match_keys
from tallyhouse.operators.siblings import fill_from_siblings
from tallyhouse.plans.property import schema
from tallyhouse.plans.property.loading import load_raw_table
from tallyhouse.sources.catalog import snapshot_table
from tallyhouse.sources.tables import create_small_table

log = logging.getLogger(__name__)

WORKING_TABLE = "sales_working"
CLEAN_TABLE = "sales_clean"
REPORT_TABLE = "cleaning_report"


@dataclasses.dataclass(frozen=True)
class CleaningResult:
    """The stored clean table and the run's data quality metrics."""

    table: DataFrame
    unreadable_dates: int
    unfilled_addresses: int
    remaining_duplicates: int


def nullify_blanks(raw: DataFrame) -> DataFrame:
    """Replace empty strings and zeros with null, except in the two id columns."""
    return blank_to_null(raw, exclude=schema.REQUIRED_COLUMNS, zero_as_null=True)


def fill_addresses(
    sales: DataFrame, match: MatchKeyFn = folded, donor_col: str | None = None
) -> DataFrame:
    """Fill null property addresses from the parcel's lowest-id sale that has an address."""
    return fill_from_siblings(
        sales, "parcelid", "uniqueid", "propertyaddress", match, donor_col
    )


def remove_duplicates(sales: DataFrame, match: MatchKeyFn = folded) -> DataFrame:
    """Deduplicate on the sale key, keeping the row with the lowest id."""
    return dedupe_keep_first(sales, schema.SALE_KEY, ["uniqueid"], match)


def standardize(sales: DataFrame, match: MatchKeyFn = folded) -> DataFrame:
    """Parse the sale date, split both addresses and normalize the vacancy flag."""
    sales = sales.withColumns(
        {
            "newsaledate": parse_long_date("saledate"),
            "soldasvacant": recode_values(
                "soldasvacant", schema.VACANCY_FLAG_MAPPING, match
            ),
        }
    )
    sales = split_first_last(sales, "propertyaddress", ",", *schema.PROPERTY_PARTS)
    return split_to_columns(sales, "owneraddress", ",", schema.OWNER_PARTS)


def clean_sales(raw: DataFrame, match: MatchKeyFn = folded) -> DataFrame:
    """Build the 21-column clean table as a lazy plan that shuffles full rows only once."""
    deduplicated = remove_duplicates(fill_addresses(nullify_blanks(raw), match), match)
    return standardize(deduplicated, match).drop(*schema.DROPPED_COLUMNS)


def has_unparseable_date() -> Column:
    """Return a predicate for sale dates that are non-empty but cannot be parsed."""
    return empty_to_null("saledate").isNotNull() & parse_long_date("saledate").isNull()


def copy_table_nullifying_blanks(
    spark: SparkSession, source: str, target: str, spare: tuple[str, ...]
) -> DataFrame:
    """Copy a table, replacing empty strings and zeros with null except in the ``spare`` columns."""
    return snapshot_table(
        blank_to_null(spark.table(source), spare, zero_as_null=True), target
    )


def run_cleaning(
    raw: DataFrame, database: str, match: MatchKeyFn = folded
) -> CleaningResult:
    """Clean and validate a working copy of ``raw``, then overwrite the clean table and its report.

    Data quality metrics are observed during the two writes, so they need no extra scan. Violations
    are reported but do not fail the job.
    """
    raw_observation = Observation()
    clean_observation = Observation()
    invalid_date_count = count_if(has_unparseable_date()).alias("unreadable_dates")
    working = snapshot_table(
        raw.observe(raw_observation, invalid_date_count), f"{database}.{WORKING_TABLE}"
    )

    filled = fill_addresses(nullify_blanks(working), match)
    keyed, key_cols = with_match_keys(filled, schema.SALE_KEY, match)
    previous_duplicate_id = lag("uniqueid").over(
        Window.partitionBy(*key_cols).orderBy("uniqueid")
    )
    deduplicated = (
        dedupe_keep_first(keyed, key_cols, ["uniqueid"])
        .select(*working.columns, previous_duplicate_id.alias("earlier_copy"))
        .observe(
            clean_observation,
            count_if(col("propertyaddress").isNull()).alias("unfilled_addresses"),
            count("earlier_copy").alias("remaining_duplicates"),
        )
    )
    clean = standardize(deduplicated, match).drop(
        "earlier_copy", *schema.DROPPED_COLUMNS
    )
    table = snapshot_table(clean, f"{database}.{CLEAN_TABLE}")

    metrics = raw_observation.get | clean_observation.get
    log.info("Cleaned %s.%s: %s", database, CLEAN_TABLE, metrics)
    report = create_small_table(
        raw.sparkSession, list(metrics.items()), "finding string, sales bigint"
    )
    snapshot_table(report, f"{database}.{REPORT_TABLE}")
    return CleaningResult(table, **metrics)


def run_property_job(spark: SparkSession, folder: str, database: str) -> CleaningResult:
    """Load the CSV files in ``folder`` into ``database`` and run the cleaning pipeline.

    Each stage overwrites its own table using the previous stage's output, so the job can safely
    be rerun after a failure.
    """
    raw = load_raw_table(spark, folder, database)
    register_functions(spark)
    return run_cleaning(raw, database)
