"""Buyer origin report in Spark SQL, using a permanent function registered in the database."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import quote_identifier
from tallyhouse.functions.matching import FOLDING_COLLATION
from tallyhouse.functions.text import register_permanent_functions
from tallyhouse.plans.property.loading import RAW_TABLE
from tallyhouse.sources.catalog import snapshot_table


def publish_sales(raw: DataFrame, database: str) -> None:
    """Create or replace the raw sales table and the ``nth_token`` function for later sessions."""
    snapshot_table(raw, f"{database}.{RAW_TABLE}")
    register_permanent_functions(raw.sparkSession, database)


def buyer_origins(spark: SparkSession, database: str) -> DataFrame:
    """Count and total the published sales by buyer state and city. Creates no catalog objects."""
    return spark.sql(f"""
        WITH spellings AS (
            SELECT nullif(trim(state), '') AS state, nullif(trim(city), '') AS city,
                   count(*) AS sales, sum(greatest(saleprice, 0)) AS price
            FROM (SELECT {quote_identifier(database)}.nth_token(owneraddress, ',', 3) AS state,
                         {quote_identifier(database)}.nth_token(owneraddress, ',', 2) AS city, saleprice
                  FROM {quote_identifier(database)}.{RAW_TABLE})
            GROUP BY 1, 2
        )
        SELECT min(state) AS owner_state, min(city) AS owner_city,
               sum(sales) AS sale_count, sum(price) AS total_price
        FROM spellings
        GROUP BY state COLLATE {FOLDING_COLLATION}, city COLLATE {FOLDING_COLLATION}
        """)
