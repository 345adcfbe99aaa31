"""Manage databases and tables in the Spark catalog.

Every table is written to an explicit path under its database directory, so a rerun can overwrite
it even if an earlier process left orphaned files that the catalog does not track.
"""

import urllib.parse
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import to_column, quote_identifier
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.workspace import register_cleanup, new_scratch_path
from tallyhouse.tuning import configured


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database if it does not exist, by default in the warehouse, and return its name."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(
            statement + " LOCATION {folder}", folder=str(Location(spark, location))
        )
    return name


def database_at(spark: SparkSession, directory: str) -> str:
    """Ensure a database exists at ``directory`` and return its deterministic, path-based name."""
    name = f"tallyhouse_{uuid.uuid5(uuid.NAMESPACE_URL, str(Location(spark, directory))).hex}"
    return ensure_database(spark, name, directory)


def scratch_database(spark: SparkSession) -> str:
    """Create a new, empty database in scratch space and return its name."""
    name = database_at(spark, new_scratch_path(spark, "database"))
    register_cleanup(
        lambda: spark.sql(f"DROP DATABASE {quote_identifier(name)} CASCADE")
    )
    return name


def snapshot_table(df: DataFrame, name: str) -> DataFrame:
    """Overwrite the table ``name`` (``database.table``) with ``df`` and return the saved table."""
    spark = df.sparkSession
    df.write.saveAsTable(
        name, format="parquet", mode="overwrite", path=_table_path(spark, name)
    )
    return spark.table(name)


def create_table(df: DataFrame, name: str, schema: StructType) -> DataFrame:
    """Create or replace a table from ``df``, selecting and casting columns to match ``schema``."""
    typed_df = df.select(
        [to_column(field.name).cast(field.dataType) for field in schema]
    )
    return snapshot_table(typed_df, name)


def route_to_tables(
    df: DataFrame, dataset: str, route: Column, tables: Mapping[str, list[str]]
) -> list[DataFrame]:
    """Overwrite several tables in a single pass over ``df`` and return the saved tables.

    ``route`` evaluates to each row's target table, and ``tables`` maps table names to their
    columns. The tables are stored as subdirectories of ``dataset``, a name of the form
    ``database.directory``.
    """
    spark = df.sparkSession
    database = _database_of(spark, dataset)
    path = _table_path(spark, dataset)
    # One open writer per table saves each task from buffering and sorting its rows by table. Spark
    # falls back to sorting as soon as the limit is reached, so set it one above the table count.
    with configured(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(len(tables) + 1)
    ):
        df.withColumn("table", route).write.parquet(
            path, mode="overwrite", partitionBy="table"
        )
    table_dfs = []
    for table, column_names in tables.items():
        location = Location(spark, f"{path}/table={table}")
        location.make_folder()
        name = f"{quote_identifier(database)}.{quote_identifier(table)}"
        fields = [df.schema[c] for c in column_names]
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        table_dfs.append(
            spark.catalog.createTable(
                name, str(location), "parquet", StructType(fields)
            )
        )
    return table_dfs


def _database_of(spark: SparkSession, name: str) -> str:
    return name.rpartition(".")[0] or spark.catalog.currentDatabase()


def _table_path(spark: SparkSession, name: str) -> str:
    database = ensure_database(spark, _database_of(spark, name))
    database_dir = urllib.parse.unquote(spark.catalog.getDatabase(database).locationUri)
    return f"{database_dir}/{name.rpartition('.')[2]}"
