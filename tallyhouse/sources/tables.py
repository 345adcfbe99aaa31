"""Read input tables, each stored as a Parquet file or directory under a shared data directory."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.filesystem import Location

DEFAULT_BATCH_BYTES = 256 * 2**30


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the fully qualified path of the table ``name``."""
    return str(Location(spark, f"{data_dir}/{name}.parquet"))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``."""
    return spark.read.parquet(table_path(spark, data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read the table ``name`` as a file stream, with about ``batch_bytes`` per micro-batch."""
    path = table_path(spark, data_dir, name)
    schema = load_table(spark, data_dir, name).schema
    if not Location(spark, path).is_folder():
        # File streams accept only directories and globs, so match the single file with a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def create_small_table(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of known size from a few rows, such as a report or fitted parameters."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
