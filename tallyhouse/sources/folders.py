"""Read and write directories of raw files as DataFrames with one row per file."""

import posixpath
import re
import uuid

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, substr

from tallyhouse.functions.columns import ColumnLike, to_column
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.workspace import materialize

_LISTING_BATCH_SIZE = 10_000


def read_files(spark: SparkSession, directory: str, *extensions: str) -> DataFrame:
    """Read all files under ``directory``, optionally filtered by case-insensitive ``extensions``.

    ``file_name`` is the path relative to the directory. ``file_id`` is the numeric prefix of the
    base name, as in ``17.csv`` or ``17_north.csv``, or null if there is none. The remaining columns
    are ``uri``, ``length`` and ``content``.

    Spark's readers skip empty files and names starting with ``_`` or ``.``. These files are read
    through PyArrow instead and have a null ``uri``.
    """
    root = Location(spark, directory)
    raw_df = spark.read.load(str(root), format="binaryFile", recursiveFileLookup=True)
    files_df = raw_df.select(
        substr("path", lit(len(str(root)) + 2)).alias("file_name"),
        col("_metadata.file_path").alias("uri"),
        "length",
        "content",
    )
    extension_pattern = "|".join(
        rf"\.{re.escape(extension)}" for extension in extensions
    )
    matches_extension = col("file_name").rlike(rf"(?i)(?:{extension_pattern})\z")
    matched_df = files_df.filter(matches_extension)
    if files_df.count() != root.file_count():
        skipped_df = (
            _list_files(spark, root)
            .filter(matches_extension)
            .join(files_df, "file_name", "left_anti")
        )
        matched_df = matched_df.unionByName(
            _with_content(skipped_df, root), allowMissingColumns=True
        )
    file_id = regexp_extract("file_name", r"(?:\A|/)(-?[0-9]+)[^/]*\z", 1).try_cast(
        "bigint"
    )
    return matched_df.select(file_id.alias("file_id"), "*")


def write_files(
    df: DataFrame, directory: str, name: ColumnLike, content: ColumnLike
) -> str:
    """Write each row's text or bytes to path ``name`` under ``directory`` and return the directory.

    Null content produces an empty file. Executors stage each file and move it into place only once
    it is complete, so task retries are safe.
    """
    location = Location(df.sparkSession, directory)
    location.make_folder()
    uri = _to_arrow_uri(location)

    def write_partition(batches):
        fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        fs.create_dir(f"{base_path}-drafts")
        for batch in batches:
            for path, data in zip(*batch.columns, strict=True):
                target_path = posixpath.normpath(f"{base_path}/{path.as_py()}")
                if not target_path.startswith(f"{base_path}/"):
                    raise ValueError(f"The path {path.as_py()!r} leaves the folder.")
                temp_path = f"{base_path}-drafts/{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(data.as_py() or b"")
                fs.create_dir(posixpath.dirname(target_path))
                fs.move(temp_path, target_path)
            yield batch.select(["name"])

    files_df = df.select(
        to_column(name).alias("name"), to_column(content).cast("binary")
    )
    files_df.mapInArrow(write_partition, "name string").write.save(
        format="noop", mode="append"
    )
    return str(location)


def _list_files(spark: SparkSession, root: Location) -> DataFrame:
    """List the file_name of every file under ``root``, including hidden files."""
    uri = _to_arrow_uri(root)

    def list_names(_):
        fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        entries = fs.get_file_info(pyarrow.fs.FileSelector(base_path, recursive=True))
        names = [info.path[len(base_path) + 1 :] for info in entries if info.is_file]
        yield from pa.table({"file_name": pa.array(names, "string")}).to_batches(
            _LISTING_BATCH_SIZE
        )

    return spark.range(1, numPartitions=1).mapInArrow(list_names, "file_name string")


def _with_content(names_df: DataFrame, root: Location) -> DataFrame:
    uri = _to_arrow_uri(root)

    def read_partition(batches):
        fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                with fs.open_input_file(f"{base_path}/{name}") as stream:
                    data = stream.read()
                row = {"file_name": name, "length": len(data), "content": data}
                yield pa.RecordBatch.from_pylist([row])

    schema = "file_name string, length bigint, content binary"
    num_partitions = names_df.sparkSession.sparkContext.defaultParallelism
    return (
        materialize(names_df, "overlooked")
        .repartition(num_partitions, "file_name")
        .mapInArrow(read_partition, schema)
    )


def _to_arrow_uri(location: Location) -> str:
    return re.sub(r"^s3[an]:", "s3:", str(location).removeprefix("file:"))
