"""Tests for catalog tables, versioned tables and scratch space."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from tallyhouse.sources import catalog, workspace
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.versioned import VersionedTable, partition_by_id_range
from tests.compare import rows

SCHEMA = "v string, id bigint"
INITIAL_ROWS = [("a", -1), ("b", 2), ("c", 15)]


@pytest.fixture
def stored(spark, table, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), partition_by_id_range("id", ids_per_range=10)
    )
    versioned_table.overwrite(table(SCHEMA, INITIAL_ROWS), batch_id=0)
    return versioned_table


def test_upsert_rewrites_only_affected_partitions(stored, table):
    before_df = stored.read()
    stored.upsert(table(SCHEMA, [("C", 15), ("d", 25)]), ["id"])
    assert rows(stored.read()) == [("C", 15), ("a", -1), ("b", 2), ("d", 25)]
    assert len(set(before_df.inputFiles()) & set(stored.read().inputFiles())) == 2
    assert rows(before_df) == INITIAL_ROWS


def test_replayed_batch_is_skipped(stored, table):
    for batch_id in (1, 1, 0):
        stored.append(table(SCHEMA, [("d", 3)]), batch_id)
    assert rows(stored.read()) == [*INITIAL_ROWS, ("d", 3)]


def test_fragmented_partition_is_compacted(stored, table, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.versioned.MAX_FOLDERS", 2)
    for row in [("d", 3), ("e", 4)]:
        stored.append(table(SCHEMA, [row]))
    assert rows(stored.read()) == [*INITIAL_ROWS, ("d", 3), ("e", 4)]
    assert len({Path(file).parent for file in stored.read([0]).inputFiles()}) == 1


def test_failed_write_leaves_table_unchanged(stored):
    def inject_failure(df):
        return df.withColumn(
            "v", when(col("id") < 10, "new").otherwise(raise_error("stop"))
        )

    with pytest.raises(SparkRuntimeException):
        stored.rewrite(stored.partitions(), inject_failure)
    assert rows(stored.read()) == INITIAL_ROWS


def test_deleting_all_rows_preserves_schema(spark, stored, tmp_path):
    (initial_dir,) = tmp_path.glob("rows-*")
    stored.rewrite(stored.partitions(), lambda df: df.filter("id > 99"))
    reloaded_df = VersionedTable(spark, str(tmp_path)).read()
    assert reloaded_df.isEmpty() and reloaded_df.columns == ["v", "id"]
    assert f"file:{initial_dir}" in stored.unused_folders()


def test_large_write_avoids_small_files(spark, tmp_path):
    unknown_size_df = spark.createDataFrame(
        [(n % 2 * 10,) for n in range(64)], "id bigint"
    )
    versioned_table = VersionedTable(
        spark, str(tmp_path), partition_by_id_range("id", ids_per_range=10)
    )
    versioned_table.overwrite(unknown_size_df)
    assert (
        versioned_table.read().count() == 64
        and len(versioned_table.read().inputFiles()) == 2
    )


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    target = Location(spark, str(tmp_path / "commit.json"))
    target.publish_text("é")
    with pytest.raises(FileExistsError):
        target.publish_text("other")
    assert target.read_text() == "é"


def test_create_table_overwrites_files_left_by_dropped_table(spark, table, tmp_path):
    database_dir = str(tmp_path / "it's a folder")
    schema = StructType.fromDDL("id int")
    for ids in ([1, 2], [3]):
        database = catalog.database_at(spark, database_dir)
        df = table(SCHEMA, [("dropped", n) for n in ids])
        created_df = catalog.create_table(df, f"{database}.t", schema)
        assert created_df.dtypes == [("id", "int")] and rows(created_df) == [
            (n,) for n in ids
        ]
        spark.sql(f"DROP TABLE {database}.t")
    assert rows(spark.read.parquet(f"{database_dir}/t")) == [(3,)]


def test_materialize_writes_under_checkpoint_dir(spark):
    (file,) = workspace.materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_only_temporary_results_are_removed(spark):
    retained_df = workspace.materialize(spark.range(3))
    with workspace.temporary_results():
        (file,) = workspace.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert not Path(file.removeprefix("file:")).exists() and retained_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(session, "step")


def test_temporary_scope_cleans_up_databases_and_directories(spark):
    with workspace.temporary_results():
        database = catalog.scratch_database(spark)
        snapshot_df = catalog.snapshot_table(
            spark.range(1, numPartitions=1), f"{database}.t"
        )
        (file,) = snapshot_df.inputFiles()
        scratch_dir = Location(spark, workspace.new_scratch_path(spark, "files"))
        scratch_dir.make_folder()
    assert not spark.catalog.databaseExists(database)
    assert not scratch_dir.exists() and not Location(spark, file).exists()


def test_keyed_table_preserves_deletes_after_compaction(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.versioned.MAX_FOLDERS", 2)
    keyed_table = KeyedTable(spark, str(tmp_path), lit(0), ["id"])
    keyed_table.upsert(table(SCHEMA, INITIAL_ROWS), batch_id=0)
    keyed_table.replace(
        table(SCHEMA, INITIAL_ROWS[1:]), table(SCHEMA, [("B", 2)]), batch_id=1
    )
    assert rows(keyed_table.read()) == [("B", 2), ("a", -1)]
    assert rows(keyed_table.lookup(table("id bigint", [(2,), (15,)]))) == [("B", 2)]
    keyed_table.upsert(table(SCHEMA, [("A", -1)]), batch_id=2)
    assert rows(keyed_table.read()) == [("A", -1), ("B", 2)]
    assert len({Path(file).parent for file in keyed_table.read().inputFiles()}) == 1
