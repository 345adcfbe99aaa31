"""Scratch space that outlives any executor: new folders under ``spark.checkpoint.dir``."""

import contextlib
import contextvars
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import Location
from tallyhouse.tuning import configured

_cleanup_scope: contextvars.ContextVar[contextlib.ExitStack] = contextvars.ContextVar(
    "scope"
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root folder for this Spark application's intermediate results.

    Returned DataFrames read from it lazily, so the library never deletes the whole folder. It can
    be removed once the application has ended.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{Location(spark, checkpoint_dir)}/tallyhouse-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path and register it for cleanup."""
    path = f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    register_cleanup(lambda: Location(spark, path).remove())
    return path


def materialize(df: DataFrame, purpose: str = "step") -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, and allows column pruning
    in downstream scans.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_in_turn(parts: Sequence[DataFrame], purpose: str) -> DataFrame:
    """Like :func:`materialize` for the union of ``parts``, which must have the same columns.

    Parts are written sequentially, and shuffle files are deleted after each to limit disk usage.
    """
    spark = parts[0].sparkSession
    path = new_scratch_path(spark, purpose)
    with eager_shuffle_cleanup(spark):
        for part in parts:
            part.write.parquet(path, mode="append")
    return spark.read.schema(parts[0].schema).parquet(path)


def eager_shuffle_cleanup(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[None]:
    """Delete shuffle files when each action finishes instead of waiting for garbage collection."""
    return configured(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextlib.contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, remove only the scratch tables, folders and databases created in this context.

    Use it around work that persists all of its results elsewhere before exiting, such as a whole
    job or a single micro-batch.
    """
    with contextlib.ExitStack() as scope:
        scope.callback(_cleanup_scope.reset, _cleanup_scope.set(scope))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the innermost :func:`temporary_results`, if any, exits."""
    if (scope := _cleanup_scope.get(None)) is not None:
        scope.callback(callback)
