"""SparkSession setup for the CLI and local development. The library works with any session."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share many stages, so a larger cache avoids recompiling their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session on the ``spark-submit`` master, or in local mode if ``cores`` is set."""
    builder = SparkSession.builder.appName("tallyhouse").config(map=_SETTINGS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=settings or {}).getOrCreate()
