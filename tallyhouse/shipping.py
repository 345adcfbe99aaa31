"""Distribute the library to the Python workers of a session that was started without it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.workspace import get_scratch_root

_ARCHIVE = "tallyhouse-library.zip"


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # When running from an archive, spark-submit has already distributed the library.
    if not package_dir.is_dir() or any(
        path.endswith(_ARCHIVE) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    target = Location(spark, get_scratch_root(spark)) / _ARCHIVE
    target.publish(buffer.getvalue())
    sc.addPyFile(str(target))
