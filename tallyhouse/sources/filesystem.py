"""File operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem, so they accept the same paths and credentials as
``spark.read``.
"""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self._fs.isDirectory(self._path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        """Delete recursively. The library only uses this on scratch directories it just created."""
        self._fs.delete(self._path, True)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.is_folder():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def file_count(self) -> int:
        """Count the files under this directory recursively, including hidden and empty files."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file; see :meth:`publish`."""
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Atomically create a small file, so that readers never see a partial write.

        Raises ``FileExistsError`` instead of overwriting an existing file.
        """
        temp_file = Location(
            self._spark, f"{self._path.getParent()}/.{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(str(self))
