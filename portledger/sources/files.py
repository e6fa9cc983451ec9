"""File operations missing from Spark's readers and writers, for any file system the session can access."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def zstd_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Zstandard writer. The names and numbers in full inventory rows compress far better than with Snappy."""
    return df.write.option("compression", "zstd")


class Folder:
    """A path on a Hadoop-compatible file system. It need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._as_path(path)
        self._system = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._location).toString()

    @property
    def size(self) -> int:
        """The total size in bytes of all files at or below the path."""
        return self._system.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden. Empty if the folder is missing."""
        if not self._system.exists(self._location):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def holds(self, name: str) -> bool:
        return self._system.exists(self._inside(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._inside(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, content: str) -> None:
        self.publish(name, content.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"_{uuid4().hex}"
        stream = self._system.create(self._inside(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename an entry within this folder. Raises ``FileExistsError`` if the target already exists."""
        destination = self._inside(target)
        self._system.mkdirs(destination.getParent())
        if self.holds(target) or not self._system.rename(
            self._inside(source), destination
        ):
            error_type = FileExistsError if self.holds(target) else OSError
            raise error_type(f"Cannot move {source} to {target} in {self.path}")

    def _inside(self, name: str):
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} is not inside {self.path}")
        return self._as_path(f"{self.path}/{name}")


class OutputFolder(Folder):
    """A uniquely named folder for this run's output. Only these folders and their contents can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def discard(self, subfolder: str = "") -> None:
        """Recursively delete this folder, or only ``subfolder`` if given."""
        self._system.delete(self._inside(subfolder), True)
