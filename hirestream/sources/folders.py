"""Directory operations on any file system that Spark can access."""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, name: str):
    """Resolve a JVM class in a single Py4J call; chained attribute access costs one call per package."""
    return getattr(spark._jvm, name)


@dataclass(frozen=True)
class Folder:
    """A path accessed through the Hadoop FileSystem API with the session's credentials."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.location.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.location.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        """The parent directory."""
        return Folder(self.spark, self.location.rstrip("/").rpartition("/")[0] or ".")

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._open()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        paths = get_java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        # Concatenate in the JVM so that a long listing costs one Py4J call rather than one per entry.
        listing = (
            get_java_class(self.spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        return sorted(line.rpartition("/")[2] for line in listing.splitlines())

    def make(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._open()
        if not fs.mkdirs(path):
            raise OSError(f"Cannot make {self.location}")

    def rename(self, target: Folder) -> bool:
        """Move the directory to ``target``. Return False if the source is missing or the target exists."""
        fs, path = self._open()
        _, target_path = target._open()
        try:
            return not fs.exists(target_path) and fs.rename(path, target_path)
        except Py4JJavaError:
            # Some file systems raise on a missing source instead of returning false.
            if fs.exists(path):
                raise
            return False

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def _open(self):
        path = get_java_class(self.spark, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
