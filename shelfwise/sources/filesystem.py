"""Directory operations on any Hadoop-compatible file system, using Spark's Hadoop client."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet; ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: object):
        sc = spark.sparkContext
        self.spark = spark
        self._path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.name: str = self._path.getName()

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def rename_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")
