"""Folder operations and atomic publishing on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A path on a Hadoop file system. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(self._location).toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def fingerprint(self) -> dict:
        """Return metadata for detecting added, removed or replaced files at this path or glob."""
        matches = list(self._files.globStatus(self._location) or [])
        if not matches:
            raise FileNotFoundError(f"there is nothing at {self.path}")
        summaries = [
            self._files.getContentSummary(match.getPath()) for match in matches
        ]
        return {
            "path": self.path,
            "files": sum(summary.getFileCount() for summary in summaries),
            "bytes": sum(summary.getLength() for summary in summaries),
            "modified": max(match.getModificationTime() for match in matches),
        }

    def read_table(self, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def write_json(self, name: str, content: dict) -> None:
        """Write a small JSON file, failing if it already exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(json.dumps(content, indent=2, default=str).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        stream = self._files.open((self / name)._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    @contextmanager
    def temporary(self, prefix: str = "tmp") -> Iterator["Folder"]:
        """Yield a uniquely named subfolder that is deleted when the context exits."""
        child = ManagedFolder(self, prefix)
        try:
            yield child
        finally:
            child.remove()

    def until_exit(self, prefix: str = "tmp") -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = ManagedFolder(self, prefix)
        self._files.mkdirs(child._location)
        self._files.deleteOnExit(child._location)
        return child

    @contextmanager
    def publishing(self) -> Iterator["Folder"]:
        """Yield a hidden staging folder and atomically rename it to this path on success.

        Readers never see partial output.
        """
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        parent = Folder(self.spark, self.path.rpartition("/")[0] + "/")
        with parent.temporary("_draft") as staging:
            yield staging
            if self.exists() or not self._files.rename(
                staging._location, self._location
            ):
                raise OSError(
                    f"could not publish {self.path}; is another job writing to it?"
                )

    def publish_table(
        self, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Atomically publish ``df`` as Parquet and return the stored table."""
        with self.publishing() as staging:
            df.write.parquet(staging.path, partitionBy=partition_by)
        return self.read_table(df.schema)


class ManagedFolder(Folder):
    """A uniquely named subfolder of ``parent`` owned by this run. Only managed folders can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._location, True)
