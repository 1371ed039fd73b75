"""Versioned Parquet tables. Each table supports a single writer at a time.

Versions are committed by atomic rename, so a crash leaves the previous version readable. Version numbers are
contiguous, so the latest is found by exponential search without listing the directory.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    element_at,
    lit,
    row_number,
    split,
)

from shelfrank.storage.folders import Folder

_VERSION = "table_version"
_DELETED = "is_deleted"
_COMMIT_METADATA_FILE = "_note.json"


class AppendOnlyTable:
    """A versioned, append-only table that any Parquet reader can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def versions(self) -> range:
        """Return the committed versions, oldest first."""
        return _list_versions(self._folder, f"{_VERSION}=")

    def append(self, df: DataFrame, *, version: int | None = None) -> None:
        """Commit ``df`` as the next version, which must equal ``version`` if given."""
        version = _next_version(self.versions(), version)
        _get_version_folder(self._folder, version, f"{_VERSION}=").publish_table(df)

    def read(self) -> DataFrame:
        """Read the current table state. Later commits do not affect the returned DataFrame."""
        return self._folder.read_table().drop(_VERSION)


class KeyedTable:
    """A merge-on-read table that stores changes by version and returns the latest row per key.

    Inserts, updates and deletes write only the affected rows. A full snapshot is written every
    ``snapshot_every`` versions to bound read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        snapshot_every: int = 20,
    ):
        self.spark = spark
        self.key = list(key)
        self._changes = Folder(spark, f"{path}/changes")
        self._snapshots = Folder(spark, f"{path}/snapshots")
        self._snapshot_every = snapshot_every

    def versions(self) -> range:
        """Return the committed versions, oldest first."""
        return _list_versions(self._changes)

    def note(self, version: int) -> dict:
        return _get_version_folder(self._changes, version).read_json(
            _COMMIT_METADATA_FILE
        )

    def upsert(
        self,
        df: DataFrame,
        *,
        delete_where: Column | None = None,
        version: int | None = None,
        note: dict | None = None,
    ) -> None:
        """Commit ``df`` as the next version, which must equal ``version`` if given.

        Rows must be unique by key. ``note`` is stored as commit metadata.
        """
        version = _next_version(self.versions(), version)
        is_deleted = (
            lit(False) if delete_where is None else coalesce(delete_where, lit(False))
        )
        with _get_version_folder(self._changes, version).publishing() as staging:
            df.withColumn(_DELETED, is_deleted).write.parquet(staging.path)
            staging.write_json(_COMMIT_METADATA_FILE, note or {})
        if len(self._live_folders()) > self._snapshot_every:
            _get_version_folder(self._snapshots, version).publish_table(
                self._current_rows()
            )

    def read(self) -> DataFrame:
        """Read the current table state. Later commits do not affect the returned DataFrame."""
        return self._current_rows().drop(_DELETED)

    def _live_folders(self) -> list[Folder]:
        """Return the latest snapshot folder, if any, and all subsequent change folders."""
        folders = []
        for version in reversed(self.versions()):
            if (snapshot := _get_version_folder(self._snapshots, version)).exists():
                return [snapshot, *folders]
            folders.insert(0, _get_version_folder(self._changes, version))
        return folders

    def _current_rows(self) -> DataFrame:
        folders = self._live_folders()
        if not folders:
            raise FileNotFoundError(
                f"nothing has been committed to {self._changes.path}"
            )
        df = self.spark.read.parquet(*(folder.path for folder in folders))
        return (self._one_row_per_key(df) if len(folders) > 1 else df).filter(
            ~col(_DELETED)
        )

    def _one_row_per_key(self, df: DataFrame) -> DataFrame:
        folder_name = element_at(split("_metadata.file_path", "/"), -2)
        version_window = Window.partitionBy(*self.key).orderBy(desc(_VERSION))
        return (
            df.withColumn(_VERSION, folder_name)
            .withColumn("_age", row_number().over(version_window))
            .filter(col("_age") == 1)
            .drop(_VERSION, "_age")
        )


class TotalsTable(KeyedTable):
    """A keyed table that sums values per key, taking the maximum instead for columns in ``highest``.

    Upserts write deltas without reading existing rows. Deltas are aggregated on read and in snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        highest: Sequence[str] = (),
        snapshot_every: int = 20,
    ):
        super().__init__(spark, path, key, snapshot_every)
        self._highest = {*highest, _DELETED}

    def _one_row_per_key(self, df: DataFrame) -> DataFrame:
        value_cols = (name for name in df.columns if name not in self.key)
        return df.groupBy(*self.key).agg(
            *((F.max if c in self._highest else F.sum)(c).alias(c) for c in value_cols)
        )


def _next_version(versions: range, expected_version: int | None) -> int:
    if expected_version not in (None, len(versions)):
        raise ValueError(
            f"version {expected_version} does not come after version {len(versions) - 1}"
        )
    return len(versions)


def _get_version_folder(parent: Folder, version: int, prefix: str = "") -> Folder:
    """Return the folder for ``version``, zero-padded so that names sort in numeric order."""
    return parent / f"{prefix}{version:010d}"


def _list_versions(parent: Folder, prefix: str = "") -> range:
    def is_missing(version: int) -> bool:
        return not _get_version_folder(parent, version, prefix).exists()

    upper_bound = 1
    while not is_missing(upper_bound - 1):
        upper_bound *= 2
    return range(
        bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing)
    )
