"""Per-run output folders that let an interrupted job resume on restart."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.storage.folders import Folder

_SETTINGS = "_settings"
_SETTINGS_FILE = "settings.json"


class RunFolder:
    """A job run's named, write-once outputs, stored as plain Parquet folders.

    Reopening the folder with the same ``settings`` reuses completed outputs and computes only the
    missing ones. Mismatched settings or unrelated content raise an error, so runs are never mixed.
    """

    def __init__(self, spark: SparkSession, path: str, settings: dict):
        self.folder = Folder(spark, path)
        settings_folder = self.folder / _SETTINGS
        if not settings_folder.exists():
            if any(not name.startswith(("_", ".")) for name in self.folder.children()):
                raise FileExistsError(
                    f"{self.folder.path} holds other files; choose a new folder"
                )
            with settings_folder.publishing() as staging:
                staging.write_json(_SETTINGS_FILE, settings)
            return
        stored = settings_folder.read_json(_SETTINGS_FILE)
        requested = json.loads(json.dumps(settings, default=str))
        changed_keys = sorted(
            key for key in stored | requested if stored.get(key) != requested.get(key)
        )
        if changed_keys:
            raise FileExistsError(
                f"{self.folder.path} holds a run that differs in {', '.join(changed_keys)}; "
                "choose a new folder"
            )

    def table(
        self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None
    ) -> DataFrame:
        """Return the stored table ``name``, calling ``build`` to create it only if it does not exist."""
        target = self.folder / name
        if target.exists():
            return target.read_table()
        return target.publish_table(build(), partition_by)
