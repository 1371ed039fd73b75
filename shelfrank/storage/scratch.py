"""Scratch tables for intermediate results, stored in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shelfrank.storage.folders import Folder, ManagedFolder

_roots: dict[str, str] = {}
_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session can do without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def get_scratch_root(spark: SparkSession) -> Folder:
    """Return this application's scratch folder in the checkpoint directory. The folder is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _roots:
        _roots[checkpoint_dir] = (
            Folder(spark, checkpoint_dir).until_exit("shelfrank").path
        )
    return Folder(spark, _roots[checkpoint_dir])


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{get_scratch_root(spark).path}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss, caches nothing in memory, and gives the optimiser
    accurate size statistics, which ``checkpoint()`` does not. The table is kept until :func:`release` is
    called on it or the application exits.
    """
    folder = ManagedFolder(get_scratch_root(df.sparkSession), "table")
    df.write.parquet(folder.path)
    table = folder.read_table(df.schema)
    _folders[table] = folder
    return table


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    table = materialize(df.observe(observation, count("*").alias("rows")))
    return table, observation.get["rows"]


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _folders:
            _folders.pop(table).remove()
