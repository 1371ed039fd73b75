"""SparkSession helpers. The library works with any session and never modifies its configuration."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run many short queries, so cache their generated code and skip capturing Python call sites.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Without this, shuffle files stay on disk until their query is garbage collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_TRAINING_SETTINGS = _SHUFFLE_CLEANUP_SETTINGS | {
    # Training is a long chain of stages with fixed partitioning. For small stages, AQE replanning
    # and whole-stage codegen would take longer than execution.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    # Limit Arrow batches by size, since one row can hold an entire block.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Learned values never repeat, so dictionary encoding does not help.
    "parquet.enable.dictionary": "false",
}


def build_session(
    app_name: str = "shelfrank", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def create_training_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark``, overriding its configuration with ``_TRAINING_SETTINGS``."""
    return _clone_session(spark, _TRAINING_SETTINGS)


def create_shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` for queries that run once, deleting shuffle files as soon as each query finishes."""
    return _clone_session(spark, _SHUFFLE_CLEANUP_SETTINGS)


def create_narrow_row_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` with half the advisory size for coalescing shuffle partitions.

    Spark sizes partitions by compressed bytes, so a task would otherwise get more narrow rows than fit in memory.
    """
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(config_key)
        )
    )
    return _clone_session(spark, {config_key: str(max(advisory_bytes // 2, 1))})


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from a session sharing this SparkContext so it runs with the settings of ``spark``."""
    return spark.createDataFrame([], df.schema).limit(0).union(df)


def _clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    new_session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for key, value in (inherited | overrides).items():
        # Application-level settings cannot be set at runtime, but already apply to every session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
