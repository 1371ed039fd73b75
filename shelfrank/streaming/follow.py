"""Exactly-once streaming writes to versioned tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.storage.tables import AppendOnlyTable, KeyedTable

# Late data is never dropped, so state grows with key cardinality and must be kept off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and state partitioning options for a streaming query."""

    files_per_batch: int = 1000
    every: str = ""
    """Trigger interval, such as ``1 minute``. If empty, process all available data and stop."""
    state_partitions: int = 0
    """Number of state store partitions, fixed by the first run. If 0, use the session's shuffle partitions."""


def start_versioned_stream(
    stream: DataFrame,
    table: KeyedTable | AppendOnlyTable,
    commit_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    pace: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls ``commit_batch(batch, version)`` for each micro-batch.

    The callback must commit that version to ``table`` as its last write. The batch ID is used as the
    version, so an already committed batch is skipped when Spark replays it after a restart.
    """

    def process_batch(batch: DataFrame, version: int) -> None:
        if version in table.versions():
            # The state store advances only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        else:
            commit_batch(batch, version)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    if pace.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(pace.state_partitions)
    with _override_settings(spark, settings):
        return writer.start(checkpointLocation=checkpoint_dir)


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
