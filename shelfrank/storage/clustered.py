"""A hash-partitioned scratch table that supports key lookups without a full scan."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.functions.draws import hash_bucket
from shelfrank.storage.folders import ManagedFolder
from shelfrank.storage.scratch import materialize_with_count, release, get_scratch_root

ROWS_PER_CLUSTER = 2_000_000
_CLUSTER = "cluster"


class ClusteredTable:
    """Stores ``rows`` partitioned by a hash of ``key``, in clusters of about ``ROWS_PER_CLUSTER`` rows."""

    def __init__(self, rows: DataFrame, key: str):
        materialized, row_count = materialize_with_count(rows)
        self._key = key
        self._cluster = hash_bucket(
            col(key).cast("string"), max(1, math.ceil(row_count / ROWS_PER_CLUSTER))
        )
        clustered = materialized.withColumn(_CLUSTER, self._cluster)
        folder = ManagedFolder(get_scratch_root(rows.sparkSession), "clustered")
        # Unlike a repartition, a rebalance lets several tasks write the cluster of a hot key.
        clustered.hint("rebalance", _CLUSTER).write.parquet(
            folder.path, partitionBy=_CLUSTER
        )
        self._rows = folder.read_table(clustered.schema)
        release(materialized)

    def rows_of(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``lookup_keys``. Only cluster IDs are collected to the driver."""
        keys = lookup_keys.select(self._key).dropna().distinct()
        cluster_ids = [
            cluster_id
            for [cluster_id] in keys.select(self._cluster).distinct().collect()
        ]
        return (
            self._rows.filter(col(_CLUSTER).isin(cluster_ids))
            .drop(_CLUSTER)
            .join(keys, self._key, "left_semi")
        )
