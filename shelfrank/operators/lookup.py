"""Skew-aware joins to a lookup table with few rows per key, where one key may account for most of the input."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from shelfrank.functions.draws import hash_bucket
from shelfrank.session import get_shuffle_partitions
from shelfrank.storage.scratch import materialize, release

HOT_ROWS = 100_000
_SAMPLED_PER_HOT_KEY = 100
_SHARES_PER_TASK = 4
_HASH = "_lookup_hash"
_SALT = "_lookup_salt"
_SALTS = "_lookup_salts"


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
    broadcast_bytes: int = 0,
) -> DataFrame:
    """Perform ``rows.join(table, keys, how)`` with hot keys salted. Supports inner and left joins.

    ``table`` is scanned first to estimate its size, so it should be cheap to read. It is broadcast if it fits the
    session's broadcast threshold. Otherwise the rows of each hot key, including the null key, are spread over many
    tasks and the matching lookup rows are replicated. Adaptive query execution alone would miss skew from
    identical rows, because it detects skew by compressed size.

    Hot keys are detected by sampling ``rows``, or ``sample_from`` if given as a cheaper source of the same keys.
    For rows that are costly to shuffle, ``broadcast_bytes`` raises the threshold, unless broadcasts are disabled.
    """
    keys, key_hash = list(keys), xxhash64(*keys)
    if fits_broadcast(table, broadcast_bytes):
        return rows.join(broadcast(table), keys, how)
    hot_keys = _find_hot_keys(rows if sample_from is None else sample_from, key_hash)
    if hot_keys is None:
        return rows.join(table, keys, how)
    rows, table = (
        df.withColumn(_HASH, key_hash).join(broadcast(hot_keys), _HASH, "left")
        for df in (rows, table)
    )
    num_salts = coalesce(_SALTS, lit(1))
    # Unlike a random salt, this one is deterministic across task retries. Only identical rows from the same
    # partition always share a salt, and those already fit in a single task.
    salted = rows.withColumn(
        _SALT, hash_bucket(struct(spark_partition_id(), "*"), num_salts)
    )
    replicated = table.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return (
        salted.drop(_HASH, _SALTS)
        .join(replicated.drop(_HASH, _SALTS), [*keys, _SALT], how)
        .drop(_SALT)
    )


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key fits in one task and those with a hot key. Neither output is shuffled."""
    key_hash = xxhash64(key)
    hot_keys = _find_hot_keys(rows, key_hash)
    if hot_keys is None:
        return rows, rows.limit(0)
    hot_keys = broadcast(hot_keys)
    is_hot = key_hash == col(_HASH)
    return rows.join(hot_keys, is_hot, "left_anti"), rows.join(
        hot_keys, is_hot, "left_semi"
    )


def fits_broadcast(table: DataFrame, broadcast_bytes: int = 0) -> bool:
    """Check whether ``table``, uncompressed, fits the session's broadcast threshold or a larger ``broadcast_bytes``."""
    threshold = _get_broadcast_threshold(table.sparkSession)
    size = table.select(F.sum(_estimate_bytes(struct("*"), table.schema)))
    return threshold > 0 and (size.first()[0] or 0) <= max(threshold, broadcast_bytes)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            lit(8),
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_bytes = array_size(value) * 8
    elif isinstance(kind, ArrayType | MapType):
        payload_bytes = octet_length(to_json(value))
    elif isinstance(kind, StringType | BinaryType):
        payload_bytes = octet_length(value)
    else:
        payload_bytes = lit(0)
    return 8 + coalesce(payload_bytes, lit(0)).cast("bigint")


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame | None:
    """Return the hash and salt count of each hot key, or None if no key is hot.

    A key is hot if it has about ``HOT_ROWS`` rows or more, and more than a quarter of the average rows per
    task. There are therefore fewer than four hot keys per task, regardless of table size.
    """
    sample = rows.select(key_hash.alias(_HASH)).sample(
        min(1.0, _SAMPLED_PER_HOT_KEY / HOT_ROWS), 0
    )
    metrics, count = Observation(), col("count")
    key_counts = sample.groupBy(_HASH).count()
    key_counts = key_counts.observe(
        metrics, F.sum(count).alias("rows"), F.max(count).alias("most")
    )
    frequent_keys = materialize(key_counts.filter(count >= _SAMPLED_PER_HOT_KEY))
    if (metrics.get["most"] or 0) < _SAMPLED_PER_HOT_KEY:
        release(frequent_keys)
        return None
    rows_per_salt = metrics.get["rows"] / (
        _SHARES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )
    return frequent_keys.filter(count > rows_per_salt).select(
        _HASH, ceil(count / rows_per_salt).cast("int").alias(_SALTS)
    )
