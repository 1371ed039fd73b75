"""A large string key-value index, stored as sorted arrays of 64-bit digests that tasks memory-map.

All Python workers on a node share one copy in the page cache, and a lookup touches only the pages that
its binary search visits. Keys are stored alongside their digests and compared on every hit, so hash
collisions cannot produce incorrect results.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from shelfrank.llm.words import concat_ranges
from shelfrank.storage.folders import ManagedFolder
from shelfrank.storage.scratch import materialize, release, get_scratch_root

SHARD_BYTES = 32 << 20
MAX_BYTES = 8 << 30
_ENTRY_OVERHEAD = 16
# Must match the seed of Spark's xxhash64, which computes the stored digests.
_SEED = 42


class IndexTooLargeError(ValueError):
    """Raised when the index would exceed the per-executor disk limit."""


@dataclass(frozen=True)
class DigestArray:
    """A handle to the shard files, which Spark distributes to every executor, including replacements for lost ones."""

    files: tuple[str, ...]
    shards: int
    mask: int

    def open(self) -> "MappedDigests":
        tables = (
            pa.ipc.open_stream(pa.memory_map(SparkFiles.get(name))).read_next_batch()
            for name in self.files
        )
        return MappedDigests(
            self, {table["digest"][0].as_py() % self.shards: table for table in tables}
        )


@dataclass(frozen=True)
class MappedDigests:
    array: DigestArray
    tables: dict[int, pa.RecordBatch]

    def get(self, keys: pa.Array) -> pa.Array:
        """Look up the value of each key, returning null for null or missing keys."""
        encoded = keys.dictionary_encode()
        unique_keys = encoded.dictionary
        hashes = (
            xxhash.xxh64_intdigest(key, _SEED)
            for key in unique_keys.cast(pa.binary()).to_pylist()
        )
        digests = np.fromiter(hashes, np.uint64).view(np.int64) & self.array.mask
        values = np.full(len(unique_keys), None)
        shard_ids = digests % self.array.shards
        for shard_id, table in self.tables.items():
            key_indices, shard_digests = (
                np.flatnonzero(shard_ids == shard_id),
                table["digest"].to_numpy(),
            )
            starts, ends = (
                np.searchsorted(shard_digests, digests[key_indices], side)
                for side in ("left", "right")
            )
            key_indices, entries = np.repeat(key_indices, ends - starts), table.take(
                concat_ranges(starts, ends - starts)
            )
            is_match = pc.equal(entries["key"], unique_keys.take(key_indices)).to_numpy(
                zero_copy_only=False
            )
            values[key_indices[is_match]] = (
                entries["value"].filter(is_match).to_pylist()
            )
        return pa.array(values, pa.string()).take(encoded.indices)


def build_digest_array(
    entries: DataFrame, max_bytes: int = MAX_BYTES, digest_bits: int = 64
) -> DigestArray:
    """Index the string columns ``key`` (must be unique) and ``value`` for the lifetime of the Spark application.

    Raises ``IndexTooLargeError`` if the index exceeds ``max_bytes``, since every executor stores a full copy on disk.
    """
    mask = -1 if digest_bits == 64 else 2**digest_bits - 1
    observation = Observation()
    size_metric = F.sum(
        octet_length("key") + octet_length("value") + _ENTRY_OVERHEAD
    ).alias("bytes")
    digest_col = xxhash64("key").bitwiseAND(mask).alias("digest")
    hashed_df = materialize(
        entries.select(digest_col, "key", "value").observe(observation, size_metric)
    )
    total_bytes = observation.get["bytes"] or 0
    if total_bytes > max_bytes:
        release(hashed_df)
        raise IndexTooLargeError(
            f"the array would take {total_bytes} bytes per executor, but max_bytes is {max_bytes}"
        )
    num_shards = max(1, math.ceil(total_bytes / SHARD_BYTES))
    folder = ManagedFolder(get_scratch_root(entries.sparkSession), "digests")
    shards_df = hashed_df.groupBy(pmod("digest", lit(num_shards))).applyInArrow(
        _serialize_shard, "content binary"
    )
    # The text writer preserves raw bytes, works on any file system and tolerates task failures. The
    # newline it appends falls after the end of the Arrow stream.
    shards_df.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder.path, "none")
    release(hashed_df)
    files = [
        name
        for name in folder.children()
        if name.startswith("part-") and (folder / name).fingerprint()["bytes"]
    ]
    for name in files:
        entries.sparkSession.sparkContext.addFile((folder / name).path)
    return DigestArray(tuple(files), num_shards, mask)


def _serialize_shard(entries: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, entries.schema) as writer:
        writer.write_table(entries.sort_by("digest").combine_chunks())
    return pa.table({"content": [sink.getvalue().to_pybytes()]})
