"""A Bloom-style filter that prunes the large side of a selective join before the shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, xxhash64

BITS_PER_KEY = 64
MAX_WORDS = 1 << 22


def might_contain(key: Column, keys_df: DataFrame, n_keys: int) -> Column:
    """Return a predicate that is true for all ``n_keys`` values of ``key`` in ``keys_df``, with few false positives.

    The filter is a hash bitmap built on the executors and capped at 32 MB. The false positive rate rises once the
    keys exceed its capacity, so it must be followed by an exact join.
    """
    n_words = min(max(n_keys * BITS_PER_KEY // 64, 1), MAX_WORDS)
    bit_index = pmod(xxhash64(key), lit(64 * n_words))
    bits_df = keys_df.select(bit_index.alias("place"))
    word_masks = (
        bits_df.groupBy(expr("place div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(place % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    broadcast_bitmap = keys_df.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf("boolean")
    def is_set(bit_indices: pa.Array) -> pa.Array:
        word, bit = np.divmod(bit_indices.to_numpy(), 64)
        return pa.array((broadcast_bitmap.value[word] >> bit & 1).astype(bool))

    return is_set(bit_index)
