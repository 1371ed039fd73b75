"""Random numbers that are functions of a seed and a row's values.

Unlike ``rand()`` they do not depend on row order or file layout, and a task that is run again
after losing its executor draws the same numbers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)


def seeded_md5(seed: int, *keys: str) -> Column:
    """The MD5 of ``seed:key:key...`` in hexadecimal, which any other system can reproduce."""
    return md5(concat_ws(":", lit(seed), *keys))


def hash_to_int(draw: Column) -> Column:
    """The first eight digits of a hexadecimal draw: an integer below 2**32."""
    return conv(substring(draw, 1, 8), 16, 10).cast("bigint")


def hash_uniform(seed: int, *keys: Column | str) -> Column:
    """A number in ``[0, 1)``."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def hash_bucket(key: Column | str, buckets: Column | int, seed: int = 0) -> Column:
    """One of ``buckets`` equally likely numbers, counted from 0."""
    return pmod(xxhash64(lit(seed), key), lit(buckets)).cast("int")
