"""Deterministic train/test splits. Each adds ``is_test`` or a fold number without dropping or changing rows.

Pair-level splits keep all rows of a user-item pair together and can be reproduced from the ids in any
system that supports MD5. Row-level splits assign each row independently, including duplicates.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    shiftright,
    struct,
    substring,
    when,
)

from shelfrank.columns import FOLD, IS_TEST, PAIR, USER
from shelfrank.functions.draws import hash_to_int, seeded_md5, hash_uniform
from shelfrank.functions.literals import row_to_literals
from shelfrank.operators.ordering import with_duplicate_index, with_exclusive_prefix_sum
from shelfrank.storage.scratch import materialize

_COPY = "_copy"
_DRAW = "_draw"
_LOT = "_lot"
# _LOT holds the leading 32 bits of the hash. Dropping the low 23 leaves 512 histogram buckets (bands).
_BAND_BITS = 23
_ROWS_FOR_ONE_TASK = 100_000


def get_train_set(split: DataFrame) -> DataFrame:
    return split.filter(~col(IS_TEST)).drop(IS_TEST)


def get_test_set(split: DataFrame) -> DataFrame:
    return split.filter(col(IS_TEST)).drop(IS_TEST)


def exact_pair_split(rows: DataFrame, test_share: float, seed: int = 0) -> DataFrame:
    """Hold out exactly ``test_share`` of the rows, rounded up, choosing the lowest pair hashes.

    The split is not stratified by user, so a user may have none or all of their pairs held out.
    """
    return _hold_out_lowest(rows, seeded_md5(seed, *PAIR), test_share)


def exact_row_split(rows: DataFrame, test_share: float, seed: int = 0) -> DataFrame:
    """Hold out exactly ``test_share`` of the rows, rounded up."""
    indexed = with_duplicate_index(rows, _COPY)
    return _hold_out_lowest(
        indexed, seeded_md5(seed, *indexed.columns), test_share
    ).drop(_COPY)


def random_pair_split(rows: DataFrame, test_share: float, seed: int = 0) -> DataFrame:
    """Hold out each pair with probability ``test_share``. Requires no count or shuffle."""
    test_threshold = math.ceil((1 - _to_exact_fraction(test_share)) * 2**32)
    return rows.withColumn(
        IS_TEST, hash_to_int(seeded_md5(seed, *PAIR)) >= test_threshold
    )


def random_row_split(rows: DataFrame, test_share: float, seed: int = 0) -> DataFrame:
    """Hold out each row with probability ``test_share``."""
    indexed = with_duplicate_index(rows, _COPY)
    is_test = hash_uniform(seed, *indexed.columns) < float(
        _to_exact_fraction(test_share)
    )
    return indexed.withColumn(IS_TEST, is_test).drop(_COPY)


def assign_pair_folds(rows: DataFrame, folds: int, seed: int = 0) -> DataFrame:
    """Assign each pair a zero-based ``fold``."""
    return rows.withColumn(
        FOLD, (hash_to_int(seeded_md5(seed, *PAIR)) % folds).cast("int")
    )


def assign_row_folds(
    rows: DataFrame, folds: Mapping[str, int], seed: int = 0
) -> DataFrame:
    """Add one fold column per entry of ``folds``, which maps column names to fold counts."""
    indexed = with_duplicate_index(rows, _COPY)
    assignments = {
        name: floor(
            hash_uniform(seed, lit(num_folds), *indexed.columns) * num_folds
        ).cast("int")
        for name, num_folds in folds.items()
    }
    return indexed.withColumns(assignments).drop(_COPY)


def compute_split_sizes(split: DataFrame) -> DataFrame:
    """Count each user's test rows (``hidden_pairs``) and training rows (``train_pairs``)."""
    return split.groupBy(USER).agg(
        count_if(IS_TEST).alias("hidden_pairs"),
        count_if(~col(IS_TEST)).alias("train_pairs"),
    )


def get_holdout_users(split: DataFrame) -> DataFrame:
    """Return :func:`compute_split_sizes` for users with at least one held-out pair."""
    return compute_split_sizes(split).filter(col("hidden_pairs") > 0)


def _to_exact_fraction(share: float) -> Fraction:
    """Convert ``share`` to an exact decimal fraction; in floating point, ``ceil(0.07 * 100)`` is 8."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {share}")
    return Fraction(str(share))


def _hold_out_lowest(rows: DataFrame, hash_expr: Column, share: float) -> DataFrame:
    """Flag the lowest ``share`` of the rows as test rows, ordered by ``hash_expr`` and then by all columns.

    Avoids a global sort: a histogram locates the hash bucket containing the cutoff, only that bucket
    is searched for the last test row, and every row is then compared with that cutoff row.
    """
    hashed = materialize(rows.withColumn(_LOT, hash_to_int(hash_expr)))
    band = shiftright(_LOT, _BAND_BITS)
    histogram = sorted(hashed.groupBy(band).count().collect())
    offsets = list(accumulate((size for _, size in histogram), initial=0))
    test_count = math.ceil(_to_exact_fraction(share) * offsets[-1])
    if test_count == 0:
        return hashed.drop(_LOT).withColumn(IS_TEST, lit(False))

    band_index = bisect_left(offsets, test_count) - 1
    cutoff_band, band_size = histogram[band_index]
    band_rows = hashed.filter(band == cutoff_band).select(
        hash_expr.alias(_DRAW), *rows.columns
    )
    cutoff_row, tie_count, test_tie_count = _find_nth_row(
        band_rows, band_size, test_count - offsets[band_index]
    )

    cutoff_prefix = int(cutoff_row[_DRAW][:8], 16)
    sort_key = struct(hash_expr.alias(_DRAW), *rows.columns)
    cutoff_key = struct(*row_to_literals(cutoff_row, band_rows.schema))
    is_test = when(col(_LOT) == cutoff_prefix, sort_key <= cutoff_key).otherwise(
        col(_LOT) < cutoff_prefix
    )
    flagged = hashed.withColumn(IS_TEST, is_test)
    if test_tie_count == tie_count:
        return flagged.drop(_LOT)

    # The cutoff falls among duplicate rows, which no comparison can separate, so regenerate them with their flags.
    other_rows = flagged.filter(
        when(col(_LOT) == cutoff_prefix, sort_key != cutoff_key).otherwise(True)
    )
    tied_rows = rows.sparkSession.range(tie_count).select(
        *row_to_literals(cutoff_row, rows.schema),
        (col("id") < test_tie_count).alias(IS_TEST),
    )
    return other_rows.drop(_LOT).unionByName(tied_rows)


def _find_nth_row(band: DataFrame, size: int, n: int) -> tuple[Row, int, int]:
    """Return the ``n``-th of ``size`` rows in sort order, its total count, and its count within the first ``n``."""
    row_counts = band.groupBy(*band.columns).agg(count("*").alias("_copies"))
    if size <= _ROWS_FOR_ONE_TASK:
        # All hashes in a bucket share their first hex digit, so this window has a single partition.
        window = Window.partitionBy(substring(_DRAW, 1, 1)).orderBy(*band.columns)
        with_offsets = row_counts.withColumn(
            "_before", F.sum("_copies").over(window) - col("_copies")
        )
    else:
        with_offsets = with_exclusive_prefix_sum(
            row_counts, band.columns, "_copies", "_before"
        )
    [row] = with_offsets.filter(
        (n - col("_before")).between(1, col("_copies"))
    ).collect()
    return row, row["_copies"], n - row["_before"]
