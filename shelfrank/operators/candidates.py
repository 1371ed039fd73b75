"""Candidate generation for external scorers, with a row for each user's unobserved items.

The output size is users times items. The library's own rankings and metrics never materialize it.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    explode,
    lit,
    sequence,
)

from shelfrank.columns import IS_TEST, ITEM, PAIR, SCORE, USER, WEIGHT
from shelfrank.functions.draws import hash_bucket
from shelfrank.operators.matrix import filter_by_users
from shelfrank.operators.popularity import compute_item_popularity
from shelfrank.storage.scratch import materialize, materialize_with_count

_ITEMS_PER_CHUNK = 256
_ROWS_PER_TASK = 10_000_000


def label_candidates(split: DataFrame, users: DataFrame) -> DataFrame:
    """Return every item outside the user's training pairs, for each of ``users`` with a held-out pair.

    For held-out items, ``label`` is 1 and ``test_weight`` is the pair's weight; otherwise both are 0.
    ``popularity`` is the item's total weight in the whole split.
    """
    catalogue, item_count = materialize_with_count(
        compute_item_popularity(split).select(ITEM, col(SCORE).alias("popularity"))
    )
    user_pairs = materialize(filter_by_users(split, users))
    held_out = user_pairs.filter(IS_TEST)
    test_users, user_count = materialize_with_count(held_out.select(USER).distinct())

    # Hash the catalogue into buckets to bound the row size and the work per user in any one task.
    num_buckets = max(1, math.ceil(item_count / _ITEMS_PER_CHUNK))
    bucket = hash_bucket(ITEM, num_buckets).alias("shelf")
    parallelism = split.sparkSession.sparkContext.defaultParallelism
    user_buckets = (
        test_users.select(
            USER, explode(sequence(lit(0), lit(num_buckets - 1))).alias("shelf")
        )
        .unionByName(
            filter_by_users(user_pairs, test_users).select(*PAIR, bucket),
            allowMissingColumns=True,
        )
        .repartition(
            max(parallelism, user_count * item_count // _ROWS_PER_TASK), USER, "shelf"
        )
        .groupBy(USER, "shelf")
        .agg(collect_list(ITEM).alias("own"))
    )
    negatives = (
        user_buckets.join(catalogue.select("*", bucket), "shelf")
        .filter(~array_contains("own", col(ITEM)))
        .select(
            *PAIR, lit(0.0).alias("test_weight"), lit(0).alias("label"), "popularity"
        )
    )
    positives = held_out.join(catalogue, ITEM).select(
        *PAIR, WEIGHT, lit(1), "popularity"
    )
    return negatives.union(positives)
