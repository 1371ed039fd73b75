"""Popularity-based recommendations, used as an evaluation baseline and a cold-start fallback."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    least,
    lit,
    posexplode,
    sequence,
    size,
)

from shelfrank.columns import ITEM, RANK, SCORE, USER, WEIGHT
from shelfrank.operators.matrix import filter_by_users
from shelfrank.operators.ordering import with_position
from shelfrank.storage.scratch import materialize

# The ranking is broadcast one page at a time, which also bounds the size of each user's array.
PAGE_SIZE = 100_000


def compute_item_popularity(pairs: DataFrame) -> DataFrame:
    """Compute each item's total weight as ``score`` and its number of ``users``."""
    return pairs.groupBy(ITEM).agg(
        F.sum(WEIGHT).alias(SCORE), count("*").alias("users")
    )


def rank_by_popularity(pairs: DataFrame) -> DataFrame:
    """Return :func:`compute_item_popularity` with a zero-based ``position``, breaking ties by lower id."""
    return with_position(
        compute_item_popularity(pairs), [desc(SCORE), ITEM], "position"
    )


def recommend_popular_unseen(
    pairs: DataFrame, n: int, users: DataFrame | None = None
) -> DataFrame:
    """Return each user's ``n`` most popular unseen items as ranked rows.

    ``users`` defaults to all users in ``pairs``. A user with ``h`` seen items only needs the first
    ``h + n`` positions of the ranking, so the cost is linear in the number of pairs. ``pairs``
    is scanned several times and should be materialized.
    """
    ranking = rank_by_popularity(pairs).select(ITEM, SCORE, "position")
    item_count = ranking.count()
    pending_users = (pairs if users is None else users).select(USER).dropna().distinct()
    pending_users = pending_users.withColumn("listed", lit(0))

    seen = pairs if users is None else filter_by_users(pairs, users)
    page_results = []
    for start in range(0, max(item_count, 1), PAGE_SIZE):
        end = min(start + PAGE_SIZE, item_count)
        page = broadcast(ranking.filter(col("position").between(start, end - 1)))
        unseen = _find_unseen_positions(
            pending_users, seen.join(page, ITEM), start, end, n
        )
        if end < item_count:
            unseen = materialize(unseen)
        entries = unseen.select(
            USER, "listed", posexplode("free").alias("place", "position")
        )
        rank = (col("listed") + col("place") + 1).alias(RANK)
        page_results.append(
            entries.join(page, "position").select(USER, rank, ITEM, SCORE)
        )

        recommended_count = col("listed") + size("free")
        pending_users = unseen.filter(recommended_count < n).select(
            USER, recommended_count.alias("listed")
        )
        if end == item_count or pending_users.isEmpty():
            break
    return reduce(DataFrame.unionByName, page_results)


def _find_unseen_positions(
    pending_users: DataFrame, seen: DataFrame, start: int, end: int, n: int
) -> DataFrame:
    """Find each pending user's first unseen positions in a page, up to ``n`` recommendations in total."""
    users = (
        pending_users.unionByName(
            seen.select(USER, "position"), allowMissingColumns=True
        )
        .groupBy(USER)
        .agg(F.max("listed").alias("listed"), collect_list("position").alias("seen"))
        .filter(col("listed").isNotNull())
    )
    last_position = least(start + size("seen") + n, lit(end)) - 1
    unseen = array_except(sequence(lit(start).cast("bigint"), last_position), "seen")
    return users.select(
        USER, "listed", F.slice(unseen, 1, n - col("listed")).alias("free")
    )
