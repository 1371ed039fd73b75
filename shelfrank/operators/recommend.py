"""Recommendations and nearest neighbours from a factor model, as ranked rows or nested arrays."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfrank.columns import FEATURES, ITEM, PAIR, PREDICTION, RANK, SCORE, USER
from shelfrank.functions.numbers import clip
from shelfrank.functions.vectors import direction, is_nonzero_vector
from shelfrank.models.factors import FactorModel
from shelfrank.operators.matrix import filter_by_items, filter_by_users, transpose
from shelfrank.operators.ordering import top_n
from shelfrank.operators.popularity import recommend_popular_unseen
from shelfrank.operators.search import best_matches
from shelfrank.operators.shortlists import approximate_matches
from shelfrank.storage.scratch import materialize

NEIGHBOUR = "neighbour"
COSINE = "cosine"


def recommend_items(
    model: FactorModel,
    n: int,
    *,
    seen: DataFrame | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``n`` items for each user in the model as ``(user_id, rank, item_id, score)``.

    ``seen`` contains distinct pairs to exclude. ``users`` restricts the output to those users.
    """
    user_vectors, item_vectors = model.ranking_vectors()
    if users is not None:
        user_vectors = filter_by_users(user_vectors, users)
        seen = None if seen is None else filter_by_users(seen, users)
    return best_matches(user_vectors, item_vectors, n, exclude=seen)


def recommend_items_approximately(
    model: FactorModel, n: int, *, seen: DataFrame | None = None, recall: float = 0.97
) -> DataFrame:
    """Like :func:`recommend_items` for all users, scoring only part of the catalogue for each."""
    return approximate_matches(*model.ranking_vectors(), n, exclude=seen, recall=recall)


def recommend_users(model: FactorModel, n: int) -> DataFrame:
    """Return the top ``n`` users for each item as ``(item_id, rank, user_id, score)``."""
    return transpose(recommend_items(model.transposed(), n))


def recommend_with_fallback(model: FactorModel, pairs: DataFrame, n: int) -> DataFrame:
    """Recommend unseen items for every user in ``pairs`` or the model, labelled with their ``source``.

    Users with a missing or all-zero vector fall back to the most popular items.
    """
    pairs = materialize(pairs)
    known_users = model.users.filter(is_nonzero_vector(FEATURES))
    all_users = pairs.select(USER).union(model.users.select(USER)).distinct()
    personalized = recommend_items(replace(model, users=known_users), n, seen=pairs)
    popular = recommend_popular_unseen(
        pairs, n, all_users.join(known_users, USER, "left_anti")
    )
    return personalized.withColumn("source", lit("model")).unionByName(
        popular.withColumn("source", lit("popularity"))
    )


def similar_items(
    items: DataFrame, n: int, *, subjects: DataFrame | None = None
) -> DataFrame:
    """Return each item's top ``n`` neighbours by cosine similarity as ``(item_id, rank, neighbour, cosine)``.

    An item is always its own first neighbour. An all-zero vector has similarity 0 with other items.
    ``subjects`` restricts the query items, but not the candidate neighbours.
    """
    items = items.select(ITEM, FEATURES)
    queries = transpose(items if subjects is None else filter_by_items(items, subjects))
    self_pairs = queries.select(USER, col(USER).alias(ITEM))
    ranked = self_pairs.withColumns({RANK: lit(1), SCORE: lit(1.0)})
    if n > 1:
        neighbours = best_matches(
            queries, items, n - 1, exclude=self_pairs, cosine=True
        )
        ranked = ranked.unionByName(neighbours.withColumn(RANK, col(RANK) + 1))
    return _as_neighbours(ranked, ITEM)


def find_similar_users(users: DataFrame, n: int, *, recall: float = 0.97) -> DataFrame:
    """Return each user's ``n`` approximate nearest neighbours by cosine as ``(user_id, rank, neighbour, cosine)``.

    Self-matches and all-zero vectors are excluded. Among users whose vectors share a direction, only the
    first ``n + 1`` are candidates, which avoids an all-pairs comparison of duplicate vectors.
    """
    queries = users.filter(is_nonzero_vector(FEATURES)).select(USER, FEATURES)
    by_direction = queries.withColumn("direction", xxhash64(direction(FEATURES)))
    candidates = top_n(by_direction, "direction", [USER], n + 1).select(USER, FEATURES)
    self_pairs = queries.select(USER, col(USER).alias(ITEM))
    ranked = approximate_matches(
        queries,
        transpose(materialize(candidates)),
        n,
        exclude=self_pairs,
        cosine=True,
        recall=recall,
    )
    return _as_neighbours(ranked, USER)


def with_request_status(
    requested: DataFrame, known: DataFrame, ranked: DataFrame
) -> DataFrame:
    """Return ``(subject_id, rank, item_id, score, status)`` rows for every distinct id in ``requested``.

    The first column of ``ranked`` is the join key. An id with no results gets one row with rank 0 and status
    "unknown" if it is missing from ``known``, or "empty" otherwise.
    """
    key = ranked.columns[0]
    ids = (
        requested.select(key)
        .dropna()
        .distinct()
        .join(known.select(key, lit(True).alias("known")), key, "left")
    )
    ranked = ranked.toDF("subject_id", RANK, ITEM, SCORE)
    entries = ids.toDF("subject_id", "known").join(ranked, "subject_id", "left")
    status = (
        when(isnotnull(RANK), "ok").when(col("known"), "empty").otherwise("unknown")
    )
    return entries.select(
        "subject_id",
        coalesce(RANK, lit(0)).alias(RANK),
        ITEM,
        SCORE,
        status.alias("status"),
    )


def rank_predictions(predictions: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` predictions as ranked rows. Input pairs must be distinct."""
    scored = predictions.select(*PAIR, col(PREDICTION).alias(SCORE))
    return top_n(scored, USER, [desc(SCORE), ITEM], n).select(USER, RANK, ITEM, SCORE)


def nest_recommendations(ranked: DataFrame, key_col: str = USER) -> DataFrame:
    """Collect ranked rows into one ``recommendations`` array of structs per key, in rank order."""
    fields = [name for name in ranked.columns if name not in (key_col, RANK)]
    sorted_entries = sort_array(collect_list(struct(RANK, *fields)))
    entries = transform(sorted_entries, lambda entry: entry.dropFields(RANK))
    return ranked.groupBy(key_col).agg(entries.alias("recommendations"))


def flatten_recommendations(nested: DataFrame, key_col: str = USER) -> DataFrame:
    """Explode ``recommendations`` into ranked rows; the inverse of :func:`nest_recommendations`."""
    entries = nested.select(
        key_col, posexplode("recommendations").alias("place", "entry")
    )
    return entries.select(key_col, (col("place") + 1).alias(RANK), "entry.*")


def with_item_list(df: DataFrame, ranked: DataFrame, output_col: str) -> DataFrame:
    """Add each user's item ids in rank order, or an empty array if there are none."""
    item_lists = nest_recommendations(ranked.select(USER, RANK, ITEM))
    item_lists = item_lists.select(
        USER, col(f"recommendations.{ITEM}").alias(output_col)
    )
    return df.join(item_lists, USER, "left").withColumn(
        output_col, coalesce(output_col, array())
    )


def _as_neighbours(ranked: DataFrame, key_col: str) -> DataFrame:
    cosine = clip(col(SCORE), -1.0, 1.0)
    return ranked.select(USER, RANK, ITEM, cosine).toDF(
        key_col, RANK, NEIGHBOUR, COSINE
    )
