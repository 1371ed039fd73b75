"""Area under the ROC curve: the probability that a positive outscores a negative, with ties counted as half.

A user's candidates are the catalogue items excluding their training pairs. Their held-out items are the
positives and all other candidates the negatives. AUC is ``wins / (positives * negatives)``, where ``wins`` is the
Mann-Whitney U statistic. All three are additive across catalogue partitions, so individual negatives are never
materialized as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    transform,
    try_divide,
)
from pyspark.sql.types import StructType

from shelfrank.columns import FEATURES, IS_TEST, ITEM, SCORE, USER
from shelfrank.functions.draws import hash_bucket
from shelfrank.functions.numbers import zero_if_null
from shelfrank.models.factors import FactorModel
from shelfrank.operators.matrix import filter_by_items, filter_by_users
from shelfrank.operators.ordering import with_exclusive_prefix_sum
from shelfrank.operators.popularity import compute_item_popularity
from shelfrank.operators.splits import get_test_set
from shelfrank.operators.tiles import CELL, Tile, Tiling
from shelfrank.storage.scratch import materialize, materialize_with_count

# Bound on a dot product's floating-point error from summation order, relative to the magnitude of its terms.
_SUMMING_ERROR = 1e-14
# Maximum number of a user's items ranked in a single window partition.
ITEMS_PER_BAND = 100_000
_MAX_PENDING_SCORES = 4_000_000


def roc_auc(score_counts: DataFrame) -> DataFrame:
    """Return one row of ``positives``, ``negatives`` and ``auc`` from class counts per ``score``.

    Scores are not binned. Pass a single labelled prediction as a row with counts 1 and 0, or 0 and 1.
    """
    by_score = score_counts.groupBy(SCORE).agg(*_sum_columns("positives", "negatives"))
    cumulative = with_exclusive_prefix_sum(by_score, [SCORE], "negatives", "beaten")
    wins = F.sum(col("positives") * (col("beaten") + col("negatives") / 2))
    return _with_auc(
        cumulative.agg(*_sum_columns("positives", "negatives"), wins.alias("wins"))
    )


def pooled_auc(model: FactorModel, split: DataFrame) -> DataFrame:
    """Compute :func:`roc_auc` over the pooled candidates of all users with a held-out pair.

    Each tile emits only counts per distinct score. That output is small for quantized vectors; for
    freshly trained ones nearly all scores differ, and :func:`user_auc` is far cheaper.
    """
    users, items = model.ranking_vectors()
    tiling = Tiling(filter_by_users(users, get_test_set(split)), items)
    schema = f"{SCORE} double, positives bigint, negatives bigint"
    return roc_auc(tiling.scan(_count_scores, schema, pairs=split))


def user_auc(model: FactorModel, split: DataFrame) -> DataFrame:
    """Return ``positives``, ``negatives`` and ``auc`` for each user in the model with a held-out pair.

    The catalogue is the model's items. ``auc`` is null for a user with no positives or no negatives.
    """
    users, items = model.ranking_vectors()
    return _with_auc(
        _compute_user_wins(filter_by_users(users, get_test_set(split)), items, split)
    )


def sampled_user_auc(
    model: FactorModel, split: DataFrame, negatives: int = 600, seed: int = 0
) -> DataFrame:
    """Estimate :func:`user_auc` for users with both classes, at a cost independent of catalogue size.

    Negatives are sampled by hashing the catalogue into buckets, each a third larger than ``negatives``. A user's
    positives are compared against enough buckets to reach that sample size in expectation: one, unless the user has
    interacted with much of the catalogue. Users start at different buckets, so sampling errors cancel in the mean.
    """
    users, items = model.ranking_vectors()
    item_count = items.count()
    num_buckets = max(1, 3 * item_count // (4 * negatives))
    class_counts = (
        filter_by_items(split, items)
        .groupBy(USER)
        .agg(
            count_if(IS_TEST).alias("positives"),
            (item_count - F.count("*")).alias("negatives"),
        )
        .filter("positives > 0 and negatives > 0")
    )
    test_users = materialize(users.join(class_counts, USER))
    buckets_needed = least(
        ceil(negatives * num_buckets / col("negatives")), lit(num_buckets)
    ).cast("int")
    bucket_ids = transform(
        sequence(lit(1), buckets_needed),
        lambda n: (hash_bucket(USER, num_buckets, seed + 2) + n) % num_buckets,
    )
    bucketed_users = test_users.withColumn(CELL, explode(bucket_ids))
    bucketed_items = items.withColumn(CELL, hash_bucket(ITEM, num_buckets, seed + 3))
    estimates = _with_auc(
        _compute_user_wins(bucketed_users, items, split, bucketed_items)
    ).select(USER, "auc")
    return test_users.select(USER, "positives", "negatives").join(estimates, USER)


def popularity_auc(
    split: DataFrame, catalogue: DataFrame, counted: DataFrame
) -> DataFrame:
    """Compute :func:`shared_ranking_auc`, scoring ``catalogue`` items by their total weight in ``counted``.

    Pass the training pairs as ``counted`` for a fair baseline; including held-out pairs causes data leakage.
    """
    scores = catalogue.select(ITEM).join(compute_item_popularity(counted), ITEM, "left")
    return shared_ranking_auc(
        split, scores.select(ITEM, zero_if_null(SCORE).alias(SCORE))
    )


def shared_ranking_auc(split: DataFrame, item_scores: DataFrame) -> DataFrame:
    """Compute the AUC of a non-personalized item ``score`` for each user with a positive.

    A positive's wins are the lower-scored catalogue items minus the user's lower-scored observed items.
    The cost is linear in the number of pairs.
    """
    item_scores, item_count = materialize_with_count(item_scores)
    score_counts = item_scores.groupBy(SCORE).agg(F.count("*").alias("tied"))
    ranked_items = item_scores.join(
        with_exclusive_prefix_sum(score_counts, [SCORE], "tied", "below"), SCORE
    )
    observed = split.join(materialize(ranked_items.select(ITEM, "below", "tied")), ITEM)
    if item_count <= ITEMS_PER_BAND:
        observed = observed.repartition(USER)

    wins_per_positive = col("below") + col("tied") / 2 - F.count("*") / 2
    by_score = observed.groupBy(USER, "below", "tied").agg(
        count_if(IS_TEST).alias("positives"),
        F.count("*").alias("own"),
        (count_if(IS_TEST) * wins_per_positive).alias("wins"),
    )
    by_score = by_score.withColumn("band", floor(col("below") / ITEMS_PER_BAND))
    by_band = _subtract_own_item_wins(by_score, [USER, "band"], "below")
    by_user = _subtract_own_item_wins(by_band, [USER], "band").filter("positives > 0")
    negatives = (item_count - col("own")).alias("negatives")
    return _with_auc(by_user.select(USER, "positives", negatives, "wins"))


def mean_auc(per_user: DataFrame, decimals: int = 3) -> DataFrame:
    """Return one row with the number of ``users`` with a non-null AUC and their unweighted ``mean_auc``."""
    mean = F.round(avg("auc"), decimals)
    return per_user.agg(F.count("auc").alias("users"), mean.alias("mean_auc"))


def _sum_columns(*names: str) -> list:
    return [zero_if_null(F.sum(name)).alias(name) for name in names]


def _with_auc(win_counts: DataFrame) -> DataFrame:
    comparisons = col("positives").cast("double") * col("negatives")
    return win_counts.withColumn("auc", try_divide("wins", comparisons)).drop("wins")


def _subtract_own_item_wins(
    parts: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Aggregate ordered ranking segments, subtracting wins over the user's observed items in lower segments."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wins = col("wins") - col("positives") * zero_if_null(F.sum("own").over(preceding))
    return (
        parts.withColumn("wins", wins)
        .groupBy(*keys)
        .agg(*_sum_columns("positives", "own", "wins"))
    )


def _compute_user_wins(
    users: DataFrame,
    items: DataFrame,
    split: DataFrame,
    negative_pool: DataFrame | None = None,
) -> DataFrame:
    """Compare each user's positives in ``items`` with their negatives in ``negative_pool`` (default: ``items``)."""
    tiling = Tiling(users, items if negative_pool is None else negative_pool)
    schema = (
        StructType()
        .add(USER, users.schema[USER].dataType)
        .add("positives", "long")
        .add("negatives", "long")
        .add("wins", "double")
    )
    positives = get_test_set(split).join(items, ITEM).select(USER, FEATURES)
    wins = tiling.scan(_count_wins, schema, pairs=split, probes=positives)
    if negative_pool is None and not tiling.is_sharded:
        return wins
    return wins.groupBy(USER).agg(
        F.max("positives").alias("positives"), *_sum_columns("negatives", "wins")
    )


def _count_wins(tile: Tile) -> Iterator[pa.RecordBatch]:
    """Count wins by binary search of each positive (passed as a probe) in its user's sorted negative scores."""
    order = np.argsort(tile.probe_users)[np.count_nonzero(tile.probe_users < 0) :]
    user_indices = tile.probe_users[order]
    terms = tile.users[user_indices] * tile.probes[order].reshape(
        len(order), tile.users.shape[1]
    )
    scores = terms.sum(axis=1)
    tolerances = _SUMMING_ERROR * np.abs(terms).sum(axis=1)
    bounds = np.column_stack(
        [scores - tolerances, np.nextafter(scores + tolerances, np.inf)]
    )
    offsets = np.searchsorted(user_indices, np.arange(len(tile.users) + 1))

    negatives = np.full(len(tile.users), len(tile.items))
    wins = np.zeros(len(tile.users))
    for chunk in tile.chunks():
        chunk.scores[chunk.pairs] = np.inf
        chunk.scores.sort(axis=1)
        np.subtract.at(negatives, chunk.pairs[0] + chunk.first_user, 1)
        for user, sorted_scores in enumerate(chunk.scores, chunk.first_user):
            wins[user] = (
                sorted_scores.searchsorted(
                    bounds[offsets[user] : offsets[user + 1]]
                ).sum()
                / 2
            )
    yield pa.record_batch(
        [tile.user_ids, np.diff(offsets), negatives, wins],
        [USER, "positives", "negatives", "wins"],
    )


def _count_scores(tile: Tile) -> Iterator[pa.RecordBatch]:
    """Aggregate a tile's candidates into positive and negative counts per distinct score."""

    def merge_counts(partial_counts: list[tuple]) -> pa.RecordBatch:
        scores, *counts = map(np.concatenate, zip(*partial_counts))
        unique_scores, score_indices = np.unique(scores + 0.0, return_inverse=True)
        totals = [
            np.bincount(score_indices, count, len(unique_scores)).astype(np.int64)
            for count in counts
        ]
        return pa.record_batch(
            [unique_scores, *totals], [SCORE, "positives", "negatives"]
        )

    pending = []
    for chunk in tile.chunks():
        positive_scores = chunk.scores[chunk.pairs][chunk.is_test]
        pending.append(
            (
                positive_scores,
                np.ones(len(positive_scores)),
                np.zeros(len(positive_scores)),
            )
        )
        chunk.scores[chunk.pairs] = np.inf
        negative_scores, negative_counts = np.unique(chunk.scores, return_counts=True)
        unmasked = negative_scores < np.inf
        pending.append(
            (
                negative_scores[unmasked],
                np.zeros(np.count_nonzero(unmasked)),
                negative_counts[unmasked],
            )
        )
        if sum(len(part[0]) for part in pending) > _MAX_PENDING_SCORES:
            yield merge_counts(pending)
            pending = []
    if pending:
        yield merge_counts(pending)
