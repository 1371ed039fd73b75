"""Prediction error metrics and ranking metrics, evaluated against held-out pairs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from shelfrank.columns import IS_TEST, ITEM, PAIR, PREDICTION, RANK, USER, WEIGHT
from shelfrank.functions.numbers import zero_if_null
from shelfrank.operators.matrix import filter_by_users
from shelfrank.operators.profiling import row_per_entry
from shelfrank.operators.splits import (
    get_holdout_users,
    get_test_set,
    compute_split_sizes,
)
from shelfrank.storage.scratch import materialize


def build_error_aggregates(condition: Column | None = None) -> list[Column]:
    """Build error aggregates of ``prediction`` against ``weight`` that are additive across batches."""
    error = col(PREDICTION) - col(WEIGHT)
    error = error if condition is None else when(condition, error)
    return [
        count(error).alias("ratings"),
        F.sum(error * error).alias("squared_error"),
        F.sum(F.abs(error)).alias("absolute_error"),
    ]


def with_mean_errors(error_sums: DataFrame) -> DataFrame:
    """Add ``rmse`` and ``mae`` from the :func:`build_error_aggregates` columns; null if there are no ratings."""
    return error_sums.withColumns(
        {
            "rmse": sqrt(try_divide("squared_error", "ratings")),
            "mae": try_divide("absolute_error", "ratings"),
        }
    )


def compute_prediction_errors(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``ratings`` count, ``rmse`` and ``mae``, overall or per group."""
    error_sums = predictions.groupBy(*group_cols).agg(*build_error_aggregates())
    return with_mean_errors(error_sums).select(*group_cols, "ratings", "rmse", "mae")


def compute_errors_by_subset(
    predictions: DataFrame, subsets: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Like :func:`compute_prediction_errors`, for several labelled, possibly overlapping subsets in one pass."""
    entries = [
        struct(lit(key).alias(label_col), *build_error_aggregates(cond))
        for key, cond in subsets.items()
    ]
    errors = with_mean_errors(row_per_entry(predictions, entries))
    return errors.select(label_col, "ratings", "rmse", "mae")


def get_recommendation_hits(ranked: DataFrame, split: DataFrame) -> DataFrame:
    """Return the recommendations that match a held-out pair."""
    return ranked.join(get_test_set(split).select(*PAIR), PAIR, "left_semi")


def precision_at_k(
    ranked: DataFrame, split: DataFrame, users: DataFrame, k: int
) -> DataFrame:
    """Return one row with the top-``k`` hits divided by the maximum possible number of hits.

    ``users`` are the users targeted for recommendations. ``possible_hidden`` counts up to ``k`` held-out
    pairs per user. ``possible_full`` counts up to ``k`` of all their pairs, which is the denominator
    when the whole matrix is used as the test set, although training pairs can never be hits.
    ``train_pairs`` and ``hidden_pairs`` describe the whole split.
    """
    test_count = col("hidden_pairs")
    is_target = col("users").isNotNull()
    target_users = users.select(USER).distinct().withColumn("users", lit(1))
    max_hits = (
        compute_split_sizes(split)
        .join(target_users, USER, "left")
        .withColumn("possible_hidden", when(is_target, least(test_count, lit(k))))
        .withColumn(
            "possible_full",
            when(is_target, least(test_count + col("train_pairs"), lit(k))),
        )
    )
    hits = get_recommendation_hits(ranked.filter(col(RANK) <= k), split).select(
        lit(1).alias("hits")
    )
    count_cols = (
        "train_pairs",
        "hidden_pairs",
        "users",
        "hits",
        "possible_hidden",
        "possible_full",
    )
    return (
        max_hits.unionByName(hits, allowMissingColumns=True)
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in count_cols))
        .withColumn("precision_hidden", try_divide("hits", "possible_hidden"))
        .withColumn("precision_full", try_divide("hits", "possible_full"))
    )


def compute_ranking_metrics(
    ranked: DataFrame, split: DataFrame, users: DataFrame, k: int
) -> DataFrame:
    """Return one row with the mean ``hit_rate``, ``recall``, ``average_precision`` and ``ndcg`` at ``k``.

    Metrics are averaged over the ``users`` with at least one held-out pair.
    """
    hit_ranks = (
        get_recommendation_hits(ranked.filter(col(RANK) <= k), split)
        .groupBy(USER)
        .agg(sort_array(collect_list(RANK)).alias("ranks"))
    )
    test_users = filter_by_users(get_holdout_users(split), users).join(
        hit_ranks, USER, "left"
    )

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def dcg(relevant_ranks: Column) -> Column:
        return array_sum(transform(relevant_ranks, lambda rank: 1 / log2(rank + 1)))

    ranks = coalesce("ranks", array())
    max_hits = least("hidden_pairs", lit(k))
    precisions = transform(ranks, lambda rank, index: (index + 1) / rank)
    return test_users.agg(
        count("*").alias("users"),
        avg((size(ranks) > 0).cast("int")).alias("hit_rate"),
        avg(size(ranks) / col("hidden_pairs")).alias("recall"),
        avg(array_sum(precisions) / max_hits).alias("average_precision"),
        avg(dcg(ranks) / dcg(sequence(lit(1), max_hits))).alias("ndcg"),
    )


def compute_item_exposure(
    ranked: DataFrame, pairs: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute each catalogue item's share of all recommendations and of the total pair weight.

    Items that are never recommended have a ``list_count`` of 0 and a null ``mean_rank``.
    """
    item_stats = materialize(
        ranked.select(ITEM, RANK)
        .unionByName(pairs.select(ITEM, WEIGHT), allowMissingColumns=True)
        .groupBy(ITEM)
        .agg(
            count(RANK).alias("list_count"),
            avg(RANK).alias("mean_rank"),
            F.sum(WEIGHT).alias(WEIGHT),
        )
    )
    total_exposure, total_weight = item_stats.agg(
        F.sum("list_count"), F.sum(WEIGHT)
    ).first()
    return catalogue.join(item_stats, ITEM, "left").select(
        ITEM,
        zero_if_null("list_count").alias("list_count"),
        try_divide(zero_if_null("list_count"), lit(total_exposure or 0)).alias(
            "exposure_share"
        ),
        "mean_rank",
        try_divide(zero_if_null(WEIGHT), lit(total_weight or 0)).alias(
            "popularity_share"
        ),
    )


def summarize_cold_start(split: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count held-out pairs by whether their user or item is missing from the training set.

    Always returns one row per ``situation``. ``labels`` names the four cases in order: both ids seen
    in training, only the user new, only the item new, and both new.
    """
    split = materialize(split.select(*PAIR, IS_TEST))
    entities = split.groupingSets([[USER], [ITEM]], *PAIR).agg(
        bool_and(IS_TEST).alias("is_new")
    )
    new_entities = materialize(entities.filter("is_new"))
    classified = (
        get_test_set(split)
        .join(new_entities.select(USER, lit(1).alias("new_user")), USER, "left")
        .join(new_entities.select(ITEM, lit(2).alias("new_item")), ITEM, "left")
        .select(
            *PAIR,
            (zero_if_null("new_user") + zero_if_null("new_item")).alias("situation"),
        )
    )
    counts = classified.groupBy("situation").agg(
        count("*").alias("test_pairs"),
        count_distinct(USER).alias("users"),
        count_distinct(ITEM).alias("items"),
    )

    def build_summary(code: int, label: str) -> Column:
        metrics = {
            name: zero_if_null(F.sum(when(col("situation") == code, col(name))))
            for name in ("test_pairs", "users", "items")
        }
        return struct(
            lit(label).alias("situation"),
            *(metric.alias(name) for name, metric in metrics.items()),
            try_divide(metrics["test_pairs"], F.sum("test_pairs")).alias("share"),
        )

    return row_per_entry(
        counts, [build_summary(code, label) for code, label in enumerate(labels)]
    )
