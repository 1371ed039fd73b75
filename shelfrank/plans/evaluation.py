"""Evaluation queries for the grocery chain's stored models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfrank.operators import auc, metrics
from shelfrank.operators.candidates import label_candidates
from shelfrank.operators.matrix import filter_by_users
from shelfrank.operators.preferences import get_valid_ratings
from shelfrank.operators.recommend import recommend_items
from shelfrank.operators.splits import get_train_set
from shelfrank.plans import inputs
from shelfrank.sources.stored_models import load_ranking_model, load_rating_model
from shelfrank.sources.tables import GROCERY


def rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating model's RMSE and MAE under two cold-start policies: fallback estimates and dropping."""
    valid_ratings = get_valid_ratings(inputs.ratings(spark, data_dir))
    predictions = load_rating_model(spark, data_dir).predict_all(valid_ratings)
    policies = {"fallback": lit(True), "drop": col("user_known") & col("item_known")}
    return metrics.compute_errors_by_subset(predictions, policies, "policy")


def labelled_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product absent from each requested customer's training data, with its label and popularity."""
    split = inputs.load_holdout_split(spark, data_dir)
    requests = inputs.load_requests(spark, data_dir)
    return GROCERY.restore(label_candidates(split, requests))


def pooled_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one exact AUC, pooled over all customers' held-out and unobserved products."""
    return auc.pooled_auc(
        load_ranking_model(spark, data_dir), inputs.load_holdout_split(spark, data_dir)
    )


def customer_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's AUC, with held-out products as positives and unpurchased products as negatives."""
    model = load_ranking_model(spark, data_dir)
    split = inputs.load_holdout_split(spark, data_dir)
    return GROCERY.restore(auc.user_auc(model, split))


def approx_customer_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's AUC from a fixed-size sample of the catalogue."""
    model = load_ranking_model(spark, data_dir)
    split = inputs.load_holdout_split(spark, data_dir)
    return GROCERY.restore(auc.sampled_user_auc(model, split))


def mean_auc_against_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's mean AUC to popularity baselines computed with and without the held-out pairs."""
    model = load_ranking_model(spark, data_dir)
    split = inputs.load_holdout_split(spark, data_dir)

    def compute_baseline_auc(interactions: DataFrame) -> DataFrame:
        return filter_by_users(
            auc.popularity_auc(split, model.items, interactions), model.users
        )

    auc_by_scorer = {
        "model": auc.user_auc(model, split),
        "popularity_full": compute_baseline_auc(split),
        "popularity_train": compute_baseline_auc(get_train_set(split)),
    }
    means = (
        auc.mean_auc(per_user).select(lit(name), "*")
        for name, per_user in auc_by_scorer.items()
    )
    return reduce(DataFrame.union, means).toDF("scorer", "customers", "mean_auc")


def precision_at_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@5 of the model's recommendations against held-out purchases."""
    model = load_ranking_model(spark, data_dir)
    split = inputs.load_holdout_split(spark, data_dir)
    recommendations = recommend_items(model, 5, seen=get_train_set(split))
    metrics_df = metrics.precision_at_k(recommendations, split, model.users, 5)
    return metrics_df.drop("train_pairs", "hidden_pairs").withColumnRenamed(
        "users", "customers"
    )


def ranking_quality_at_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, recall, mean average precision and NDCG for the model's top ten recommendations."""
    model = load_ranking_model(spark, data_dir)
    split = inputs.load_holdout_split(spark, data_dir)
    recommendations = recommend_items(model, 10, seen=get_train_set(split))
    metrics_df = metrics.compute_ranking_metrics(
        recommendations, split, model.users, 10
    )
    return metrics_df.withColumnRenamed("users", "customers")


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's share of all top-ten recommendations to its share of purchases."""
    model = load_ranking_model(spark, data_dir)
    recommendations = recommend_items(model, 10)
    purchases = inputs.load_preference_pairs(spark, data_dir)
    return GROCERY.restore(
        metrics.compute_item_exposure(recommendations, purchases, model.items)
    )
