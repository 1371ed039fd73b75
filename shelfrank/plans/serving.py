"""Scoring, recommendation and nearest-neighbour queries on the grocery chain's stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from shelfrank.columns import FEATURES, ITEM, PAIR, PREDICTION, SCORE, USER, WEIGHT
from shelfrank.functions.vectors import is_nonzero_vector
from shelfrank.jobs.defaults import REFRESH_MODEL
from shelfrank.operators import recommend
from shelfrank.operators.explanations import recommend_with_explanations
from shelfrank.operators.matrix import deduplicate_pairs, has_both_ids
from shelfrank.operators.preferences import aggregate_rating_pairs
from shelfrank.plans import inputs
from shelfrank.session import get_shuffle_partitions
from shelfrank.sources.stored_models import load_ranking_model, load_rating_model
from shelfrank.sources.tables import GROCERY
from shelfrank.storage.folders import Folder
from shelfrank.storage.scratch import materialize, new_scratch_path


def score_pairs_drop_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rating rows with the ranking model, dropping rows with an unknown customer or product."""
    scored = load_ranking_model(spark, data_dir).predict_known(
        inputs.ratings(spark, data_dir)
    )
    return GROCERY.restore(scored.withColumnRenamed(PREDICTION, SCORE))


def predict_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every rating row, falling back to whichever ids are in the rating model."""
    predictions = load_rating_model(spark, data_dir).predict_all(
        inputs.ratings(spark, data_dir)
    )
    known = (
        when(col("user_known") & col("item_known"), "both")
        .when(col("user_known"), "customer")
        .when(col("item_known"), "product")
        .otherwise("neither")
    )
    estimate = col(PREDICTION).alias("estimate")
    return GROCERY.restore(
        predictions.select(*PAIR, WEIGHT, estimate, known.alias("known"), "clipped")
    )


def top_n_rated_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 10 products by predicted rating among those in each customer's rating rows."""
    rated_pairs = inputs.ratings(spark, data_dir).filter(has_both_ids()).select(*PAIR)
    candidates = materialize(deduplicate_pairs(rated_pairs))
    predictions = load_rating_model(spark, data_dir).predict_all(candidates)
    counts = materialize(candidates.groupBy(USER).agg(count(ITEM).alias("candidates")))
    # Set the final join's parallelism. Sorted pairs compress well, so size-based partitions would hold too many rows.
    counts = counts.repartition(get_shuffle_partitions(spark), USER)
    top_items = recommend.rank_predictions(predictions, 10)
    return GROCERY.restore(recommend.with_item_list(counts, top_items, "products"))


def recommend_for_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 5 products for each requested customer, including past purchases."""
    model = load_ranking_model(spark, data_dir)
    requested_users = inputs.load_requests(spark, data_dir)
    return GROCERY.restore(recommend.recommend_items(model, 5, users=requested_users))


def recommend_unseen_for_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 5 products for each requested customer, excluding past purchases."""
    model = load_ranking_model(spark, data_dir)
    requested_users = inputs.load_requests(spark, data_dir)
    interactions = inputs.load_preference_pairs(spark, data_dir)
    return GROCERY.restore(
        recommend.recommend_items(model, 5, seen=interactions, users=requested_users)
    )


def recommend_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the top 10 products as one list per customer and return them as flattened rows."""
    ranked = GROCERY.restore(
        recommend.recommend_items(load_ranking_model(spark, data_dir), 10)
    )
    folder = Folder(spark, new_scratch_path(spark, "lists"))
    recommendation_lists = folder.publish_table(
        recommend.nest_recommendations(ranked, GROCERY.user)
    )
    return recommend.flatten_recommendations(recommendation_lists, GROCERY.user)


def recommend_all_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 5 products for every customer, excluding past purchases."""
    model = load_ranking_model(spark, data_dir)
    interactions = inputs.load_preference_pairs(spark, data_dir)
    return GROCERY.restore(recommend.recommend_items(model, 5, seen=interactions))


def recommend_with_cold_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 5 unseen products per customer, falling back to popularity for cold-start customers."""
    model = load_ranking_model(spark, data_dir)
    interactions = inputs.load_preference_pairs(spark, data_dir)
    return GROCERY.restore(recommend.recommend_with_fallback(model, interactions, 5))


def recommend_by_estimated_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each customer's top 10 unrated products from the full catalogue by predicted rating.

    Predictions are not clipped, because clipping would create ties among the top products.
    """
    model = load_rating_model(spark, data_dir)
    rated = aggregate_rating_pairs(inputs.ratings(spark, data_dir))
    return GROCERY.restore(recommend.recommend_items(model, 10, seen=rated))


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 5 unseen products per customer with a history, each with its top contributing purchase."""
    products = load_ranking_model(spark, data_dir).items
    interactions = inputs.load_preference_pairs(spark, data_dir)
    return GROCERY.restore(
        recommend_with_explanations(products, interactions, REFRESH_MODEL, 5)
    )


def top_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-scoring customers for each product."""
    return GROCERY.restore(
        recommend.recommend_users(load_ranking_model(spark, data_dir), 10)
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's 5 nearest neighbours by cosine similarity, itself first. Zero vectors are excluded."""
    products = load_ranking_model(spark, data_dir).items.filter(
        is_nonzero_vector(FEATURES)
    )
    return GROCERY.restore(recommend.similar_items(products, 5))


def approx_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each customer's top 10 unseen products by searching a subset of the catalogue."""
    model = load_ranking_model(spark, data_dir)
    interactions = inputs.load_preference_pairs(spark, data_dir)
    return GROCERY.restore(
        recommend.recommend_items_approximately(model, 10, seen=interactions)
    )


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 5 approximate nearest neighbours per customer, avoiding an all-pairs comparison."""
    return GROCERY.restore(
        recommend.find_similar_users(load_ranking_model(spark, data_dir).users, 5)
    )
