"""Queries that fit a model to the grocery chain's data and return its factors or predictions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from shelfrank.columns import BIAS, FEATURES, ITEM, USER
from shelfrank.jobs import models
from shelfrank.jobs.defaults import IMPLICIT_TEST_FRACTION
from shelfrank.models.factors import FactorModel
from shelfrank.models.objectives import BiasedRatings, ImplicitFeedback
from shelfrank.models.training import fit
from shelfrank.operators import splits
from shelfrank.operators.matrix import transpose
from shelfrank.operators.metrics import compute_prediction_errors
from shelfrank.operators.preferences import aggregate_rating_pairs, get_valid_ratings
from shelfrank.operators.profiling import with_figure
from shelfrank.plans import inputs
from shelfrank.sources.tables import GROCERY
from shelfrank.storage.scratch import materialize


def fit_implicit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit customer and product factors, treating ratings as implicit feedback."""
    model = inputs.run_job(models.train_implicit, spark, data_dir, "customer_ratings")
    return _union_factor_tables(model, "pairs")


def fit_confidence_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit customer and product factors on preferences, with a confidence of 40 times the weight."""
    model = inputs.run_job(
        models.train_confidence, spark, data_dir, "customer_preferences"
    )
    return _union_factor_tables(model, "pairs")


def fit_biased_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rating model with a global mean, biases and factors on 70% of the ratings."""
    model = inputs.run_job(models.train_ratings, spark, data_dir, "customer_ratings")
    return _rating_model_rows(model, FEATURES)


def fit_svdpp_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVD++ model on 70% of the ratings, using each customer's rated products as implicit feedback.

    The returned customer ``features`` exclude the implicit feedback term.
    """
    model = inputs.run_job(models.train_svdpp, spark, data_dir, "customer_ratings")
    explicit_model = replace(
        model, users=model.users.withColumn(FEATURES, col("own_features"))
    )
    return _rating_model_rows(explicit_model, FEATURES, "implied")


def rating_baseline_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bias-only baseline that separates customer and product effects, solving for products first."""
    valid_ratings = get_valid_ratings(inputs.ratings(spark, data_dir))
    model = fit(
        transpose(valid_ratings), BiasedRatings(factors=0, double_precision=True)
    )
    return _rating_model_rows(model.transposed())


def implicit_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the implicit model's predictions and RMSE on a 20% holdout of the pairs."""
    pairs = aggregate_rating_pairs(inputs.ratings(spark, data_dir))
    split = splits.random_pair_split(pairs, IMPLICIT_TEST_FRACTION)
    model = fit(splits.get_train_set(split), ImplicitFeedback())
    predictions = materialize(model.predict_known(splits.get_test_set(split)))
    predictions_with_rmse = with_figure(
        predictions, compute_prediction_errors(predictions), "rmse", "test_rmse"
    )
    return GROCERY.restore_ids(predictions_with_rmse)


def fold_in_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for customers missing from the stored model, using only their history."""
    job = models.add_new_customers
    new_user_factors = inputs.run_job(
        job, spark, data_dir, "customer_preferences", data_dir=data_dir
    )
    return GROCERY.restore(_explode_loadings(new_user_factors, USER))


def resume_factor_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the stored model for 5 more iterations on current preferences and return its product factors."""
    job = models.refresh_ranking_model
    model = inputs.run_job(
        job, spark, data_dir, "customer_preferences", data_dir=data_dir
    )
    return GROCERY.restore(_explode_loadings(model.items, ITEM))


def _union_factor_tables(model: FactorModel, count_col: str) -> DataFrame:
    customers, products = (
        table.select(lit(side).alias("side"), "*").withColumnsRenamed(
            {key: "entity_id", "observations": count_col}
        )
        for side, key, table in (
            ("customer", USER, model.users),
            ("product", ITEM, model.items),
        )
    )
    return customers.unionByName(products, allowMissingColumns=True)


def _rating_model_rows(model: FactorModel, *vectors: str) -> DataFrame:
    factors = _union_factor_tables(model, "ratings")
    global_mean = lit(model.global_mean).alias("global_mean")
    return factors.select("side", "entity_id", "ratings", global_mean, BIAS, *vectors)


def _explode_loadings(table: DataFrame, key: str) -> DataFrame:
    loadings = table.select(key, posexplode(FEATURES).alias("place", "loading"))
    return loadings.select(key, (col("place") + 1).alias("factor"), "loading")
