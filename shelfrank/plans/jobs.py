"""Run the end-to-end jobs with their default parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import events, models, preferences, purchases, ratings
from shelfrank.plans.inputs import run_job
from shelfrank.sources.stored_models import load_ranking_model
from shelfrank.sources.tables import table_path
from shelfrank.storage.scratch import new_scratch_path


def purchase_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products, with their names, to each wholesale customer."""
    return run_job(purchases.purchase_recommender, spark, data_dir, "invoice_lines")


def purchase_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each wholesale product, return the product itself and its four nearest neighbours, with descriptions."""
    return run_job(purchases.purchase_neighbours, spark, data_dir, "invoice_lines")


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products that most often co-occur on an invoice with each wholesale product."""
    return run_job(purchases.purchase_companions, spark, data_dir, "invoice_lines")


def event_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items to each web shop visitor."""
    return run_job(events.event_recommender, spark, data_dir, "visitor_events")


def event_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each web shop item, return the item itself and its two nearest neighbours based on visitor clicks."""
    return run_job(events.event_neighbours, spark, data_dir, "visitor_events")


def event_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the click model and the popularity baseline on clicks after the training date range."""
    return run_job(events.event_backtest, spark, data_dir, "visitor_events")


def masked_precision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@5 for a confidence model trained with 20% of the preferences held out."""
    return run_job(
        preferences.masked_precision, spark, data_dir, "customer_preferences"
    )


def masked_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AUC for the popularity baseline and a model trained with 20% of the preferences held out."""
    return run_job(preferences.masked_auc, spark, data_dir, "customer_preferences")


def tune_confidence_by_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four configurations of the confidence model by their hits on held-out purchases."""
    return run_job(
        preferences.precision_search, spark, data_dir, "customer_preferences"
    )


def request_answering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five recommendations per requested customer and five nearest neighbours per requested product."""
    requests = table_path(data_dir, "serving_requests")
    job = preferences.request_answering
    return run_job(job, spark, data_dir, "customer_preferences", requests=requests)


def saved_model_answering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve five unpurchased products or five neighbours per requested id from a saved copy of the stored model."""
    model_path = new_scratch_path(spark, "model")
    load_ranking_model(spark, data_dir).save(model_path)
    requests, history = (
        table_path(data_dir, name)
        for name in ("serving_requests", "customer_preferences")
    )
    return models.ask_model(
        spark,
        model_path,
        new_scratch_path(spark, "answers"),
        requests=requests,
        history=history,
    )


def implicit_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per customer and top ten customers per product, with the model's test error."""
    return run_job(ratings.implicit_recommender, spark, data_dir, "customer_ratings")


def implicit_grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 16 configurations of the implicit model over five folds and report the best one's test error."""
    return run_job(ratings.implicit_grid_search, spark, data_dir, "customer_ratings")


def rating_top_n_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rating model and return each customer's top ten test-set products, with the model's test error."""
    return run_job(ratings.rating_top_n, spark, data_dir, "customer_ratings")


def rating_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating model's error on each of five cross-validation folds."""
    return run_job(ratings.rating_cross_validation, spark, data_dir, "customer_ratings")


def rating_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test error of a bias-only model, a 20-factor model with biases, and SVD++ on the same split."""
    return run_job(ratings.rating_model_comparison, spark, data_dir, "customer_ratings")


def rating_grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four configurations of the rating model using three-fold cross-validation."""
    return run_job(ratings.rating_grid_search, spark, data_dir, "customer_ratings")
