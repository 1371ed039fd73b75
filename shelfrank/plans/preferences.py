"""Queries that transform, profile and split the grocery chain's preferences and ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from shelfrank.columns import IS_TEST, ITEM, PAIR, RANK, SCORE, USER, WEIGHT
from shelfrank.jobs.defaults import IMPLICIT_TEST_FRACTION, RATING_TEST_FRACTION
from shelfrank.operators import matrix, profiling, splits
from shelfrank.operators.encoding import build_dictionary, translate
from shelfrank.operators.metrics import summarize_cold_start
from shelfrank.operators.ordering import take_ordered
from shelfrank.operators.popularity import rank_by_popularity
from shelfrank.operators.preferences import (
    sum_preferences,
    aggregate_rating_pairs,
    get_valid_ratings,
)
from shelfrank.plans import inputs
from shelfrank.sources.stored_models import load_ranking_model
from shelfrank.sources.tables import GROCERY, load_table

TRIAL_EXTRACT_ROWS = 500_000


def preference_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse preference matrix and its transpose, with binary and confidence values."""
    entries = matrix.drop_zeros(sum_preferences(inputs.preferences(spark, data_dir)))
    orientations = {"customer_product": (USER, ITEM), "product_customer": (ITEM, USER)}
    coordinates = [
        struct(
            lit(name).alias("orientation"),
            col(row_key).alias("row_id"),
            col(column_key).alias("column_id"),
        )
        for name, (row_key, column_key) in orientations.items()
    ]
    oriented_entries = entries.select(inline(array(*coordinates)), WEIGHT)
    return matrix.with_confidence(matrix.with_preferred(oriented_entries))


def requested_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full preference history of customers with a recommendation request."""
    history = matrix.filter_by_users(
        inputs.load_preference_pairs(spark, data_dir),
        inputs.load_requests(spark, data_dir),
    )
    return GROCERY.restore_ids(history)


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by total preference weight, as a popularity baseline for recommenders."""
    return rank_by_popularity(inputs.load_preference_pairs(spark, data_dir)).select(
        col(ITEM).alias(GROCERY.item),
        col(SCORE).alias("popularity"),
        col("users").alias("customers"),
        (col("position") + 1).cast("int").alias(RANK),
    )


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the preference matrix's shape and whether it is dense enough for collaborative filtering."""
    shape = profiling.matrix_shape(inputs.load_preference_pairs(spark, data_dir))
    return shape.withColumnsRenamed({"users": "customers", "items": "products"})


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and non-null count of each column in the click log and invoice lines."""
    click_profile, invoice_profile = (
        profiling.profile_columns(load_table(spark, data_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in ("visitor_events", "invoice_lines")
    )
    return click_profile.unionByName(invoice_profile)


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each raw ratings column."""
    return profiling.describe_columns(load_table(spark, data_dir, "customer_ratings"))


def capped_preference_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic extract of at most 500,000 raw preference rows for trial runs."""
    return take_ordered(
        load_table(spark, data_dir, "customer_preferences"), TRIAL_EXTRACT_ROWS
    )


def encode_with_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each rating row's ids as indices into the stored model's vocabulary, or null if unknown."""
    model = load_ranking_model(spark, data_dir)
    encoded = inputs.ratings(spark, data_dir)
    encoded = translate(
        encoded, build_dictionary(model.users, USER, "customer_code"), USER
    )
    encoded = translate(
        encoded, build_dictionary(model.items, ITEM, "product_code"), ITEM
    )
    return GROCERY.restore(
        encoded.select(*PAIR, WEIGHT, "customer_code", "product_code")
    )


def mask_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all preference pairs, with exactly 20% masked from training."""
    split = inputs.load_holdout_split(spark, data_dir)
    masked = split.withColumn(
        "train_weight", when(col(IS_TEST), 0.0).otherwise(col(WEIGHT))
    )
    return GROCERY.restore_ids(masked.withColumnRenamed(IS_TEST, "is_hidden"))


def altered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holdout and training pairs of each customer with at least one held-out pair."""
    return GROCERY.restore(
        splits.get_holdout_users(inputs.load_holdout_split(spark, data_dir))
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid ratings, assigning each to the test set with 20% probability."""
    valid_ratings = get_valid_ratings(inputs.ratings(spark, data_dir))
    return GROCERY.restore(
        splits.random_row_split(valid_ratings, IMPLICIT_TEST_FRACTION)
    )


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid ratings, assigning exactly 30% to the test set."""
    valid_ratings = get_valid_ratings(inputs.ratings(spark, data_dir))
    return GROCERY.restore(splits.exact_row_split(valid_ratings, RATING_TEST_FRACTION))


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid rating a fold for both 3-fold and 5-fold cross-validation."""
    valid_ratings = get_valid_ratings(inputs.ratings(spark, data_dir))
    return GROCERY.restore(
        splits.assign_row_folds(valid_ratings, {"fold_of_three": 3, "fold_of_five": 5})
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test pairs an evaluation would drop because an id is missing from the training set."""
    pairs = aggregate_rating_pairs(inputs.ratings(spark, data_dir))
    split = splits.random_pair_split(pairs, IMPLICIT_TEST_FRACTION)
    summary = summarize_cold_start(
        split, ("warm", "new_customer", "new_product", "both_new")
    )
    return summary.withColumnsRenamed({"users": "customers", "items": "products"})
