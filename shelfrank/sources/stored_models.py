"""Loaders for the grocery ranking and rating models, which share the customer and product factor tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.columns import BIAS, FEATURES, ITEM, USER
from shelfrank.models.factors import FactorModel
from shelfrank.operators.preferences import RATING_SCALE
from shelfrank.sources.tables import GROCERY, load_table, table_path

# Model metadata not stored in the tables: the factor dimensions and the rating model's global mean.
RANKING_FACTORS = 16
RATING_FACTORS = 8
RATING_MEAN = 0.5625

_TABLES = ("customer_factors", "product_factors")


def get_model_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in _TABLES]


def load_ranking_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the model that ranks products by the dot product of user and item factors."""
    users, items = _load_factor_tables(spark, data_dir)
    return FactorModel(
        users.select(USER, FEATURES), items.select(ITEM, FEATURES), RANKING_FACTORS
    )


def load_rating_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the model that predicts ratings from a global mean, user and item biases and a dot product."""
    users, items = _load_factor_tables(spark, data_dir)
    rating_cols = col("rating_bias").alias(BIAS), col("rating_features").alias(FEATURES)
    return FactorModel(
        users.select(USER, *rating_cols),
        items.select(ITEM, *rating_cols),
        RATING_FACTORS,
        global_mean=RATING_MEAN,
        scale=RATING_SCALE,
    )


def _load_factor_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [GROCERY.adopt(load_table(spark, data_dir, name)) for name in _TABLES]
