"""Readers that load the Parquet input tables and apply the canonical column names."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.preferences import get_positive_pairs
from shelfrank.sources.tables import GROCERY, WEB_SHOP, WHOLESALE, read_with_schema


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return WEB_SHOP.adopt(read_with_schema(spark, path, "visitor_events"))


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    return WHOLESALE.adopt(read_with_schema(spark, path, "invoice_lines"))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    return GROCERY.adopt(read_with_schema(spark, path, "customer_ratings"))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return GROCERY.adopt(read_with_schema(spark, path, "serving_requests"))


def read_preferences(spark: SparkSession, path: str) -> DataFrame:
    return GROCERY.adopt(read_with_schema(spark, path, "customer_preferences"))


def read_purchased_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read a preferences table and return the user-item pairs with a positive total weight."""
    return get_positive_pairs(read_preferences(spark, path))
