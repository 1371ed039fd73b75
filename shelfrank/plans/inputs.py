"""Load the tables in a data directory with the shared column names."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.defaults import HOLDOUT_FRACTION
from shelfrank.jobs.inputs import (
    read_purchased_pairs,
    read_events,
    read_invoice_lines,
    read_preferences,
    read_ratings,
    read_requests,
)
from shelfrank.operators.splits import exact_pair_split
from shelfrank.sources.tables import table_path
from shelfrank.storage.scratch import new_scratch_path

Result = TypeVar("Result")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, "visitor_events"))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(data_dir, "invoice_lines"))


def preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_preferences(spark, table_path(data_dir, "customer_preferences"))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ratings(spark, table_path(data_dir, "customer_ratings"))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, table_path(data_dir, "serving_requests"))


def load_preference_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the grocery customer-product pairs with a positive total preference."""
    return read_purchased_pairs(spark, table_path(data_dir, "customer_preferences"))


def load_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the preference pairs with a deterministic 20% holdout, so that models can be compared across runs."""
    return exact_pair_split(load_preference_pairs(spark, data_dir), HOLDOUT_FRACTION)


def run_job(
    job: Callable[..., Result],
    spark: SparkSession,
    data_dir: str,
    table: str,
    /,
    **options,
) -> Result:
    """Run a job on the given table, writing its output to the scratch directory."""
    return job(
        spark,
        table_path(data_dir, table),
        new_scratch_path(spark, job.__name__),
        **options,
    )
