"""Incremental batch jobs that are rerun against the same output as new data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.columns import PAIR, USER
from shelfrank.functions.dates import parse_date
from shelfrank.jobs.inputs import read_purchased_pairs, read_events, read_ratings
from shelfrank.operators import incremental
from shelfrank.sources.stored_models import load_ranking_model
from shelfrank.sources.tables import GROCERY, WEB_SHOP, table_path
from shelfrank.sources.text_export import append_export, read_export
from shelfrank.storage.scratch import materialize
from shelfrank.storage.tables import AppendOnlyTable, KeyedTable


def merge_deliveries(
    spark: SparkSession, source: str, output: str, *, after: str = "", through: str = ""
) -> DataFrame:
    """Merge each daily click-log delivery exactly once into a stored visitor-item table.

    ``after`` (exclusive) and ``through`` (inclusive) bound the delivery dates to read.
    """
    table = incremental.open_interaction_table(spark, output)
    incremental.merge_deliveries(
        table, _read_delivered_events(spark, source, after, through)
    )
    return WEB_SHOP.restore(table.read())


def extend_visitor_codes(
    spark: SparkSession, source: str, output: str, *, after: str = "", through: str = ""
) -> DataFrame:
    """Append new click-log visitors to a stored ID mapping table, leaving existing codes unchanged.

    ``after`` (exclusive) and ``through`` (inclusive) bound the delivery dates to read.
    """
    mapping_table = AppendOnlyTable(spark, output)
    incremental.extend_user_codes(
        mapping_table, _read_delivered_events(spark, source, after, through)
    )
    return WEB_SHOP.restore(
        mapping_table.read().withColumnRenamed("code", "visitor_code")
    )


def refresh_lists(
    spark: SparkSession, source: str, output: str, *, data_dir: str, top: int = 5
) -> DataFrame:
    """Recompute stored recommendation lists that contain a product the customer has already rated.

    ``source`` holds the full rating history. The first run publishes recommendations for every customer
    from the model and purchases in ``data_dir``.
    """
    model = load_ranking_model(spark, data_dir)
    purchases_df = read_purchased_pairs(
        spark, table_path(data_dir, "customer_preferences")
    )
    purchases_df = materialize(purchases_df.select(*PAIR))
    table = KeyedTable(spark, output, [USER])
    if not table.versions():
        incremental.publish_recommendations(table, model, purchases_df, top)
    incremental.refresh_recommendations(
        table, model, purchases_df, read_ratings(spark, source), top
    )
    return GROCERY.restore(table.read().withColumnRenamed("items", "products"))


def export_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Append all rows and columns of a flat Parquet table to a CSV export and return the full export."""
    df = spark.read.parquet(source)
    append_export(df, output)
    return read_export(spark, output, df.schema)


def _read_delivered_events(
    spark: SparkSession, source: str, after: str, through: str
) -> DataFrame:
    events_df = read_events(spark, source)
    delivery_date = col(incremental.DELIVERY_DATE)
    if after:
        events_df = events_df.filter(delivery_date > parse_date(after))
    return (
        events_df.filter(delivery_date <= parse_date(through)) if through else events_df
    )
