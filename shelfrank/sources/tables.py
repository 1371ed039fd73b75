"""Schemas, column mappings and readers for the source Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.columns import ColumnMapping
from shelfrank.sources.files import create_file_stream_reader

SCHEMAS = {
    "visitor_events": (
        "event_ms bigint, visitorid bigint, event_name string, itemid bigint, "
        "transactionid bigint, delivered_on date"
    ),
    "event_files": "file_name string, file_text string",
    "category_tree": "categoryid bigint, parentid bigint",
    "item_categories": "itemid bigint, categoryid bigint",
    "invoice_lines": (
        "invoiceno string, stockcode string, description string, quantity bigint, "
        "invoicedate timestamp_ntz, unitprice double, customerid bigint, country string"
    ),
    "invoice_workbooks": "file_name string, file_bytes binary",
    "customer_preferences": "id_cliente bigint, cod_interno bigint, preferencia double",
    "customer_ratings": "id_cliente bigint, cod_interno bigint, preferencia double",
    "customer_factors": (
        "id_cliente bigint, features array<float>, rating_bias float, rating_features array<float>"
    ),
    "product_factors": (
        "cod_interno bigint, features array<float>, rating_bias float, rating_features array<float>"
    ),
    "serving_requests": (
        "request_id bigint, requested_at timestamp_ntz, id_cliente bigint, cod_interno bigint"
    ),
}

WEB_SHOP = ColumnMapping(user="visitorid", item="itemid")
WHOLESALE = ColumnMapping(user="customerid", item="stockcode", weight="quantity")
GROCERY = ColumnMapping(user="id_cliente", item="cod_interno", weight="preferencia")


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a folder."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files arriving in ``path`` with the declared schema of ``table_name``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(path)
    )
