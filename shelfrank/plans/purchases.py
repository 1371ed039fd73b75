"""Queries on the wholesaler's invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfrank.columns import ITEM, PAIR, USER, WEIGHT
from shelfrank.jobs.purchases import stock_number_matrix
from shelfrank.operators import graph, purchases
from shelfrank.operators.profiling import matrix_shape, with_figure
from shelfrank.plans import inputs
from shelfrank.sources.tables import WHOLESALE
from shelfrank.storage.scratch import materialize

CORE_MIN_CODES_PER_CUSTOMER = 5
CORE_MIN_CUSTOMERS_PER_CODE = 3


def purchase_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice lines to one positive quantity per customer and product, net of returns."""
    interactions = purchases.purchases(inputs.invoice_lines(spark, data_dir))
    net_zero = (col(purchases.NET_QUANTITY) == 0).alias("net_zero")
    return WHOLESALE.restore(interactions.select(*PAIR, WEIGHT, net_zero, "line_count"))


def purchase_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each cleaning rule drops or changes when aggregating invoice lines into purchases."""
    return purchases.build_cleaning_report(inputs.invoice_lines(spark, data_dir))


def item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock code's descriptions, flagging the display label used in recommendations."""
    descriptions = purchases.get_item_descriptions(
        inputs.invoice_lines(spark, data_dir)
    )
    labels = descriptions.groupBy(ITEM).agg(F.min("description").alias("description"))
    labelled = descriptions.join(
        labels.withColumn("is_label", lit(True)), labels.columns, "left"
    )
    return WHOLESALE.restore(labelled.fillna({"is_label": False}))


def purchase_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map customers and products with at least one purchase to contiguous matrix indices."""
    interactions = materialize(_load_purchases(spark, data_dir))

    def format_vocabulary(side: str, id_col: str, vocabulary: DataFrame) -> DataFrame:
        raw_id = col(id_col).cast("string").alias("raw_id")
        return vocabulary.select(lit(side).alias("side"), raw_id, "code", "pairs")

    customers = format_vocabulary(
        "customer", USER, purchases.build_customer_vocabulary(interactions)
    )
    return customers.unionByName(
        format_vocabulary(
            "product", ITEM, purchases.build_product_vocabulary(interactions)
        )
    )


def numeric_stock_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product-customer matrix keyed by integer stock number, quarantining other codes."""
    return inputs.run_job(stock_number_matrix, spark, data_dir, "invoice_lines")


def dense_purchase_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune low-degree customers and products, and return the k-core's purchases with its sparsity."""
    core = graph.compute_k_core(
        _load_purchases(spark, data_dir),
        CORE_MIN_CODES_PER_CUSTOMER,
        CORE_MIN_CUSTOMERS_PER_CODE,
    )
    return WHOLESALE.restore(with_figure(core, matrix_shape(core), "sparsity_pct"))


def purchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's connected component in the purchase graph. Cross-component scores are not meaningful."""
    components = graph.components(_load_purchases(spark, data_dir))
    return components.toDF(WHOLESALE.user, "component", "customers", "codes")


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.purchases(inputs.invoice_lines(spark, data_dir)).select(
        *PAIR, WEIGHT
    )
