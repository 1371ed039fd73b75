"""Aggregation of invoice lines into purchases. A line's ``weight`` is its quantity, negative for a return."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    grouping,
    isnull,
    lit,
    when,
)

from shelfrank.columns import ITEM, PAIR, USER, WEIGHT
from shelfrank.functions.numbers import parse_digits, zero_if_null
from shelfrank.operators.matrix import has_both_ids
from shelfrank.operators.ordering import with_position

NET_QUANTITY = "net_quantity"


def compute_net_quantities(lines: DataFrame) -> DataFrame:
    """Compute ``net_quantity`` and ``line_count`` per non-null customer and stock code. Supports streaming."""
    return (
        lines.filter(has_both_ids())
        .groupBy(*PAIR)
        .agg(
            F.sum(zero_if_null(WEIGHT)).alias(NET_QUANTITY),
            count("*").alias("line_count"),
        )
    )


def with_purchase_weight(totals: DataFrame) -> DataFrame:
    """Add ``weight`` from the net quantity, or null if the net quantity is negative.

    Fully returned purchases still indicate interest and get a weight of 1. A negative total is a return
    of a purchase that predates the dataset, or a data entry error.
    """
    net_quantity = col(NET_QUANTITY)
    return totals.withColumn(
        WEIGHT, when(net_quantity >= 0, greatest(net_quantity, lit(1)))
    )


def purchases(lines: DataFrame) -> DataFrame:
    """Return one row per customer and purchased stock code, with a positive ``weight``."""
    return with_purchase_weight(compute_net_quantities(lines)).filter(
        col(WEIGHT).isNotNull()
    )


def build_cleaning_report(lines: DataFrame) -> DataFrame:
    """Return one row counting the lines, pairs and customers that each cleaning rule removes or changes."""
    totals = lines.groupBy(*PAIR).agg(
        F.sum(zero_if_null(WEIGHT)).alias(NET_QUANTITY), count("*").alias("lines")
    )
    net_quantity = when(has_both_ids(), col(NET_QUANTITY))
    # Compute all counts in one pass: one row per customer and one per stock code, including nulls.
    entities = totals.groupingSets([[USER], [ITEM]], *PAIR).agg(
        (grouping(ITEM) == 1).alias("is_customer"),
        F.max(net_quantity).alias("best_net"),
        F.sum("lines").alias("all_lines"),
        F.sum(when(col(USER).isNull(), col("lines"))).alias("no_customer"),
        F.sum(when(col(USER).isNotNull() & isnull(ITEM), col("lines"))).alias(
            "no_code"
        ),
        count_if(net_quantity > 0).alias("positive_pairs"),
        count_if(net_quantity == 0).alias("zero_pairs"),
        count_if(net_quantity < 0).alias("negative_pairs"),
    )
    is_customer = col("is_customer")
    has_purchase = col("best_net") >= 0
    sum_cols = entities.columns[entities.columns.index("all_lines") :]
    return entities.agg(
        *(
            zero_if_null(F.sum(when(is_customer, col(name)))).alias(name)
            for name in sum_cols
        ),
        count_if(is_customer & has_purchase).alias("kept_customers"),
        count_if(~is_customer & has_purchase).alias("kept_codes"),
        count_if(is_customer & ~has_purchase).alias("lost_customers"),
    )


def get_item_descriptions(lines: DataFrame) -> DataFrame:
    """Return the distinct stock code and ``description`` combinations from lines with both ids."""
    return lines.filter(has_both_ids()).select(ITEM, "description").distinct()


def item_labels(lines: DataFrame) -> DataFrame:
    """Return the minimum ``description`` per stock code, so that joins do not duplicate rows."""
    return (
        lines.filter(has_both_ids())
        .groupBy(ITEM)
        .agg(F.min("description").alias("description"))
    )


def build_customer_vocabulary(purchases_df: DataFrame) -> DataFrame:
    """Return each customer with their number of ``pairs`` and a contiguous ``code``, ordered by id."""
    return with_position(
        purchases_df.groupBy(USER).agg(count("*").alias("pairs")), [USER], "code"
    )


def build_product_vocabulary(purchases_df: DataFrame) -> DataFrame:
    """Return each product with its number of ``pairs`` and a contiguous ``code``.

    Codes are assigned in order of first appearance when purchases are sorted by customer and product.
    """
    products = purchases_df.groupBy(ITEM).agg(
        count("*").alias("pairs"), F.min(USER).alias("buyer")
    )
    return with_position(products, ["buyer", ITEM], "code").drop("buyer")


def aggregate_by_stock_number(purchases_df: DataFrame) -> DataFrame:
    """Aggregate purchases by customer and integer item id; ``spellings`` counts the merged stock codes."""
    return (
        purchases_df.withColumn(ITEM, parse_digits(ITEM))
        .filter(col(ITEM).isNotNull())
        .groupBy(*PAIR)
        .agg(F.sum(WEIGHT).alias(WEIGHT), count("*").alias("spellings"))
    )


def get_non_numeric_purchases(purchases_df: DataFrame) -> DataFrame:
    """Return purchases with a non-numeric stock code, which :func:`aggregate_by_stock_number` drops."""
    return purchases_df.filter(parse_digits(ITEM).isNull())
