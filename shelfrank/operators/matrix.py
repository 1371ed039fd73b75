"""The user-item matrix, stored as one ``(user_id, item_id, weight)`` row per observed pair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct

from shelfrank.columns import ITEM, OPPOSITE_SIDE, PAIR, USER, WEIGHT
from shelfrank.operators.lookup import split_hot_keys

# Confidence per unit of weight, as recommended by Hu, Koren and Volinsky (2008).
CONFIDENCE_ALPHA = 40.0


def has_both_ids() -> Column:
    return col(USER).isNotNull() & col(ITEM).isNotNull()


def sum_pairs(df: DataFrame) -> DataFrame:
    """Sum the weights per user-item pair, dropping rows with a null id."""
    return df.filter(has_both_ids()).groupBy(*PAIR).agg(F.sum(WEIGHT).alias(WEIGHT))


def deduplicate_pairs(df: DataFrame) -> DataFrame:
    """Deduplicate pairs, whose ids must be non-null. The output is clustered by user, except for hot keys.

    Clustering shrinks a later shuffle by user, and lets partial aggregation reduce each user to one row.
    """
    regular_df, hot_df = split_hot_keys(df.select(*PAIR), USER)
    previous_item = lag(ITEM).over(Window.partitionBy(USER).orderBy(ITEM))
    deduplicated = regular_df.withColumn(
        "repeated", previous_item.eqNullSafe(col(ITEM))
    ).filter("not repeated")
    return deduplicated.select(*PAIR).union(hot_df.distinct())


def drop_zeros(pairs: DataFrame) -> DataFrame:
    """Drop zero-weight pairs, which are equivalent to missing pairs."""
    return pairs.filter(col(WEIGHT) != 0)


def with_preferred(pairs: DataFrame) -> DataFrame:
    """Add ``preferred``: 1 for a nonzero weight, otherwise 0."""
    return pairs.withColumn("preferred", (col(WEIGHT) != 0).cast("int"))


def with_confidence(pairs: DataFrame, alpha: float = CONFIDENCE_ALPHA) -> DataFrame:
    """Add ``confidence``: ``alpha`` times the weight."""
    return pairs.withColumn("confidence", col(WEIGHT) * float(alpha))


def transpose(df: DataFrame) -> DataFrame:
    """Swap users and items by renaming columns, without a shuffle."""
    return df.toDF(*(OPPOSITE_SIDE.get(name, name) for name in df.columns))


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose user id is in ``users``, which may contain duplicates."""
    return df.join(_distinct_ids(users, USER), USER, "left_semi")


def filter_by_items(df: DataFrame, items: DataFrame) -> DataFrame:
    """Keep rows whose item id is in ``items``, which may contain duplicates."""
    return df.join(_distinct_ids(items, ITEM), ITEM, "left_semi")


def _distinct_ids(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate ids inside a struct, so that a later join reshuffles them and can split skewed partitions."""
    return df.select(struct(key).alias("ids")).distinct().select("ids.*")
