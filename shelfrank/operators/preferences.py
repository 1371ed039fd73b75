"""Cleaning of implicit preferences and explicit ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, when

from shelfrank.columns import WEIGHT
from shelfrank.functions.numbers import is_finite
from shelfrank.operators.matrix import has_both_ids, sum_pairs

# Minimum and maximum valid rating, inclusive.
RATING_SCALE = (0.1, 1.0)


def sum_preferences(preferences: DataFrame) -> DataFrame:
    """Sum the finite weights per pair, keeping totals of any sign."""
    return sum_pairs(preferences.filter(is_finite(WEIGHT)))


def get_positive_pairs(preferences: DataFrame) -> DataFrame:
    """Return pairs with a positive total: each customer's purchases and their preference strength."""
    return sum_preferences(preferences).filter(col(WEIGHT) > 0)


def with_preference_status(preferences: DataFrame) -> DataFrame:
    """Add ``status``: ``ok``, or the first validation check that the row fails."""
    status = _when_incomplete().when(col(WEIGHT) <= 0, "not_positive").otherwise("ok")
    return preferences.withColumn("status", status)


def get_valid_ratings(
    ratings: DataFrame, scale: tuple[float, float] = RATING_SCALE
) -> DataFrame:
    """Return rows with both ids and a rating within ``scale``. Duplicates are kept."""
    return ratings.filter(has_both_ids() & col(WEIGHT).between(*scale))


def get_invalid_ratings(
    ratings: DataFrame, scale: tuple[float, float] = RATING_SCALE
) -> DataFrame:
    """Return the rows that :func:`get_valid_ratings` drops, with the first failed check as ``reason``."""
    reason = _when_incomplete().when(~col(WEIGHT).between(*scale), "off_scale")
    return ratings.withColumn("reason", reason).filter(col("reason").isNotNull())


def aggregate_rating_pairs(
    ratings: DataFrame, scale: tuple[float, float] = RATING_SCALE
) -> DataFrame:
    """Sum the valid ratings per pair for use as implicit feedback."""
    return sum_pairs(get_valid_ratings(ratings, scale))


def _when_incomplete() -> Column:
    is_missing_value = col(WEIGHT).isNull() | isnan(WEIGHT)
    return when(~has_both_ids(), "missing_id").when(is_missing_value, "missing_value")
