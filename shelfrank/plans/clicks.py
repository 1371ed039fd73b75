"""Queries on the web shop's click log and category tree."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfrank.columns import ITEM, PAIR, SCORE, USER, WEIGHT
from shelfrank.jobs.defaults import TRAINING_DATE_RANGE
from shelfrank.operators import categories, sketches
from shelfrank.operators.encoding import encode_matrix
from shelfrank.operators.events import (
    aggregate_event_pairs,
    get_event_weight,
    get_weighted_events,
    with_event_date,
)
from shelfrank.operators.matrix import with_confidence
from shelfrank.operators.ordering import with_position
from shelfrank.operators.popularity import recommend_popular_unseen
from shelfrank.plans import inputs
from shelfrank.sources.tables import WEB_SHOP, load_table
from shelfrank.storage.scratch import materialize

SHOP_ZONE = "-03:00"


def event_window_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events in the training date range with their weights, using the shop's local time zone."""
    date_range = replace(TRAINING_DATE_RANGE, zone=SHOP_ZONE)
    events = with_event_date(
        inputs.events(spark, data_dir).filter(date_range.holds_event()), date_range.zone
    )
    weight = get_event_weight().alias(WEIGHT)
    return WEB_SHOP.restore(events.select("event_date", *PAIR, "event_name", weight))


def event_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weighted row per visitor-item pair in the training date range, with dense integer codes."""
    pairs = aggregate_event_pairs(inputs.events(spark, data_dir), TRAINING_DATE_RANGE)
    encoded = encode_matrix(pairs, "visitor_code", "item_code").pairs
    return WEB_SHOP.restore(
        with_confidence(encoded.select(*PAIR, "visitor_code", "item_code", WEIGHT))
    )


def encode_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in the training date range by name, and label-encode the names in alphabetical order."""
    events = inputs.events(spark, data_dir).filter(TRAINING_DATE_RANGE.holds_event())
    event_counts = events.groupBy("event_name").agg(count("*").alias("events")).dropna()
    encoded = with_position(event_counts, ["event_name"], "code")
    return encoded.select("event_name", col("code").cast("int"), "events")


def popular_unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular unseen items for each visitor in the training date range."""
    pairs = materialize(
        aggregate_event_pairs(inputs.events(spark, data_dir), TRAINING_DATE_RANGE)
    )
    return WEB_SHOP.restore(
        recommend_popular_unseen(pairs, 10).withColumnRenamed(SCORE, "popularity")
    )


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth and path, flagging branches that never reach a root."""
    return categories.build_category_lineages(
        load_table(spark, data_dir, "category_tree")
    )


def category_popularity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up click weight, active items and distinct visitors over each category and its descendants."""
    totals = categories.roll_up(
        aggregate_event_pairs(inputs.events(spark, data_dir)),
        WEB_SHOP.adopt(load_table(spark, data_dir, "item_categories")),
        load_table(spark, data_dir, "category_tree"),
    )
    return totals.withColumnRenamed("users", "visitors")


def approx_daily_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative shape of the click matrix as each day is added to the training range."""
    events = get_weighted_events(inputs.events(spark, data_dir)).filter(
        col("event_ms").isNotNull()
    )
    shape = sketches.estimate_cumulative_shape(with_event_date(events), "event_date")
    return shape.withColumnsRenamed({"users": "visitors", "items": "item_count"})


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors and items with at least 0.2% of events, such as crawlers or promotions that could skew training."""
    key_columns = {"visitor": USER, "item": ITEM}
    return sketches.find_heavy_hitters(
        inputs.events(spark, data_dir), key_columns, share=0.002
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of pair weight, items per visitor and visitors per item, including the long tail."""
    pairs = aggregate_event_pairs(inputs.events(spark, data_dir))
    return sketches.estimate_activity_quantiles(
        pairs, (25, 50, 75, 90, 99), user_word="visitor"
    )
