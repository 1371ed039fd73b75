"""Test the physical plan properties that determine how queries scale to larger data."""

import re

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, spark_partition_id

from shelfrank.operators import lookup
from shelfrank.operators.matrix import filter_by_items
from shelfrank.plans import clicks, evaluation, preferences, purchases, serving
from shelfrank.session import create_training_session
from tests.support import rows_of


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (clicks.event_window_local, 0),
        (serving.predict_with_fallback, 0),
        (purchases.purchase_interactions, 1),
        (preferences.preference_matrix, 1),
        (serving.recommend_all_customers, 0),
        (serving.top_customers_per_product, 1),
        (serving.recommend_all_unseen, 2),
    ],
)
def test_queries_have_expected_shuffle_count(spark, shop_dir, query, shuffles):
    assert (
        len(re.findall(r"\bExchange\b", get_physical_plan(query(spark, shop_dir))))
        == shuffles
    )


@pytest.mark.parametrize(
    "query",
    [
        serving.recommend_with_cold_fallback,
        serving.similar_products,
        clicks.popular_unseen_items,
        evaluation.labelled_candidates,
        evaluation.mean_auc_against_popularity,
        evaluation.precision_at_five,
    ],
)
def test_scoring_queries_avoid_cross_joins_and_row_udfs(
    spark, odd_dir, many_partitions, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_physical_plan(query(spark, odd_dir)),
    )


def test_scans_use_date_predicate_pushdown_and_column_pruning(
    spark, shop_dir, whole_plans
):
    plan = get_physical_plan(clicks.event_window_local(spark, shop_dir))
    assert (
        "GreaterThanOrEqual(event_ms,1430622000000), LessThan(event_ms,1432004400000)"
        in plan
    )
    assert "delivered_on" not in plan
    plan = get_physical_plan(purchases.purchase_interactions(spark, shop_dir))
    assert (
        "ReadSchema: struct<stockcode:string,quantity:bigint,customerid:bigint>" in plan
    )


def test_top_n_applies_group_limit_before_shuffle(spark, shop_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(serving.top_n_rated_lists(spark, shop_dir)),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_aware_join_distributes_hot_and_null_keys(
    spark, many_partitions, monkeypatch, how
):
    monkeypatch.setattr(lookup, "HOT_ROWS", 1000)
    join_key = expr("case id % 3 when 0 then 7 when 1 then id end").alias("key")
    df = spark.range(30_000, numPartitions=16).select(join_key)
    lookup_df = spark.range(20_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = lookup.skew_aware_join(df, lookup_df, ["key"], how)
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", how))
    max_count_df = (
        joined_df.groupBy("key", spark_partition_id()).count().agg(F.max("count"))
    )
    assert max_count_df.first()[0] <= 5000


def test_skew_aware_join_distributes_hot_key_from_single_partition(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(lookup, "HOT_ROWS", 1000)
    df = spark.range(10_000, numPartitions=2).select(
        "id", greatest("id", lit(4999)).alias("key")
    )
    joined_df = lookup.skew_aware_join(df, spark.range(10_000).toDF("key"), ["key"])
    partition_counts = joined_df.groupBy("key", spark_partition_id()).count().collect()
    hot_key_counts = [count for key, _, count in partition_counts if key == 4999]
    assert sum(hot_key_counts) == 5000 and max(hot_key_counts) <= 2500


def test_semi_join_splits_skewed_partition(spark, many_partitions, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000).select("id", greatest("id", lit(80_000)).alias("item_id"))
    filtered_df = filter_by_items(df, spark.range(90_000).toDF("item_id"))
    assert len(filtered_df.collect()) == 90_000 and "skew=true" in get_physical_plan(
        filtered_df
    )


def test_training_session_inherits_config_without_modifying_parent(spark, settings):
    settings({"fs.example.option": "on"})
    # A second builder adds an application-level config to the session, where it cannot be set at runtime.
    SparkSession.builder.config("spark.task.maxFailures", "4").getOrCreate()
    training_session = create_training_session(spark)
    assert training_session.conf.get("fs.example.option") == "on"
    assert training_session.conf.get("spark.sql.adaptive.enabled") == "false"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert SparkSession.active().conf.get("spark.sql.adaptive.enabled") == "true"
