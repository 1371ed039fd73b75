"""Test shuffle behaviour and edge-case handling when ranking each customer's rated products."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from shelfrank.columns import ITEM, USER
from shelfrank.operators import lookup, matrix
from shelfrank.plans import serving
from tests.support import rows_of, write_tables
from tests.test_plans import get_physical_plan


def test_pairs_are_deduplicated_once_for_downstream_steps(
    spark, shop_dir, many_partitions
):
    top_n_df = serving.top_n_rated_lists(spark, shop_dir)
    assert not any("customer_ratings" in path for path in top_n_df.inputFiles())
    assert "REPARTITION_BY_NUM" in get_physical_plan(top_n_df)


def test_deduplicate_pairs_partitions_by_user_and_splits_hot_keys(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(lookup, "HOT_ROWS", 1000)
    user_col = expr("if(id % 2 = 0, -1, id % 100)").alias(USER)
    item_col = (col("id") % 10_000).alias(ITEM)
    df = spark.range(20_000, numPartitions=4).select(user_col, item_col)
    deduplicated_df = matrix.deduplicate_pairs(df)
    assert rows_of(deduplicated_df) == rows_of(df.distinct())
    partition_counts = (
        deduplicated_df.groupBy(USER, spark_partition_id()).count().collect()
    )
    assert sorted(user for user, _, _ in partition_counts if user != -1) == list(
        range(1, 100, 2)
    )
    assert max(count for _, _, count in partition_counts) <= 1000


@pytest.mark.parametrize("cramped", [False, True])
def test_top_n_handles_duplicate_null_and_nan_ratings(
    spark, tmp_path, request, monkeypatch, cramped
):
    if cramped:
        request.getfixturevalue("many_partitions")
        monkeypatch.setattr(lookup, "HOT_ROWS", 100)
    ratings = [(1, item, 0.5) for item in range(12)] * 20 + [
        (2, 11, None),
        (2, 11, 0.0),
        (2, 99, -1.0),
    ]
    ratings += [
        (None, 11, 1.0),
        (None, None, None),
        (1, None, 1.0),
        (3, None, 1.0),
        (4, 99, float("nan")),
    ]
    input_dir = write_tables(
        spark,
        tmp_path,
        customer_ratings=ratings,
        customer_factors=[(1, [0.0] * 16, 0.0, [1.0] + [0.0] * 7)],
        product_factors=[(11, [0.0] * 16, -0.125, [0.25] + [0.0] * 7)],
    )
    expected = [(1, 12, [11, *range(9)]), (2, 2, [99, 11]), (4, 1, [99])]
    assert rows_of(serving.top_n_rated_lists(spark, input_dir)) == expected


def test_empty_ratings_produce_empty_result(spark, tmp_path):
    input_dir = write_tables(
        spark, tmp_path, customer_ratings=[], customer_factors=[], product_factors=[]
    )
    assert serving.top_n_rated_lists(spark, input_dir).isEmpty()
