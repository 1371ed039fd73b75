import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    spark_partition_id,
    when,
)

from shelfrank.operators import ordering
from tests.support import assert_same_rows, rows_of

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("size", [0, 1, 500])
def test_positions_and_prefix_sums_span_partitions(spark, size):
    values = random.Random(0).sample(range(10_000), size)
    df = spark.createDataFrame([(value,) for value in values], "value long")
    values_desc = sorted(values, reverse=True)
    order_by = [desc("value")]
    positions_df = ordering.with_position(df, order_by, "position")
    assert_same_rows(rows_of(positions_df), list(zip(values_desc, range(size))))
    prefix_sums_df = ordering.with_exclusive_prefix_sum(df, order_by, "value", "before")
    assert_same_rows(
        rows_of(prefix_sums_df),
        list(zip(values_desc, accumulate(values_desc, initial=0))),
    )


def test_top_n_breaks_ties_by_secondary_sort_keys(spark):
    df = spark.createDataFrame(
        [(1, 7, 0.5), (1, 3, 0.5), (1, 9, 0.9), (2, 4, -1.0)], list("uis")
    )
    top_df = ordering.top_n(df, "u", [desc("s"), "i"], 2).select("u", "rank", "i")
    assert rows_of(top_df) == [(1, 1, 9), (1, 2, 3), (2, 1, 4)]


@pytest.mark.parametrize("n", [0, 5, 1500, 3000, 6500, 8999, 20_000])
def test_take_ordered_matches_full_sort_for_any_limit(spark, n):
    choice = random.Random(1).choice
    values = [math.nan, None, 0.5, -2.0, math.inf]
    rows = [(choice([None, *range(300)]), choice(values)) for _ in range(6000)] + [
        (100, 0.5)
    ] * 3000

    def sort_key(row):
        return [
            (value is None, value != value, value if value == value else 0)
            for value in row
        ]

    result_df = ordering.take_ordered(
        spark.createDataFrame(rows, "id long, value double"), n
    )
    assert_same_rows(rows_of(result_df), sorted(rows, key=sort_key)[:n])


def test_duplicate_index_distributes_hot_key_across_tasks(spark):
    df = spark.range(500_003).select(when(col("id") < 3, col("id") % 2).alias("value"))
    indexed_df = ordering.with_duplicate_index(df, "copy").withColumn(
        "task", spark_partition_id()
    )
    summary_df = indexed_df.groupBy("value").agg(
        count("*"), count_distinct("copy"), F.max("copy"), count_distinct("task") > 1
    )
    expected = [
        (None, 500_000, 500_000, 499_999, True),
        (0, 2, 2, 1, False),
        (1, 1, 1, 0, False),
    ]
    assert_same_rows(rows_of(summary_df), expected)
