"""Test sketches with a two-stage merge on inputs whose cardinality exceeds the sketch capacity."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from shelfrank.operators import sketches
from tests.support import rows_of

NUM_ROWS = 400_000


@pytest.fixture
def log(spark, monkeypatch):
    """Return skewed events: user -1 has a third of the rows, -2 has 0.21%, -3 has 0.09%; others appear once."""
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 3)
    bucket = col("id") % 10_000
    user_col = (
        when(bucket < 3333, -1)
        .when(bucket < 3354, -2)
        .when(bucket < 3363, -3)
        .otherwise(col("id"))
    )
    item_col = when(bucket < 9000, bucket)
    columns = (
        (col("id") % 2).alias("day"),
        user_col.alias("user_id"),
        item_col.alias("item_id"),
    )
    return spark.range(NUM_ROWS, numPartitions=10).select(*columns)


def test_finds_heavy_hitters_in_long_tail_distribution(log):
    heavy_hitters = rows_of(
        sketches.find_heavy_hitters(log, {"user": "user_id", "item": "item_id"})
    )
    counts = {-2: 21 * 40, -1: 3333 * 40}
    assert heavy_hitters == [
        ("user", u, pytest.approx(n, abs=0.0005 * NUM_ROWS), NUM_ROWS)
        for u, n in counts.items()
    ]


def test_distinct_counts_accumulate_over_days(log):
    events_df = log.dropna()
    for day, count, *estimates, _ in rows_of(
        sketches.estimate_cumulative_shape(events_df, "day")
    ):
        distinct_aggs = (
            count_distinct(*keys)
            for keys in (["user_id"], ["item_id"], ["user_id", "item_id"])
        )
        expected_count, *exact = (
            events_df.filter(col("day") <= day)
            .agg(F.count("*"), *distinct_aggs)
            .first()
        )
        assert count == expected_count and estimates == pytest.approx(exact, rel=0.03)
