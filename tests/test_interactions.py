"""Small, hand-computed test cases for building an interaction matrix from raw rows."""

import math

import pytest

from shelfrank.operators import events, matrix, preferences, purchases
from shelfrank.operators.encoding import encode_matrix, translate
from tests.support import rows_of

MAY_3_MS = 1_430_611_200_000
DAY_MS = 86_400_000


@pytest.fixture
def lines(spark):
    rows = [
        (1, 10, 3),
        (1, 10, 2),
        (1, 20, 4),
        (1, 20, -4),
        (2, 10, -1),
        (2, 30, 6),
        (None, 10, 9),
    ]
    return spark.createDataFrame(rows, "user_id long, item_id long, weight long")


def test_returns_offset_purchases(lines):
    purchases_df = purchases.purchases(lines).select("user_id", "item_id", "weight")
    assert rows_of(purchases_df) == [(1, 10, 5), (1, 20, 1), (2, 30, 6)]


def test_transpose_swaps_users_and_items(lines):
    transposed_df = matrix.transpose(lines)
    assert rows_of(transposed_df.select("item_id", "user_id", "weight")) == rows_of(
        lines
    )


def test_aggregates_events_within_inclusive_date_range(spark):
    events_df = spark.createDataFrame(
        [
            (MAY_3_MS - 1, 1, 5, "transaction"),
            (MAY_3_MS, 1, 5, "view"),
            (MAY_3_MS, 1, 5, "view"),
            (MAY_3_MS + DAY_MS, 1, 5, "addtocart"),
            (MAY_3_MS + 2 * DAY_MS - 1, 1, 5, "transaction"),
            (MAY_3_MS + 2 * DAY_MS, 1, 5, "view"),
            (None, 1, 5, "view"),
            (MAY_3_MS, 1, 5, "View"),
            (MAY_3_MS, None, 5, "view"),
        ],
        "event_ms long, user_id long, item_id long, event_name string",
    )
    date_range = events.DateRange("2015-5-3", "2015-5-4")
    assert rows_of(events.aggregate_event_pairs(events_df, date_range)) == [(1, 5, 7)]
    expected_counts = {
        "kept": 4,
        "outside_dates": 3,
        "unknown_name": 1,
        "missing_id": 1,
    }
    assert (
        dict(events.count_event_outcomes(events_df, date_range).collect())
        == expected_counts
    )
    reweighted_df = events.get_weighted_events(
        events_df, {"transaction": 10}, default=1
    )
    assert rows_of(matrix.sum_pairs(reweighted_df)) == [(1, 5, 26)]


def test_every_rating_is_either_valid_or_rejected_with_a_reason(spark):
    values = [0.1, 1.0, 0.05, 1.1, math.inf, math.nan, None]
    rows = [(1, 2, value) for value in values] + [(None, 2, 0.5), (1, None, None)]
    ratings_df = spark.createDataFrame(
        rows, "user_id long, item_id long, weight double"
    )
    assert rows_of(preferences.get_valid_ratings(ratings_df)) == [
        (1, 2, 0.1),
        (1, 2, 1.0),
    ]
    reason_counts_df = (
        preferences.get_invalid_ratings(ratings_df).groupBy("reason").count()
    )
    assert dict(reason_counts_df.collect()) == {
        "off_scale": 3,
        "missing_value": 2,
        "missing_id": 2,
    }


def test_id_encoding_follows_type_sort_order_and_round_trips(spark, many_partitions):
    rows = [(100, "b"), (9, "B"), (20, "10"), (9, "9")]
    encoded = encode_matrix(spark.createDataFrame(rows, "user_id long, item_id string"))
    assert rows_of(encoded.users) == [(9, 0), (20, 1), (100, 2)]
    assert rows_of(encoded.items) == [("10", 0), ("9", 1), ("B", 2), ("b", 3)]
    codes_df = encoded.pairs.select("user_code", "item_code")
    decoded_df = translate(
        translate(codes_df, encoded.users, "user_code"), encoded.items, "item_code"
    )
    assert rows_of(decoded_df.select("user_id", "item_id")) == sorted(rows)
