"""Tests that check named queries on small datasets against hand-computed results."""

import math

import pytest

from shelfrank.operators import baskets
from shelfrank.operators.categories import validate_parent_links
from shelfrank.plans import clicks, evaluation, jobs, preferences, purchases, serving
from shelfrank.sources.tables import SCHEMAS
from tests.support import assert_same_rows, rows_of, write_tables

# Of these ten pairs, (2, 12) and (3, 13) have the lowest hashes and form the 20% holdout set.
PURCHASES_BY_CUSTOMER = {
    1: {11: 1, 12: 2, 13: 3, 14: 4},
    2: {11: 5, 12: 1, 15: 1},
    3: {11: 1, 13: 1},
    4: {14: 1},
}
EXCLUDED_PURCHASES = [(5, 11, 1.0), (5, 11, -1.0), (None, 11, 9.0)]
# First component of each factor vector; all other components are zero.
CUSTOMER_FACTORS = {1: 1.0, 2: -1.0, 3: -1.0, 4: 0.0, 6: 1.0}
PRODUCT_FACTORS = {11: 1.0, 12: 0.5, 13: 0.25, 14: -0.5, 16: 0.5}
REQUESTS = [(2, 12), (2, None), (1, 99), (None, None), (99, 12)]
# Fields: invoice, stock code, quantity, customer.
LINE_ITEMS = [
    ("a", "0123", 2, 7),
    ("a", "123 ", 3, 7),
    ("a", "X", 4, 7),
    ("b", "X", -4, 7),
    ("c", "0123", 1, 10),
    ("c", "9", None, 10),
    ("d", "Y", -1, 12),
    ("e", "X", 5, None),
    ("e", "0123", 5, None),
    ("e", None, 5, 7),
]
CATEGORY_TREE = [(1, None), (2, 1), (3, 1), (4, 4), (5, 99), (6, 7), (7, 6)]
ITEM_CATEGORIES = [(10, 2), (10, 3), (10, 3), (20, 3), (30, 6), (40, 98), (40, None)]
EVENTS = [(1, "view", 10)] * 2 + [
    (2, "transaction", 20),
    (2, "addtocart", 30),
    (3, "View", 10),
    (3, "view", 40),
]


def factors(first_components: dict) -> list[tuple]:
    return [
        (key, [value] + [0.0] * 15, 0.0, [0.0] * 8)
        for key, value in first_components.items()
    ]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    purchase_rows = [
        (user, item, float(weight))
        for user, items in PURCHASES_BY_CUSTOMER.items()
        for item, weight in items.items()
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("worked"),
        customer_preferences=purchase_rows + EXCLUDED_PURCHASES,
        customer_factors=factors(CUSTOMER_FACTORS),
        product_factors=factors(PRODUCT_FACTORS),
        serving_requests=[
            (request_id, None, *ids) for request_id, ids in enumerate(REQUESTS)
        ],
        invoice_lines=[
            (invoice, code, None, n, None, None, user, None)
            for invoice, code, n, user in LINE_ITEMS
        ],
        category_tree=CATEGORY_TREE,
        item_categories=ITEM_CATEGORIES,
        visitor_events=[(None, *event, None, None) for event in EVENTS],
    )


def test_altered_customers(spark, shop):
    assert rows_of(preferences.altered_customers(spark, shop)) == [(2, 1, 2), (3, 1, 1)]


def test_labelled_candidates(spark, shop):
    expected = [(2, 12, 1.0, 1, 3.0), (2, 13, 0.0, 0, 4.0), (2, 14, 0.0, 0, 5.0)]
    assert rows_of(evaluation.labelled_candidates(spark, shop)) == expected


def test_ranking_quality_with_hits_at_ranks_three_and_two(spark, shop):
    expected = (2, 1.0, 1.0, (1 / 3 + 1 / 2) / 2, (1 / 2 + 1 / math.log2(3)) / 2)
    assert_same_rows(
        rows_of(evaluation.ranking_quality_at_ten(spark, shop)), [expected]
    )


def test_recommendation_exposure(spark, shop):
    ranks_and_popularity = {
        11: (2.6, 0.35),
        12: (2.4, 0.15),
        13: (3.0, 0.2),
        14: (3.2, 0.25),
        16: (3.8, 0.0),
    }
    expected = [
        (item, 5, 0.2, *metrics) for item, metrics in ranks_and_popularity.items()
    ]
    assert_same_rows(rows_of(evaluation.recommendation_exposure(spark, shop)), expected)


def test_cold_start_customers_fall_back_to_popular_products(spark, shop):
    recommendations = {
        1: {16: 0.5},
        2: {14: 0.5, 13: -0.25, 16: -0.5},
        3: {14: 0.5, 12: -0.5, 16: -0.5},
        4: {11: 7.0, 13: 4.0, 12: 3.0, 15: 1.0},
        6: {11: 1.0, 12: 0.5, 16: 0.5, 13: 0.25, 14: -0.5},
    }
    expected = [
        (user, rank, *entry, "popularity" if user == 4 else "model")
        for user, entries in recommendations.items()
        for rank, entry in enumerate(entries.items(), 1)
    ]
    assert rows_of(serving.recommend_with_cold_fallback(spark, shop)) == expected


def test_saved_model_returns_a_result_for_every_requested_id(spark, shop):
    rankings = {
        ("customer", 1): {16: 0.5},
        ("customer", 2): {14: 0.5, 13: -0.25, 16: -0.5},
        ("product", 12): {12: 1.0, 11: 1.0, 13: 1.0, 16: 1.0, 14: -1.0},
    }
    expected = [
        (*key, rank, *entry, "ok")
        for key in rankings
        for rank, entry in enumerate(rankings[key].items(), 1)
    ]
    expected += [
        (entity_type, 99, 0, None, None, "unknown")
        for entity_type in ("customer", "product")
    ]
    assert_same_rows(rows_of(jobs.saved_model_answering_job(spark, shop)), expected)


def test_known_ids_without_candidates_are_reported_as_empty(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        customer_preferences=[(1, 11, 1.0)],
        customer_factors=factors({1: 1.0}),
        product_factors=factors({11: 0.0}),
        serving_requests=[(0, None, 1, 11)],
    )
    expected = [
        ("customer", 1, 0, None, None, "empty"),
        ("product", 11, 0, None, None, "empty"),
    ]
    assert rows_of(jobs.saved_model_answering_job(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("trained", "found"),
    [
        ([(1, 3)], {"new_customer", "both_new"}),
        ([(1, 3), (3, 1)], {"warm", "new_product"}),
    ],
)
def test_cold_start_report(spark, tmp_path, trained, found):
    # The hash-based split assigns (3, 3) and (3, 4) to the test set.
    data_dir = write_tables(
        spark,
        tmp_path,
        customer_ratings=[(*pair, 0.5) for pair in [*trained, (3, 3), (3, 4)]],
    )
    segments = ["both_new", "new_customer", "new_product", "warm"]
    expected = [
        (name, 1, 1, 1, 0.5) if name in found else (name, 0, 0, 0, 0.0)
        for name in segments
    ]
    assert rows_of(preferences.cold_start_report(spark, data_dir)) == expected


def test_describe_ratings(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        customer_ratings=[(1, None, 10.0), (3, None, math.inf), (5, None, None)],
    )
    expected = [
        ("id_cliente", 3, 3.0, 2.0, 1.0, 5.0),
        ("cod_interno", 0, None, None, None, None),
        ("preferencia", 1, 10.0, None, 10.0, 10.0),
    ]
    assert_same_rows(rows_of(preferences.describe_ratings(spark, data_dir)), expected)


def test_purchase_cleaning_report(spark, shop):
    assert rows_of(purchases.purchase_cleaning_report(spark, shop)) == [
        (10, 2, 1, 3, 2, 1, 2, 4, 1)
    ]


def test_purchase_vocabularies(spark, shop):
    customers = [("customer", "7", 0, 3), ("customer", "10", 1, 2)]
    products = [
        ("product", "0123", 0, 2),
        ("product", "123 ", 1, 1),
        ("product", "X", 2, 1),
        ("product", "9", 3, 1),
    ]
    assert_same_rows(
        rows_of(purchases.purchase_vocabularies(spark, shop)), customers + products
    )


def test_numeric_stock_matrix(spark, shop):
    assert rows_of(purchases.numeric_stock_matrix(spark, shop)) == [
        (9, 10, 1, 1),
        (123, 7, 5, 2),
        (123, 10, 1, 1),
    ]


@pytest.mark.parametrize("part_items", [500, 1])
def test_bought_together_in_three_baskets(spark, shop, monkeypatch, part_items):
    monkeypatch.setattr(baskets, "PART_ITEMS", part_items)
    expected = [
        ("0123", 1, "X", 2, 2 / 3, 1.0),
        ("0123", 2, "123 ", 1, 1 / 3, 1.0),
        ("123 ", 1, "0123", 1, 1.0, 1.0),
        ("123 ", 2, "X", 1, 1.0, 1.5),
        ("X", 1, "0123", 2, 1.0, 1.0),
        ("X", 2, "123 ", 1, 0.5, 1.5),
    ]
    assert_same_rows(rows_of(jobs.bought_together_job(spark, shop)), expected)


def test_category_popularity_rollup(spark, shop):
    expected = [
        (1, 5, 2, 2),
        (2, 2, 1, 1),
        (3, 5, 2, 2),
        (4, 0, 0, 0),
        (5, 0, 0, 0),
        (6, 2, 1, 1),
        (7, 2, 1, 1),
    ]
    assert rows_of(clicks.category_popularity_rollup(spark, shop)) == expected


def test_category_links(spark):
    link_statuses = ["root", "ok", "ok", "self", "orphan", "ok", "ok"]
    expected = [
        (*row, status, num_children)
        for row, status, num_children in zip(
            CATEGORY_TREE, link_statuses, [2, 0, 0, 0, 0, 1, 1]
        )
    ]
    assert_same_rows(
        rows_of(
            validate_parent_links(
                spark.createDataFrame(CATEGORY_TREE, SCHEMAS["category_tree"])
            )
        ),
        expected,
    )
