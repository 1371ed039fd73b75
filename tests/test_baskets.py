"""Tests for shuffle behaviour and edge cases in basket co-occurrence counting."""

import re

import pytest

from shelfrank.operators import baskets, lookup
from shelfrank.plans import jobs
from shelfrank.session import create_narrow_row_session
from tests.support import assert_same_rows, record_written_plans, rows_of, write_tables


def test_groups_baskets_in_one_shuffle_and_shuffles_pairs_on_integer_keys(
    spark, shop_dir, monkeypatch
):
    plans = record_written_plans(monkeypatch, baskets)
    jobs.bought_together_job(spark, shop_dir)
    (count_plan,) = (plan for plan in plans if "together" in plan)
    assert count_plan.count("Exchange hashpartitioning(basket#") == 1
    assert re.search(
        r"Exchange hashpartitioning\(\w+#\d+L, \w+#\d+L, \d+\)", count_plan
    )


def test_narrow_row_session_reduces_partition_size_without_changing_parent(
    spark, shop_dir, settings
):
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    settings({config_key: "2m"})
    assert create_narrow_row_session(spark).conf.get(config_key) == str(2**20)
    assert (
        jobs.bought_together_job(spark, shop_dir).sparkSession.conf.get(config_key)
        == "2m"
    )


@pytest.mark.parametrize("cramped", [False, True])
def test_bought_together_handles_edge_case_invoice_lines(
    spark, tmp_path, request, monkeypatch, cramped
):
    if cramped:
        request.getfixturevalue("many_partitions")
        monkeypatch.setattr(baskets, "PART_ITEMS", 2)
        monkeypatch.setattr(lookup, "HOT_ROWS", 100)
    # Synthetic stock codes, sorted by Unicode code point.
    codes = ["", "10", "9", "B", "a", "～", "\U0001f600"]
    valid = [("", code, 1) for code in codes] * 2 + [
        (f"alone {n}", "9", 1) for n in range(199)
    ]
    ignored = [
        (None, "a", 1),
        (None, "B", 1),
        ("", None, 1),
        ("", "a", -1),
        ("", "0", 0),
        ("x", "a", None),
    ]
    lines = [
        (invoice, code, None, quantity, None, None, None, None)
        for invoice, code, quantity in valid + ignored
    ]
    basket_counts = dict.fromkeys(codes, 1) | {"9": 200}
    expected = [
        (
            code,
            rank,
            other,
            1,
            1 / basket_counts[code],
            200 / basket_counts[code] / basket_counts[other],
        )
        for code in codes
        for rank, other in enumerate([other for other in codes if other != code][:5], 1)
    ]
    data_dir = write_tables(spark, tmp_path, invoice_lines=lines)
    assert_same_rows(rows_of(jobs.bought_together_job(spark, data_dir)), expected)


def test_bought_together_is_empty_for_empty_input(spark, tmp_path):
    assert jobs.bought_together_job(
        spark, write_tables(spark, tmp_path, invoice_lines=[])
    ).isEmpty()
