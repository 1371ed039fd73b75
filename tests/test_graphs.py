"""Tests for graphs that need many iterations: long chains, cascading removals, deep trees and cycles."""

import random

import pytest

from shelfrank.operators import categories, graph
from shelfrank.storage.scratch import get_scratch_root
from tests.support import assert_same_rows, rows_of

PAIRS_SCHEMA = "user_id long, item_id string"


def test_long_chain_is_one_connected_component(spark, many_partitions):
    item_ids = [str(number) for number in random.Random(0).sample(range(10_000), 301)]
    chain_edges = [
        (user, item_ids[user + offset]) for user in range(300) for offset in (0, 1)
    ]
    # User 10002 and item "10002" have the same string representation but are not connected.
    disconnected_edges = [(10_001, "10002"), (10_002, "x"), (10_003, "x")]
    components_df = graph.components(
        spark.createDataFrame(chain_edges + disconnected_edges, PAIRS_SCHEMA)
    )
    expected = [(user, 0, 300, 301) for user in range(300)]
    expected += [(10_001, 10_001, 1, 1), (10_002, 10_002, 2, 1), (10_003, 10_002, 2, 1)]
    assert rows_of(components_df) == expected


@pytest.mark.parametrize("rewrite_above", [2, 1000])
def test_k_core_iteratively_prunes_dangling_chain(spark, monkeypatch, rewrite_above):
    monkeypatch.setattr(graph, "REWRITE_ABOVE", rewrite_above)
    core_edges = [(user, item) for user in (1, 2) for item in ("a", "t10")]
    chain_edges = [
        (user, f"t{user + offset}") for user in range(10, 13) for offset in (0, 1)
    ]
    pairs_df = spark.createDataFrame(core_edges + chain_edges, PAIRS_SCHEMA)
    assert rows_of(graph.compute_k_core(pairs_df, 2, 2)) == core_edges
    assert rows_of(graph.compute_k_core(pairs_df, 3, 2)) == []


def test_ancestry_handles_deep_trees_orphans_and_cycles(spark):
    parents = {0: None} | {level: level - 1 for level in range(1, 40)}
    parents |= {100 + n: 100 + (n + 1) % 7 for n in range(7)} | {
        110: 100,
        111: 110,
        112: 111,
    }
    parents |= {200: 200, 201: 200, 300: -1, 301: 300, 302: 301}
    expected = []
    for category in parents:
        path, node = [], category
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        status = "rooted" if node is None else "looped" if node in path else "orphaned"
        expected.append((category, path, status))
    tree_df = spark.createDataFrame(parents.items(), "categoryid long, parentid long")
    assert_same_rows(rows_of(categories.ancestry(tree_df)), expected)


@pytest.mark.parametrize("walk", ["core", "ancestry", "components"])
def test_scratch_table_count_does_not_grow_with_iterations(spark, walk):
    def count_remaining_tables(length: int) -> int:
        chain_edges = [
            (user, str(user + offset)) for user in range(length) for offset in (0, 1)
        ]
        count_before = len(get_scratch_root(spark).children())
        if walk == "core":
            assert (
                graph.compute_k_core(
                    spark.createDataFrame(chain_edges, PAIRS_SCHEMA), 2, 2
                ).count()
                == 0
            )
        elif walk == "ancestry":
            tree_df = spark.range(length).selectExpr(
                "id as categoryid", "nullif(id - 1, -1) as parentid"
            )
            assert categories.ancestry(tree_df).count() == length
        else:
            assert (
                graph.components(
                    spark.createDataFrame(chain_edges, PAIRS_SCHEMA)
                ).count()
                == length
            )
        return len(get_scratch_root(spark).children()) - count_before

    assert count_remaining_tables(1) == count_remaining_tables(5) <= 3
