"""Graph algorithms on the interaction matrix, treated as a bipartite user-item graph.

Every step is either an aggregation with a map-side combine or a join with a materialized table, which
adaptive query execution broadcasts when small and splits when skewed. Each iteration's tables are
released once the next iteration has been materialized.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from shelfrank.columns import ITEM, PAIR, USER
from shelfrank.operators.lookup import skew_aware_join
from shelfrank.storage.scratch import materialize, materialize_with_count, release

# Up to this many removed ids, repeating the anti join is cheaper than rewriting the filtered pairs.
REWRITE_ABOVE = 500_000
_BATCHES_AT_ONCE = 100


def compute_k_core(
    pairs: DataFrame, min_items_per_user: int, min_users_per_item: int
) -> DataFrame:
    """Return the largest subset of pairs in which every user and item meets its minimum degree.

    Removing a low-degree user can push an item below its threshold and vice versa, so pruning repeats
    until convergence.
    """
    min_degree = when(col(ITEM).isNull(), min_items_per_user).otherwise(
        min_users_per_item
    )
    core = checkpoint = materialize(pairs)
    removed = checkpoint.select(*PAIR).limit(0)
    removed_count = 0
    while True:
        degrees = core.groupingSets([[USER], [ITEM]], *PAIR).count()
        low_degree = degrees.filter(col("count") < min_degree).select(*PAIR)
        next_removed, next_removed_count = materialize_with_count(
            removed.union(low_degree)
        )
        if next_removed_count == removed_count:
            release(next_removed)
            return core.select(*pairs.columns)
        release(removed)
        removed = next_removed
        removed_count = next_removed_count
        core = checkpoint.join(removed.select(USER).dropna(), USER, "left_anti")
        core = core.join(removed.select(ITEM).dropna(), ITEM, "left_anti")
        if removed_count > REWRITE_ABOVE:
            core = materialize(core)
            release(checkpoint, removed)
            checkpoint = core
            removed = core.select(*PAIR).limit(0)
            removed_count = 0


def components(pairs: DataFrame) -> DataFrame:
    """Return each user's connected ``component``, labelled by its lowest user id, with its user and item counts.

    Each user is replaced by edges from their lowest item id to their other items. This leaves an
    item-only graph, which does not grow with the number of users.
    """
    pairs = materialize(pairs.select(*PAIR))
    anchors = materialize(pairs.groupBy(USER).agg(F.min(ITEM).alias("anchor")))
    edges = pairs.join(anchors, USER).select(
        col("anchor").alias("a"), col(ITEM).alias("b")
    )
    items = pairs.select(ITEM).distinct().withColumn("node", col(ITEM))
    items = merge_connected_components(items, edges)
    release(pairs)

    users = skew_aware_join(
        anchors.withColumnRenamed("anchor", ITEM), items, [ITEM], "inner"
    ).select(USER, "node")
    sizes = materialize(
        users.unionByName(items, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min(USER).alias("component"),
            F.count(USER).alias("users"),
            F.count(ITEM).alias("items"),
        )
    )
    return skew_aware_join(users, sizes, ["node"], "inner").drop("node")


def merge_connected_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``members`` as a scratch table in which rows connected by ``edges`` (a, b) share one ``node`` label.

    Uses randomized contraction: each iteration assigns random priorities and merges every node into the
    top-priority node that any task can reach from it over its local edges. Even with direct neighbours only,
    this shrinks a long chain by a constant factor (Boegeholz, Brand and Todor, 2020), so the number of
    iterations is at worst logarithmic rather than proportional to the graph's diameter.
    """
    merges, superseded = [], []
    for iteration in count():
        canonical_edges = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        remaining_edges, edge_count = materialize_with_count(
            canonical_edges.filter("a != b").distinct()
        )
        release(*superseded)
        if edge_count == 0:
            members = materialize(members)
            release(remaining_edges, *merges)
            return members
        priorities = {
            f"priority_{endpoint}": xxhash64(lit(iteration), endpoint)
            for endpoint in ("a", "b")
        }
        proposals = remaining_edges.withColumns(priorities).mapInArrow(
            _propose_merges, remaining_edges.toDF("old", "new").schema
        )
        merge_target = min_by("new", xxhash64(lit(iteration), "new"))
        merges.append(
            materialize(proposals.groupBy("old").agg(merge_target.alias("new")))
        )
        members = _relabel(members, "node", merges[-1])
        edges = _relabel(_relabel(remaining_edges, "a", merges[-1]), "b", merges[-1])
        superseded = [remaining_edges]


def _propose_merges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each bounded chunk of edges, map every node to the connected node with the lowest priority value."""
    while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        priorities = np.empty(len(nodes), np.int64)
        priorities[node_indices] = np.concatenate(
            [edges["priority_a"], edges["priority_b"]]
        )
        priority_order = np.argsort(priorities)
        roots = label_connected_components(
            *np.argsort(priority_order)[node_indices].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch(
            {
                "old": nodes.take(priority_order),
                "new": nodes.take(priority_order[roots]),
            }
        )


def label_connected_components(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the lowest index in its component, given edges ``(a[i], b[i])``."""
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _relabel(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = rows.join(merges.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, coalesce("new", column)).drop("new")
