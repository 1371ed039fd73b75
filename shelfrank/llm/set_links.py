"""Exact similarity edges between sets within candidate groups of any size.

Each group is hash-partitioned into blocks of bounded size, and each task compares the sets in one tile (one or
two blocks). A task emits only a spanning forest of its matches, never all pairs. Sets are shuffled as raw text,
which is half the size of their shingle hashes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    transform,
    when,
)

from shelfrank.functions.draws import hash_bucket
from shelfrank.llm.batches import slices
from shelfrank.llm.minhash import MinHash
from shelfrank.operators.graph import (
    label_connected_components,
    merge_connected_components,
)
from shelfrank.storage.scratch import materialize, release

BLOCK_SETS = 1000
BLOCK_SHINGLES = 1_000_000
# One in this many members of a group's first block is an anchor, replicated to all of the group's other blocks.
_ANCHOR_SPACING = 16
_MATRIX_CELLS = 1 << 22
_LINKED_AT_ONCE = 64


def find_similarity_components(
    members: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Map each ``member`` to a ``node`` that identifies its connected component in the similarity graph.

    ``members`` has columns ``group``, ``node`` and ``most_shared``, an upper bound on the shingles shared with any
    node it must be compared with in that group. ``sets`` has each node's ``n_shingles`` and ``text``. Two nodes in
    a group share an edge if they are near-duplicates according to ``minhash``.

    The first pass compares each block with itself and a few anchors, which connects large near-duplicate clusters
    in linear time. Only members left outside their group's largest component are then compared with the whole group.
    """
    candidates = _dealt(members, sets, minhash.percent)
    is_anchor = hash_bucket("node", col("blocks") * _ANCHOR_SPACING) == 0
    tiles = when(is_anchor, _index_sequence("blocks")).otherwise(
        array(hash_bucket("node", col("blocks")))
    )
    nodes = sets.select(col("node").alias("member"), "node")
    components = merge_connected_components(
        nodes, _find_edges_in_tiles(candidates, tiles, sets, minhash)
    )
    if not candidates.filter("blocks > 1").isEmpty():
        first_pass = components
        components = _link_unmatched_members(
            candidates.filter("blocks > 1"), first_pass, sets, minhash
        )
        release(first_pass)
    release(candidates)
    return components


def aggregate_by_key(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` wrapped in a struct, so a downstream join reshuffles and can split skewed keys."""
    return (
        rows.groupBy(struct(key).alias(key))
        .agg(*aggregates)
        .withColumn(key, col(key)[key])
    )


def _dealt(members: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return members that could have a match in their group, with their ``load`` and the group's ``blocks`` count.

    A set's maximum overlap bounds the size of the sets it can match (Xiao et al., 2008). For the smaller set of a
    matching pair, that bound (``reach``) is at least its own size. A member whose bound is below the size of the
    smallest such set in its group therefore has no match there and is pruned.
    """
    size = col("n_shingles")
    overlap = least("most_shared", "n_shingles")
    bounds = members.groupBy("group", "node").agg(
        F.max("most_shared").alias("most_shared")
    )
    with_sizes = bounds.join(sets.select("node", size), "node").filter(
        100 * overlap >= threshold_pct * size
    )
    max_match_size = (100 + threshold_pct) * overlap / threshold_pct - size
    size_bounds = materialize(
        with_sizes.select("group", "node", size, max_match_size.alias("reach"))
    )
    load = least(greatest(size / BLOCK_SHINGLES, lit(1 / BLOCK_SETS)), lit(0.25))
    min_size = F.min(when(col("reach") >= size, size)).alias("smallest")
    n_blocks = ceil(F.sum(load)).cast("int").alias("blocks")
    group_stats = aggregate_by_key(
        size_bounds, "group", n_blocks, min_size, count("*").alias("n")
    )
    eligible = size_bounds.join(group_stats.filter("n > 1"), "group").filter(
        "reach >= smallest"
    )
    candidates = materialize(
        eligible.select("group", "node", load.alias("load"), "blocks")
    )
    release(size_bounds)
    return candidates


def _link_unmatched_members(
    members: DataFrame, components: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare members outside each group's largest component with the whole group, and merge matching components."""
    labels = components.select(
        col("member").alias("node"), col("node").alias("component")
    )
    labelled = materialize(members.join(labels, "node"))
    loads = labelled.groupBy("group", "component").agg(F.sum("load").alias("load"))
    n_outside_blocks = (
        greatest(ceil(F.sum("load") - F.max("load")), lit(1))
        .cast("int")
        .alias("outside_blocks")
    )
    largest = max_by("component", "load").alias("largest")
    split_groups = materialize(
        loads.groupBy("group")
        .agg(largest, n_outside_blocks, count("*").alias("parts"))
        .filter("parts > 1")
    )

    def tile_id(outside_block: Column, block: Column) -> Column:
        return outside_block.cast("long") * col("blocks") + block

    member_tiles = transform(
        _index_sequence("outside_blocks"),
        lambda x: tile_id(x, hash_bucket("node", col("blocks"))),
    )
    unmatched_tiles = transform(
        _index_sequence("blocks"),
        lambda x: tile_id(hash_bucket("node", col("outside_blocks")), x),
    )
    tiles = when(expr("component = largest"), member_tiles).otherwise(
        array_union(member_tiles, unmatched_tiles)
    )
    edges = _find_edges_in_tiles(
        labelled.join(split_groups, "group"), tiles, sets, minhash, label="component"
    )
    merged = merge_connected_components(components, edges)
    release(labelled, split_groups)
    return merged


def _find_edges_in_tiles(
    members: DataFrame,
    tiles: Column,
    sets: DataFrame,
    minhash: MinHash,
    label: str = "node",
) -> DataFrame:
    replicated = members.join(sets, "node").select(
        "group", explode(tiles).alias("tile"), col(label).alias("label"), "text"
    )
    return replicated.groupBy("group", "tile").applyInArrow(
        lambda tile: _find_spanning_edges(tile, minhash), "a long, b long"
    )


def _find_spanning_edges(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return an edge from each row's ``label`` to the label of the first row in its connected component."""
    sets = pa.concat_arrays(
        [
            minhash.shingle_sets(batch["text"])
            for batch in slices(tile.select(["text"]).to_batches())
        ]
    )
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    threshold_pct = minhash.percent
    intersections = _count_intersections(pc.list_flatten(sets).to_numpy(), sizes)
    roots = np.arange(len(sizes))
    for start in range(0, len(sizes), _LINKED_AT_ONCE):
        rows = slice(start, start + _LINKED_AT_ONCE)
        overlap = intersections[rows].astype(np.int64)
        a, b = np.nonzero(
            100 * overlap >= threshold_pct * (sizes[rows, None] + sizes - overlap)
        )
        roots = label_connected_components(roots[start + a], roots[b], len(sizes))[
            roots
        ]
    return pa.table({"a": tile["label"], "b": tile["label"].take(roots)})


def _count_intersections(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product over shingles found in multiple sets."""
    order = np.argsort(shingles)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    shingles = shingles[order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        matrix = np.zeros((len(sizes), min(chunk_size, n_columns - start)), np.float32)
        matrix[set_indices[chunk], columns[chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int32)
    return intersections


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)
