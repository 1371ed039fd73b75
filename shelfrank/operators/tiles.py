"""Partition the user-item score matrix into tiles whose scores are computed and reduced within a task.

Users are hashed into blocks and items into shards, each of bounded size. One shuffle co-locates a
tile's vectors and known pairs, and a task reduces the tile to the requested result, such as
each user's top-k items. Nothing is broadcast or collected, so either side may be of any size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfrank.arrays import to_matrix
from shelfrank.columns import FEATURES, IS_TEST, ITEM, PAIR, USER
from shelfrank.functions.draws import hash_bucket
from shelfrank.operators.lookup import skew_aware_join
from shelfrank.storage.scratch import materialize_with_count

CELL = "cell"

MAX_TILE_SIDE = 20_000
# A side whose vectors are each replicated to more than a few tiles is repartitioned first.
COPIES_PER_TASK = 100_000
_FEW_TILES = 4
_MIN_TILE_SCORES = 1_000_000
_CHUNK_SCORES = 500_000
_MAX_TASKS = 100_000

_TILE = "tile"
_TASK = "task"
_KIND = "kind"
_USER_ROW, _ITEM_ROW, _PAIR_ROW, _PROBE_ROW = range(4)
_COLUMNS = {
    _USER_ROW: [USER, FEATURES],
    _ITEM_ROW: [ITEM, FEATURES],
    _PAIR_ROW: [*PAIR, IS_TEST],
    _PROBE_ROW: [USER, FEATURES],
}


class ScoreChunk(NamedTuple):
    """The score matrix for a contiguous range of a tile's users, with the indices of their known pairs."""

    first_user: int
    scores: np.ndarray
    pairs: tuple[np.ndarray, np.ndarray]
    is_test: np.ndarray


class Tile:
    """The in-memory data of one tile within a task. Items are sorted by ascending id."""

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        users, items, pairs, probes = _split_by_kind(batches)
        items = items.sort_by(ITEM)
        self.user_ids = users[USER].combine_chunks()
        self.users = to_matrix(users[FEATURES])
        self.item_ids = items[ITEM].combine_chunks()
        self.items = to_matrix(items[FEATURES])
        self.probe_users = _places(probes[USER], self.user_ids)
        self.probes = to_matrix(probes[FEATURES])

        user_indices = _places(pairs[USER], self.user_ids)
        item_indices = _places(pairs[ITEM], self.item_ids)
        matched = np.flatnonzero((user_indices >= 0) & (item_indices >= 0))
        sort_order = matched[np.argsort(user_indices[matched])]
        self._pair_users = user_indices[sort_order]
        self._pair_items = item_indices[sort_order]
        self._pair_is_test = pairs[IS_TEST].to_numpy().astype(bool)[sort_order]

    def chunks(self) -> Iterator[ScoreChunk]:
        """Score the tile in small batches of users, so that the scores stay in the CPU cache."""
        chunk_size = max(1, _CHUNK_SCORES // len(self.items))
        for start in range(0, len(self.users), chunk_size):
            pair_slice = slice(
                *np.searchsorted(self._pair_users, [start, start + chunk_size])
            )
            yield ScoreChunk(
                start,
                self.users[start : start + chunk_size] @ self.items.T,
                (self._pair_users[pair_slice] - start, self._pair_items[pair_slice]),
                self._pair_is_test[pair_slice],
            )


class _TilingStats(NamedTuple):
    """Size statistics for a tiling. Copies count the vectors of one side after replication to all their tiles."""

    users: int
    items: int
    user_copies: int
    item_copies: int
    tiles: int


class Tiling:
    """A partitioning of two ``features`` tables into tiles. Constructing it triggers a count of both.

    If both have a ``cell`` column, a user is scored only against items in the same cell. Users and items may belong
    to several cells, and there may be any number of cells.
    """

    def __init__(self, users: DataFrame, items: DataFrame):
        cell_key = [CELL] if CELL in users.columns else []
        self._users = users.select(
            USER, FEATURES, *cell_key, lit(_USER_ROW).alias(_KIND)
        )
        self._items = items.select(
            ITEM, FEATURES, *cell_key, lit(_ITEM_ROW).alias(_KIND)
        )
        rows = self._users.select(*cell_key, _KIND).union(
            self._items.select(*cell_key, _KIND)
        )
        is_user = col(_KIND) == _USER_ROW
        sizes = rows.groupBy(*cell_key).agg(
            count_if(is_user).alias("users"), count_if(~is_user).alias("items")
        )

        cores = users.sparkSession.sparkContext.defaultParallelism
        self._volume, self._with_grid = (
            _plan_grid_per_cell(sizes)
            if cell_key
            else _plan_single_grid(*sizes.first(), cores)
        )
        # A full tile gets its own task; the tiles of small cells share one.
        full_tiles = (
            2 * (self._volume.user_copies + self._volume.item_copies) // MAX_TILE_SIDE
        )
        self._tasks = max(
            1, min(self._volume.tiles, max(cores, full_tiles), _MAX_TASKS)
        )

    @property
    def is_sharded(self) -> bool:
        """Whether a user row can be in several tiles, whose results must then be merged."""
        return self._volume.user_copies > self._volume.users

    def scan(
        self,
        reduce_tile: Callable[[Tile], Iterator[pa.RecordBatch]],
        schema: StructType | str,
        pairs: DataFrame | None = None,
        probes: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``reduce_tile`` on every tile that has users and items.

        ``pairs`` are distinct known pairs, optionally with ``is_test``; each is routed to the tile that contains it.
        ``probes`` are additional ``features`` vectors for a user, replicated to all of that user's tiles.
        """
        blocks = col("blocks")
        shards = col("shards")
        first_tile = col("first_tile")
        block_start = first_tile + hash_bucket(USER, blocks, seed=1) * shards
        shard = hash_bucket(ITEM, shards, seed=1)
        user_tile_ids = _explode_tile_ids(block_start, shards, lit(1))
        item_tile_ids = _explode_tile_ids(first_tile + shard, blocks, shards)

        default_is_test = lit(False).alias(IS_TEST)
        stats = self._volume
        users = _spread(
            self._with_grid(self._users), USER, stats.users, stats.user_copies
        )
        items = _spread(
            self._with_grid(self._items), ITEM, stats.items, stats.item_copies
        )
        input_dfs = [
            users.select("*", default_is_test, user_tile_ids),
            items.select("*", item_tile_ids),
        ]
        if pairs is not None:
            is_test = col(IS_TEST) if IS_TEST in pairs.columns else default_is_test
            # Arrow takes quadratic time to write a run of null lists, so pairs get empty ones.
            pairs = pairs.select(*PAIR, is_test, array().alias(FEATURES))
            pairs = self._in_users_cells(pairs, _PAIR_ROW)
            input_dfs.append(pairs.withColumn(_TILE, block_start + shard))
        if probes is not None:
            probes = self._in_users_cells(probes.select(USER, FEATURES), _PROBE_ROW)
            probes = _spread(
                probes, F.hash(USER, FEATURES), stats.users, stats.user_copies
            )
            input_dfs.append(probes.select("*", user_tile_ids))

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = Tile(batches)
            if len(tile.users) and len(tile.items):
                yield from reduce_tile(tile)

        rows = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), input_dfs
        )
        task_id = (col(_TILE) % self._tasks).cast("int")
        rows = rows.drop(CELL, "blocks", "shards", "first_tile").withColumn(
            _TASK, task_id
        )
        return (
            rows.repartitionById(self._tasks, _TASK)
            .groupBy(_TASK, _TILE)
            .applyInArrow(process_tile, schema)
        )

    def _in_users_cells(self, rows: DataFrame, kind: int) -> DataFrame:
        if CELL in self._users.columns:
            rows = rows.join(self._users.select(USER, CELL), USER)
        return self._with_grid(rows.withColumn(_KIND, lit(kind)))


def _plan_single_grid(
    users: int, items: int, cores: int
) -> tuple[_TilingStats, Callable]:
    """Return the tiling statistics and a function that adds the ``blocks``, ``shards`` and ``first_tile`` columns.

    To use idle cores, users are split into more blocks, which requires no merging afterwards.
    """
    shards = max(1, math.ceil(items / MAX_TILE_SIDE))
    scores_per_core = max(users * items / cores, _MIN_TILE_SCORES)
    blocks = max(
        1,
        math.ceil(users / MAX_TILE_SIDE),
        round(users * items / shards / scores_per_core),
    )
    grid = {"blocks": blocks, "shards": shards, "first_tile": 0}
    stats = _TilingStats(users, items, users * shards, items * blocks, blocks * shards)
    return stats, lambda rows: rows.withColumns(
        {name: lit(n).cast("long") for name, n in grid.items()}
    )


def _plan_grid_per_cell(sizes: DataFrame) -> tuple[_TilingStats, Callable]:
    """Like :func:`_plan_single_grid`, but per cell. Cells that need multiple tiles are stored in a lookup table."""
    blocks, shards = (
        greatest(ceil(col(side) / MAX_TILE_SIDE), lit(1)) for side in ("users", "items")
    )
    terms = (
        col("users"),
        col("items"),
        col("users") * shards,
        col("items") * blocks,
        blocks * shards,
    )
    totals = Observation()
    sizes = sizes.observe(
        totals,
        *(F.sum(term).alias(name) for name, term in zip(_TilingStats._fields, terms)),
    )
    grids = sizes.select(CELL, blocks.alias("blocks"), shards.alias("shards"))
    multi_tile_cells, multi_tile_count = materialize_with_count(
        grids.filter("blocks * shards > 1")
    )

    def with_grid(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("first_tile", shiftrightunsigned(xxhash64(CELL), 2))
        if multi_tile_count:
            return skew_aware_join(rows, multi_tile_cells, [CELL]).fillna(
                {"blocks": 1, "shards": 1}
            )
        return rows.withColumns({"blocks": lit(1), "shards": lit(1)})

    return (
        _TilingStats(*(totals.get[name] or 0 for name in _TilingStats._fields)),
        with_grid,
    )


def _spread(side: DataFrame, key: Column | str, rows: int, copies: int) -> DataFrame:
    """Repartition a side that is about to be heavily replicated.

    Otherwise the few tasks that read a small catalogue would write its copies for every user block.
    """
    partitions = min(math.ceil(copies / COPIES_PER_TASK), _MAX_TASKS)
    return (
        side.repartition(partitions, key)
        if partitions > 1 and copies > _FEW_TILES * rows
        else side
    )


def _explode_tile_ids(first: Column, count: Column, step: Column) -> Column:
    return explode(sequence(first, first + (count - 1) * step, step)).alias(_TILE)


def _split_by_kind(batches: Iterable[pa.RecordBatch]) -> list[pa.Table]:
    """Return one table per row kind, with only its columns. Batches are split on arrival, so none is kept whole."""
    batches_by_kind = {kind: [] for kind in _COLUMNS}
    for batch in batches:
        for kind, columns in _COLUMNS.items():
            batches_by_kind[kind].append(
                batch.select(columns).filter(pc.equal(batch[_KIND], kind))
            )
    return [
        pa.Table.from_batches(kind_batches) for kind_batches in batches_by_kind.values()
    ]


def _places(ids: pa.ChunkedArray, lookup_ids: pa.Array) -> np.ndarray:
    """Return the index of each id in ``lookup_ids``, or -1 if it is missing."""
    return pc.index_in(ids, lookup_ids).fill_null(-1).to_numpy()
