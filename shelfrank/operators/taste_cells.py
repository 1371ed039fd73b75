"""Cluster similar users into cells, each with its candidate items. Cell size is bounded for any number of users.

All rows start in one cell. Each step splits every cell by spherical k-means on a sample of its users, and gives
each subcell the parent's candidates that score highest against its centroid. Steps repeat until the cells are
small, so the step count is logarithmic in the user count. Cells are fitted in tasks and stored in tables.

Each step replicates the items further, and shuffling one copy costs as much as computing thousands of scores.
Cells therefore grow up to the maximum tile side before a second step is added.

Candidate list lengths are calibrated on trials, a sample of exact results that is routed with the data. Each step
retains enough items for the target fraction of trial items to remain candidates for their users.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfrank.arrays import to_lists, to_matrix, normalize_rows
from shelfrank.columns import FEATURES, ITEM, USER
from shelfrank.functions.draws import hash_bucket, hash_uniform
from shelfrank.operators.lookup import skew_aware_join
from shelfrank.operators.tiles import CELL, MAX_TILE_SIDE
from shelfrank.storage.scratch import materialize, release

USERS_PER_CELL = 100
PARTS_PER_STEP = 256
# Beyond this many cells, additional users increase the cell size before the cell count.
SMALL_CELLS = PARTS_PER_STEP
_SAMPLED = 8192
_CENTRING_STEPS = 5
_ROUTED_AT_ONCE = 20_000
# Growth factors to try: the total candidate count of the subcells, as a multiple of the parent's.
_GROWTHS = 2 ** np.arange(-4, 8.25, 0.25)
# Tolerance that retains items tied with a score threshold, regardless of floating-point summation order.
_FLOOR_MARGIN = 1e-12
_USER, _ITEM, _TRIAL = range(3)
_PARTS = f"{CELL} long, part long, centre array<double>, floors array<double>, needs array<long>, steps_left long"


def fit_cells(
    users: DataFrame,
    items: DataFrame,
    trials: DataFrame,
    recall: float,
    cosine: bool,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return the users with their ``cell``, and the items with one row per ``cell`` in which they are candidates.

    A trial's ``features`` are a user's vector concatenated with that of an item expected in the user's results.
    """
    inputs = (
        (_USER, users.select(USER, FEATURES)),
        (_ITEM, items.select(ITEM, FEATURES)),
        (_TRIAL, trials),
    )
    rows, *other_dfs = (df.withColumn("kind", lit(kind)) for kind, df in inputs)
    for other_df in other_dfs:
        rows = rows.unionByName(other_df, allowMissingColumns=True)
    rows = materialize(rows.withColumn(CELL, lit(0).cast("long")))
    user_count, trial_count = rows.agg(
        *(count_if(col("kind") == kind) for kind in (_USER, _TRIAL))
    ).first()
    cell_size = min(max(USERS_PER_CELL, user_count / SMALL_CELLS), MAX_TILE_SIDE)
    miss_budget = (1 - recall) * trial_count
    steps_left = math.inf
    while steps_left > 1:
        counts = (
            count_if(col("kind") == kind).alias(name)
            for kind, name in ((_USER, "users"), (_ITEM, "items"))
        )
        sizes = materialize(rows.groupBy(CELL).agg(*counts))
        with_sizes = skew_aware_join(rows, sizes, [CELL], "inner")
        subcells, steps_left = _split_cells(with_sizes, cell_size, cosine, seed)
        # Pick the growth level (an index into _GROWTHS) that fits this step's share of the remaining miss budget.
        levels = sorted(
            required for [required] in subcells.select(explode("needs")).collect()
        )
        level = (
            levels[-1 - min(int(miss_budget / steps_left), len(levels) - 1)]
            if levels
            else len(_GROWTHS) - 1
        )
        miss_budget -= sum(required > level for required in levels)
        rows, previous = (
            materialize(
                _route_to_subcells(
                    with_sizes, subcells.join(sizes, CELL), level, cosine
                )
            ),
            rows,
        )
        release(previous, sizes, subcells)
    users, items = (rows.filter(col("kind") == kind) for kind in (_USER, _ITEM))
    return users.select(USER, FEATURES, CELL), items.select(ITEM, FEATURES, CELL)


def _split_cells(
    rows: DataFrame, cell_size: float, cosine: bool, seed: int
) -> tuple[DataFrame, int]:
    """Return the subcells of every cell and the number of steps the largest cell needs, including this one."""
    population = when(col("kind") == _USER, col("users")).when(
        col("kind") == _ITEM, col("items")
    )
    sample = rows.filter(
        hash_uniform(seed, CELL, USER, ITEM) * population.otherwise(0) < _SAMPLED
    )
    subcells = sample.groupBy(CELL).applyInArrow(
        lambda cell: _fit_subcells(cell, cell_size, cosine), _PARTS
    )
    progress = Observation()
    subcells = materialize(
        subcells.observe(progress, F.max("steps_left").alias("steps_left"))
    )
    return subcells, progress.get["steps_left"] or 1


def _fit_subcells(sample: pa.Table, cell_size: float, cosine: bool) -> pa.Table:
    """Compute each subcell's centroid, its score threshold per growth level, and the level each trial requires."""
    users, items, trials = (_vectors(sample, kind) for kind in (_USER, _ITEM, _TRIAL))
    if len(users) == 0:
        return pa.table({})
    cell_count = max(round(sample["users"][0].as_py() / cell_size), 1)
    steps = max(math.ceil(math.log(cell_count, PARTS_PER_STEP)), 1)
    centroids = _fit_centroids(users, round(cell_count ** (1 / steps)))

    thresholds = np.full((len(centroids), len(_GROWTHS)), -np.inf)
    required_levels = [[] for _ in centroids]
    if len(centroids) > 1 and len(items):
        sorted_scores = -np.sort(
            -centroids @ (normalize_rows(items) if cosine else items).T, axis=1
        )
        ranks = (_GROWTHS / len(centroids) * len(items)).astype(int)
        thresholds[:, ranks < len(items)] = (
            sorted_scores[:, ranks[ranks < len(items)]] - _FLOOR_MARGIN
        )
    if len(trials):
        for subcell, score in zip(*_score_trials(trials, centroids, cosine)):
            required_levels[subcell].append(int((thresholds[subcell] > score).sum()))
    return pa.table(
        {
            CELL: pa.repeat(sample[CELL][0], len(centroids)),
            "part": np.arange(len(centroids)),
            "centre": to_lists(centroids),
            "floors": to_lists(thresholds),
            "needs": pa.array(required_levels, pa.list_(pa.int64())),
            "steps_left": np.full(len(centroids), steps if len(centroids) > 1 else 1),
        }
    )


def _fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Run spherical k-means. Sorting the sample first makes the result independent of row order."""
    unit_vectors = np.unique(normalize_rows(sample).round(6), axis=0)
    centroids = np.random.default_rng(0).permutation(unit_vectors)[:count]
    for _ in range(_CENTRING_STEPS):
        np.add.at(centroids, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        centroids = normalize_rows(centroids)
    return centroids[np.unique((unit_vectors @ centroids.T).argmax(axis=1))]


def _route_to_subcells(
    rows: DataFrame, parts: DataFrame, growth_level: int, cosine: bool
) -> DataFrame:
    """Route all rows to their subcells. Each cell is salted into buckets, with its subcells replicated to each."""
    bucket_count = ceil((col("users") + col("items")) / _ROUTED_AT_ONCE).cast("int")
    salted = rows.withColumn(
        "share", hash_bucket(struct(USER, ITEM), bucket_count)
    ).drop("users", "items")
    all_buckets = explode(sequence(lit(0), bucket_count - 1)).alias("share")
    replicated = parts.select(
        CELL, all_buckets, "part", "centre", col("floors")[growth_level].alias("floor")
    )
    schema = salted.withColumn("part", lit(0).cast("long")).schema
    assign = partial(_assign_subcells, cosine)
    groups = salted.groupBy(CELL, "share").cogroup(replicated.groupBy(CELL, "share"))
    assigned = groups.applyInArrow(
        lambda bucket_rows, subcells: assign(bucket_rows, subcells), schema
    )
    return assigned.withColumn(CELL, xxhash64(CELL, "part")).drop("share", "part")


def _assign_subcells(cosine: bool, rows: pa.Table, parts: pa.Table) -> pa.Table:
    """Assign each user to the nearest centroid and each item to every subcell whose score threshold it meets.

    A trial is assigned to its user's subcell if its item meets that threshold, and is dropped otherwise.
    """
    parts = parts.sort_by("part")
    centroids = to_matrix(parts["centre"])
    thresholds = parts["floor"].to_numpy()
    membership = np.zeros((len(rows), len(parts)), bool)
    kinds = rows["kind"].to_numpy()
    for kind in np.unique(kinds) if len(parts) else ():
        indices = np.flatnonzero(kinds == kind)
        vectors = _vectors(rows, kind)
        if kind == _USER:
            membership[indices, (vectors @ centroids.T).argmax(axis=1)] = True
        elif kind == _ITEM:
            membership[indices] = (
                normalize_rows(vectors) if cosine else vectors
            ) @ centroids.T >= thresholds
        else:
            nearest, scores = _score_trials(vectors, centroids, cosine)
            membership[indices, nearest] = scores >= thresholds[nearest]
    row_indices, subcell_indices = np.nonzero(membership)
    return rows.take(row_indices).append_column("part", pa.array(subcell_indices))


def _score_trials(
    trials: np.ndarray, centroids: np.ndarray, cosine: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the centroid nearest each trial's user, and the score of the trial's item against it."""
    user_vectors, item_vectors = np.hsplit(trials, 2)
    nearest = (user_vectors @ centroids.T).argmax(axis=1)
    return nearest, (
        (normalize_rows(item_vectors) if cosine else item_vectors) * centroids[nearest]
    ).sum(axis=1)


def _vectors(rows: pa.Table, kind: int) -> np.ndarray:
    return to_matrix(rows[FEATURES].filter(pc.equal(rows["kind"], kind)))
