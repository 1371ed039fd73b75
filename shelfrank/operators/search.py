"""Exact search for each user's highest-scoring items."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rint
from pyspark.sql.types import StructType

from shelfrank.arrays import normalize_rows
from shelfrank.columns import ITEM, RANK, SCORE, USER
from shelfrank.operators.ordering import top_n
from shelfrank.operators.tiles import Tile, Tiling

# Compare inexact scores at nine decimals, so that equal and parallel vectors tie despite floating-point error.
DECIMALS = 9
_ROUNDING_SCALE = 10.0**DECIMALS
_BUCKETS_PER_MATCH = 16


def best_matches(
    users: DataFrame,
    items: DataFrame,
    n: int,
    *,
    exclude: DataFrame | None = None,
    cosine: bool = False,
    rounded: bool = False,
) -> DataFrame:
    """Return each user's top ``n`` items as ``(user_id, rank, item_id, score)``, breaking ties by lower item id.

    The score is the dot product or cosine similarity of the ``features``. The distinct pairs in ``exclude``
    are removed before ranking, so a user gets fewer than ``n`` results only if too few items remain. Cosine
    similarities, and dot products if ``rounded`` is set, are compared at ``DECIMALS`` decimal places.
    """
    rounded = rounded or cosine
    if n < 1:
        raise ValueError(f"a list needs at least one place, not {n}")

    def search_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
        if cosine:
            tile.users, tile.items = normalize_rows(tile.users), normalize_rows(
                tile.items
            )
        chunk_results = []
        for chunk in tile.chunks():
            chunk.scores[chunk.pairs] = -np.inf
            rows, ranks, columns = _top_n_per_row(chunk.scores, n, rounded)
            chunk_results.append(
                (rows + chunk.first_user, ranks, columns, chunk.scores[rows, columns])
            )
        rows, ranks, columns, scores = map(np.concatenate, zip(*chunk_results))
        yield pa.record_batch(
            [
                tile.user_ids.take(rows),
                ranks,
                tile.item_ids.take(columns),
                scores + 0.0,
            ],
            [USER, RANK, ITEM, SCORE],
        )

    schema = (
        StructType()
        .add(USER, users.schema[USER].dataType)
        .add(RANK, "integer")
        .add(ITEM, items.schema[ITEM].dataType)
        .add(SCORE, "double")
    )
    tiling = Tiling(users, items)
    matches = tiling.scan(search_tile, schema, pairs=exclude)
    if not tiling.is_sharded:
        return matches
    sort_key = rint(col(SCORE) * _ROUNDING_SCALE) if rounded else col(SCORE)
    return top_n(matches, USER, [sort_key.desc(), ITEM], n)


def _top_n_per_row(scores: np.ndarray, n: int, rounded: bool) -> tuple[np.ndarray, ...]:
    """Return the rows, ranks and columns of each row's top ``n`` finite scores, breaking ties by lower column.

    Each row is split into buckets. The ``n``-th highest bucket maximum is a lower bound on its top ``n``
    scores, so only the few scores that reach this threshold are sorted.
    """
    num_cols = scores.shape[1]
    num_buckets = min(num_cols, _BUCKETS_PER_MATCH * n)
    bucket_maxima = (
        scores[:, : num_cols - num_cols % num_buckets]
        .reshape(len(scores), -1, num_buckets)
        .max(axis=1)
    )
    kth = max(num_buckets - n, 0)
    threshold = np.partition(bucket_maxima, kth, axis=1)[:, [kth]] - (
        1 / _ROUNDING_SCALE if rounded else 0
    )
    candidate_indices = np.flatnonzero(
        scores >= np.maximum(threshold, np.finfo(np.float64).min)
    )

    candidate_scores = scores.ravel()[candidate_indices]
    rows, columns = np.divmod(candidate_indices, num_cols)
    order = np.lexsort(
        (
            -(
                np.rint(candidate_scores * _ROUNDING_SCALE)
                if rounded
                else candidate_scores
            ),
            rows,
        )
    )
    ranks = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(np.int32)
    in_top_n = ranks <= n
    return rows[in_top_n], ranks[in_top_n], columns[order][in_top_n]
