"""Test the peak memory usage of a scoring task on random vectors."""

import numpy as np
import pyarrow as pa

from shelfrank.arrays import to_lists
from shelfrank.columns import FEATURES, IS_TEST, ITEM, USER
from shelfrank.operators import tiles
from tests.memory import measure_total_peak_memory


def build_tile_table(
    row_kind: int, user_ids: np.ndarray, item_ids: np.ndarray, vectors: np.ndarray
) -> pa.Table:
    zeros = np.zeros(len(user_ids), np.int32)
    routing_cols = {
        "kind": zeros + row_kind,
        "task": zeros,
        "tile": zeros.astype(np.int64),
    }
    return pa.table(
        {
            USER: user_ids,
            ITEM: item_ids,
            FEATURES: to_lists(vectors),
            IS_TEST: zeros > 0,
            **routing_cols,
        }
    )


def test_building_full_tile_from_batches_has_bounded_peak_memory():
    rng = np.random.default_rng(0)
    user_ids = np.arange(20_000)
    item_ids = np.arange(4000)
    vectors, (pair_users, pair_items) = rng.normal(size=(20_000, 50)).astype(
        np.float32
    ), np.divmod(np.arange(480_000), 24)
    table = pa.concat_tables(
        [
            build_tile_table(tiles._USER_ROW, user_ids, user_ids, vectors),
            build_tile_table(
                tiles._ITEM_ROW, item_ids, item_ids[::-1], vectors[item_ids[::-1]]
            ),
            build_tile_table(
                tiles._PAIR_ROW, pair_users, pair_items, vectors[pair_users, :0]
            ),
        ]
    ).combine_chunks()
    (full_batch,), batch_indices = table.to_batches(), np.array_split(
        rng.permutation(len(table)), 50
    )
    tile, peak_bytes = measure_total_peak_memory(
        lambda: tiles.Tile(map(full_batch.take, batch_indices))
    )
    assert peak_bytes < 2 * table.nbytes
    assert np.array_equal(tile.users, vectors[tile.user_ids]) and np.array_equal(
        tile.items, vectors[item_ids]
    )
    first_chunk = next(tile.chunks())
    assert sorted(zip(*first_chunk.pairs)) == [
        (user, item) for user in range(len(first_chunk.scores)) for item in range(24)
    ]
