"""Tests for the peak memory usage of training tasks, using random vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfrank import arrays
from shelfrank.columns import ITEM, USER
from shelfrank.models import least_squares, tasks
from shelfrank.models.blocks import Block, Keyed, Pairs
from shelfrank.models.objectives import ImplicitFeedback, SvdPlusPlus
from tests.memory import measure_total_peak_memory


def measure_peak_heap(func):
    """Call ``func`` and return its result and its peak heap usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    return np.random.default_rng(0).normal(size=(60_000, 50)).astype(np.float32)


def test_popular_item_is_solved_without_copying_user_vectors(vectors):
    weights = np.full(len(vectors), 3.0)
    vectors_f64 = vectors.astype(np.float64)
    problems = least_squares.LeastSquaresProblems(
        np.array([0, len(vectors)]), np.arange(len(vectors)), vectors, weights, weights
    )
    gram = vectors_f64.T @ vectors_f64
    solutions, peak = measure_peak_heap(
        lambda: least_squares.solve(problems, np.ones(1), gram, None)
    )
    assert peak < vectors.nbytes / 2
    assert np.allclose(
        solutions[0],
        np.linalg.solve(4 * gram + np.eye(50), weights @ vectors_f64),
        rtol=0,
        atol=1e-14,
    )


def build_dense_pairs(user_ids: np.ndarray, num_items: int) -> Pairs:
    """Pair every user with every item at weight 1, placing each item in its own block."""
    item_ids = np.repeat(np.arange(num_items), len(user_ids))
    ones = np.ones(len(item_ids), int)
    links = pa.table(
        {
            "item": item_ids,
            "user": np.tile(user_ids, num_items),
            "rows": ones,
            "total": ones * 1.0,
        }
    )
    return Pairs.group(links, "item", "item", "user")


@pytest.mark.parametrize(
    ("waiting_values", "formed_when_sent"), [(10**6, [1, 2, 3]), (10_000, [4, 5, 6])]
)
def test_normal_equations_are_batched_across_blocks_and_emitted_once_complete(
    vectors, monkeypatch, waiting_values, formed_when_sent
):
    build_equations, calls, batches = least_squares.normal_equations, [], []
    monkeypatch.setattr(
        least_squares,
        "normal_equations",
        lambda problems: calls.append(1) or build_equations(problems),
    )
    for block, user_ids in enumerate(np.split(np.arange(400), 4)):
        payload = (
            user_ids,
            vectors[user_ids],
            np.zeros(1),
            *build_dense_pairs(user_ids, 3),
        )
        batches += tasks._build_message_table(
            block, [tasks.Message(block, tasks.DEFERRED, payload)]
        ).to_batches()
    side_tasks = tasks.SideTasks(
        ImplicitFeedback(factors=50, double_precision=True),
        USER,
        True,
        10**6,
        waiting_values,
    )
    emitted = [
        (len(calls), tasks.deserialize_message(tasks.EQUATIONS, batch["content"][0])[1])
        for batch in side_tasks.combine(iter(batches))
        if batch["kind"].to_pylist() == [tasks.EQUATIONS]
    ]
    vectors_f64 = vectors[:400].astype(np.float64)
    expected = np.concatenate(
        [
            2 * vectors_f64.sum(axis=0),
            (vectors_f64.T @ vectors_f64)[np.triu_indices(50)],
        ]
    )
    assert [call_count for call_count, _ in emitted] == formed_when_sent
    assert all(
        np.allclose(equations, expected, rtol=0, atol=1e-10) for _, equations in emitted
    )


def test_block_holds_a_single_copy_of_outgoing_vectors(vectors):
    user_ids = np.arange(5000)
    empty_pairs = build_dense_pairs(np.arange(0), 0)
    routes = np.repeat(np.arange(30), 2500), np.tile(user_ids[::2], 30)
    side_tasks = tasks.SideTasks(ImplicitFeedback(factors=50), USER, False, 0, 0)
    block = Block(0, 0, 0.0, empty_pairs, empty_pairs, routes)
    messages, peak = measure_peak_heap(
        lambda: side_tasks._messages(block, Keyed(user_ids, vectors[user_ids]))
    )
    assert peak < 1.5 * messages.nbytes
    assert np.array_equal(
        arrays.deserialize_arrays(messages["content"][29])[1], vectors[:5000:2]
    )


@pytest.mark.parametrize(
    ("kind", "dtype"),
    [(tasks.SHORT_EQUATIONS, np.float32), (tasks.EQUATIONS, np.float64)],
)
def test_equation_messages_are_compressed_losslessly(kind, dtype):
    equations = np.random.default_rng(0).normal(size=(100, 5252)).astype(dtype)
    messages = tasks._build_message_table(
        0, [tasks.Message(0, kind, (np.arange(100), equations))]
    )
    assert messages.nbytes < equations.nbytes - equations.size / 2
    assert np.array_equal(
        tasks._sum_messages_by_kind(messages)[tasks.EQUATIONS].rows, equations
    )


def test_block_is_packed_without_sorted_copies_of_all_links():
    user_ids, item_ids = np.divmod(np.random.default_rng(0).permutation(240_000), 20)
    zeros = np.zeros(len(user_ids), np.int32)
    all_true = np.ones(len(user_ids), bool)
    user_cols = {"block": zeros, "id": user_ids, "is_hot": ~all_true}
    item_cols = {
        "partner_block": zeros,
        "partner": item_ids,
        "partner_is_hot": all_true,
    }
    links = pa.table(
        {
            **user_cols,
            **item_cols,
            "held_out": zeros - 1,
            "rows": all_true * 1,
            "total": item_ids / 20,
        }
    )
    links = pa.Table.from_batches(links.to_batches(10_000))
    (block,), peak = measure_total_peak_memory(
        lambda: list(Block.per_fold(0, [0.5], links))
    )
    assert peak < 3 * links.nbytes
    assert np.array_equal(
        block.own.totals[block.own.total_of_pair], np.tile(np.arange(20) / 20, 12_000)
    )
    assert np.array_equal(
        block.hosted.partners[block.hosted.partner_of_pair],
        np.tile(np.arange(12_000), 20),
    )


def test_implicit_factors_are_summed_without_float64_copies_of_user_vectors():
    user_ids = np.arange(200_000)
    user_vectors = (
        np.random.default_rng(0).uniform(1, 2, (200_000, 43)).astype(np.float32)
    )
    pairs = build_dense_pairs(user_ids, 1)
    (_, aggregates), peak = measure_peak_heap(
        lambda: pairs.problems(SvdPlusPlus(), ITEM, Keyed(user_ids, user_vectors), 0.5)
    )
    assert peak < user_vectors.nbytes
    sqrt_degrees, rating_counts = user_vectors[:, -2:].astype(np.float64).T
    expected = [
        len(user_ids),
        *((rating_counts / sqrt_degrees) @ user_vectors[:, 21:41]),
        rating_counts.sum(),
    ]
    assert np.allclose(aggregates[0], expected, rtol=1e-12, atol=0)


def test_block_decompresses_equations_one_sender_at_a_time():
    equations = np.random.default_rng(0).normal(size=(50, 11_475)).astype(np.float32)
    message = tasks.Message(0, tasks.SHORT_EQUATIONS, (np.arange(50), equations))
    incoming_messages = pa.concat_tables(
        tasks._build_message_table(sender, [message]) for sender in range(12)
    )
    totals, peak = measure_total_peak_memory(
        lambda: tasks._sum_messages_by_kind(incoming_messages)
    )
    assert peak < 5 * equations.nbytes
    assert np.array_equal(
        totals[tasks.EQUATIONS].rows, 12 * equations.astype(np.float64)
    )
