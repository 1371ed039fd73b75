"""Plan block counts and hot-key thresholds for the user and item sides of a training set."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    grouping,
    inline,
    lit,
    log2,
    struct,
    when,
)

from shelfrank.columns import FOLD, ITEM, OPPOSITE_SIDE, PAIR, USER

# Column identifying the fold in which a pair's rows are held out from training.
HELD_OUT = "held_out"

# The message count is quadratic in the block count, so only add blocks for idle cores while each
# message still covers about this many pairs.
_PAIRS_PER_MESSAGE = 2000
# Limits the work that must be recomputed when a task fails.
_BLOCKS_PER_TASK = 64


@dataclass(frozen=True)
class BlockLimits:
    """Block size limits. A task solves one block at a time. The defaults suit 0.6 GB of Python memory per core."""

    pairs: int = 500_000
    vectors: int = 200_000
    senders: int = 256
    """Maximum fan-in. Messages from more tasks than this are pre-aggregated by intermediate tasks."""
    min_hot_pairs: int = 512
    """A user or item with this many pairs or fewer is never treated as a hot key."""
    values: int = 8_000_000
    """Maximum number of values across a block's vectors, so longer vectors get smaller blocks."""
    summed_values: int = 64_000_000
    """Maximum number of hot-key equation values that a task accumulates before sending them."""
    shuffled_values: int = 500_000_000
    """Maximum values shuffled by iterations chained in one query, as shuffle files remain until the query ends."""
    waiting_values: int = 24_000_000
    """Number of values (hosted pairs and their vectors) that a task buffers before building their equations."""

    def vectors_of(self, factors: int) -> int:
        """Return the maximum number of vectors per block for the given number of factors."""
        return max(1, min(self.vectors, self.values // (factors + 1)))


class DegreeBucket(NamedTuple):
    """Histogram bucket for the keys of one side and fold whose pair count is in ``(top / 2, top]``."""

    fold: int
    side: str
    top: int
    members: int
    pairs: int
    rows: int
    total: float


class SidePlan(NamedTuple):
    blocks: int
    """Blocks per fold."""
    hot_above: int
    """Users or items with more pairs than this are hot keys."""
    hot_members: int
    """Maximum number of hot keys in any fold."""
    members: int
    tasks: int
    """Tasks per fold. Each solves a subset of the blocks sequentially."""
    vectors: int
    """Upper bound on the vectors received by a fold's blocks per iteration."""
    equations: int
    """Upper bound on the sets of normal equations received by a fold's blocks per iteration."""

    def received_values(self, factors: int) -> int:
        return self.vectors * (factors + 1) + self.equations * _equation_size(factors)


def sum_out_of_fold(fold: int, value: Column | int) -> Column:
    """Sum ``value`` over a fold's training pairs, returning null if there are none."""
    return F.sum(when(col(HELD_OUT) != fold, value))


def compute_degree_histogram(pairs_df: DataFrame, num_folds: int) -> list[DegreeBucket]:
    """Compute a histogram of pair counts per user and item, with at most 64 buckets per side and fold.

    A pair with rows in several folds is counted once for each. This overcount can only make blocks smaller.
    """
    metrics = {"pairs": 1, "rows": col("rows"), "total": col("total")}
    fold_aggregates = (
        struct(
            lit(fold).alias(FOLD),
            *(
                sum_out_of_fold(fold, expr).alias(name)
                for name, expr in metrics.items()
            ),
        )
        for fold in range(num_folds)
    )
    degrees_df = pairs_df.groupingSets([[USER], [ITEM]], *PAIR).agg(
        when(grouping(ITEM) == 1, USER).otherwise(ITEM).alias("side"),
        array(*fold_aggregates).alias("folds"),
    )
    degrees_df = degrees_df.select("side", inline("folds")).filter(col("pairs") > 0)
    upper_bound = F.pow(2, ceil(log2("pairs"))).cast("bigint")
    buckets_df = degrees_df.groupBy(FOLD, "side", upper_bound).agg(
        count("*"), F.sum("pairs"), F.sum("rows"), F.sum("total")
    )
    return sorted(DegreeBucket(*row) for row in buckets_df.collect())


def plan_sides(
    histogram: list[DegreeBucket], factors: int, cores: float, limits: BlockLimits
) -> dict[str, SidePlan]:
    """Plan the partitioning of both sides for vectors of up to ``factors`` values and ``cores`` cores per fold."""

    def max_fold_sum(metric: str, side: str, above: int = 0) -> int:
        """Sum ``metric`` per fold over keys with more than ``above`` pairs and return the maximum."""
        buckets = [b for b in histogram if b.side == side and b.top > above]
        folds = {b.fold for b in buckets}
        fold_sums = (
            sum(getattr(b, metric) for b in buckets if b.fold == fold) for fold in folds
        )
        return max(fold_sums, default=0)

    num_pairs = max_fold_sum("pairs", USER)
    vector_size = factors + 1
    max_vectors = limits.vectors_of(factors)
    parallelism = max(
        1,
        num_pairs / limits.pairs,
        min(cores, math.sqrt(num_pairs / _PAIRS_PER_MESSAGE)),
    )
    min_blocks = {
        side: max(parallelism, max_fold_sum("members", side) / max_vectors)
        for side in PAIR
    }

    def can_preaggregate(side: str, threshold: int) -> bool:
        return (
            max_fold_sum("members", side, threshold) * _equation_size(factors)
            <= limits.summed_values
        )

    def count_coalesced_tasks(num_blocks: float) -> int:
        tasks_per_wave = max(2, int(cores))
        return min(
            math.ceil(num_blocks),
            tasks_per_wave * math.ceil(num_blocks / tasks_per_wave / _BLOCKS_PER_TASK),
        )

    def compute_hot_threshold(side: str) -> int:
        def round_threshold(degree: float) -> int:
            return 2 ** int(math.log2(max(degree, limits.min_hot_pairs)))

        other = OPPOSITE_SIDE[side]
        skew_threshold = round_threshold(
            min(num_pairs / min_blocks[side], limits.vectors) / 4
        )
        # Above this degree, one set of equations per sender shuffles less data than all the vectors. Senders
        # are the opposite side's tasks if each can hold the sums for all hot keys, and otherwise its blocks.
        # Multiplying by sqrt(2) rounds to the nearest power of two instead of rounding down.
        break_even = round_threshold(
            math.sqrt(2)
            * count_coalesced_tasks(min_blocks[other])
            * _equation_size(factors)
            / vector_size
        )
        while break_even < round_threshold(
            min_blocks[other] * vector_size
        ) and not can_preaggregate(side, break_even):
            break_even *= 2
        use_break_even = (
            max_fold_sum("pairs", side, above=break_even) > num_pairs / 2
            or max_fold_sum("members", other) > max_vectors
        )
        return min(skew_threshold, break_even) if use_break_even else skew_threshold

    thresholds = {side: compute_hot_threshold(side) for side in PAIR}
    num_hot_keys = {
        side: max_fold_sum("members", side, above=thresholds[side]) for side in PAIR
    }
    non_hot_pairs = {
        side: num_pairs - max_fold_sum("pairs", side, above=thresholds[side])
        for side in PAIR
    }

    def estimate_solver_blocks(side: str) -> float:
        other = OPPOSITE_SIDE[side]
        # A block receives one vector per non-hot pair (ignored if all opposite-side vectors fit in a block),
        # plus one set of equations per hot key and sender.
        num_senders = (
            count_coalesced_tasks(min_blocks[other])
            if can_preaggregate(side, thresholds[side])
            else min_blocks[other]
        )
        received = (
            non_hot_pairs[side] if max_fold_sum("members", other) > max_vectors else 0
        )
        received += (
            num_hot_keys[side]
            * min(num_senders, limits.senders)
            * _equation_size(factors)
            / vector_size
        )
        stored_pairs = non_hot_pairs[side] + num_pairs - non_hot_pairs[other]
        return max(
            min(parallelism, cores),
            stored_pairs / limits.pairs,
            max(received, max_fold_sum("members", side)) / max_vectors,
        )

    def round_block_count(side: str, num_blocks: float) -> int:
        wave_aligned_blocks = (
            num_blocks if num_blocks <= cores else math.ceil(num_blocks / cores) * cores
        )
        return max(
            1, min(math.ceil(wave_aligned_blocks), max_fold_sum("members", side))
        )

    def count_blocks(side: str) -> int:
        """Return the block count, allowing for outgoing vectors: a hot key's may go to every opposite-side block."""
        other = OPPOSITE_SIDE[side]
        sent = min(
            non_hot_pairs[other],
            num_hot_keys[side]
            * round_block_count(other, estimate_solver_blocks(other)),
        )
        return round_block_count(
            side, max(estimate_solver_blocks(side), sent / max_vectors)
        )

    def build_plan(side: str) -> SidePlan:
        other = OPPOSITE_SIDE[side]
        num_senders = (
            count_tasks(other)
            if can_preaggregate(side, thresholds[side])
            else count_blocks(other)
        )
        received = (
            min(
                non_hot_pairs[side], count_blocks(side) * max_fold_sum("members", other)
            ),
            num_hot_keys[side] * num_senders,
        )
        num_keys = max_fold_sum("members", side)
        return SidePlan(
            count_blocks(side),
            thresholds[side],
            num_hot_keys[side],
            num_keys,
            count_tasks(side),
            *received,
        )

    def count_tasks(side: str) -> int:
        """Return the task count, coalescing blocks when their equations and Gram matrices are worth pre-aggregating."""
        other = OPPOSITE_SIDE[side]
        num_blocks = count_blocks(side)
        partials_size = (
            num_hot_keys[other] * _equation_size(factors)
            + count_blocks(other) * vector_size**2
        )
        return (
            count_coalesced_tasks(num_blocks)
            if num_blocks * partials_size > limits.values
            else num_blocks
        )

    return {side: build_plan(side) for side in PAIR}


def _equation_size(factors: int) -> int:
    """Return the number of values in one user's or item's normal equations, including a bias term."""
    return (factors + 1) * (factors + 4) // 2
