"""Partitioning of training pairs into cached blocks, and the Spark stages that iterate over them.

Each half-iteration is one shuffle of messages, followed by tasks that solve their blocks sequentially. The pairs
are never reshuffled, and no vector is collected or broadcast. See :mod:`shelfrank.models.tasks` for the
executor-side code.
"""

import gc
import math
import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, array_max, col, explode, lit, sequence, when
from pyspark.sql.types import StructType

from shelfrank.columns import FOLD, ITEM, OPPOSITE_SIDE, PAIR, USER
from shelfrank.functions.draws import hash_bucket
from shelfrank.models import tasks
from shelfrank.models.blocks import BLOCK_SCHEMA, Block
from shelfrank.models.objectives import Objective
from shelfrank.models.sizing import HELD_OUT, BlockLimits, SidePlan, sum_out_of_fold
from shelfrank.session import create_training_session
from shelfrank.storage.folders import ManagedFolder
from shelfrank.storage.scratch import materialize, release, get_scratch_root

_LIBRARY_OBJECTS = 10_000


class BlockLayout:
    """User and item blocks for every fold. Block ids are interleaved by fold, so each task handles a single fold.

    ``pairs`` has one row per integer id pair and ``held_out`` fold, with a row count (``rows``) and summed weight
    (``total``). Pairs are replicated to the other folds only when they are packed. ``means`` holds each fold's
    mean weight.
    """

    def __init__(
        self,
        pairs: DataFrame,
        plans: dict[str, SidePlan],
        means: list[float],
        limits: BlockLimits,
    ):
        self._plans = plans
        self._means = means
        self._limits = limits
        self._hot_members = []
        self._number = col("block")

        # Write blocks before caching them, so they are reread rather than recomputed after an executor loss.
        spark = pairs.sparkSession
        flagged_df = self._with_hot_flags(pairs)
        packed_df = self._pack(flagged_df, USER).union(self._pack(flagged_df, ITEM))
        self._folder = ManagedFolder(get_scratch_root(spark), "blocks")
        packed_df.write.parquet(self._folder.path)
        release(*self._hot_members)
        stored_df = (
            create_training_session(spark)
            .read.schema(packed_df.schema)
            .parquet(self._folder.path)
        )
        self._packed = {
            side: self._dealt(
                stored_df.filter(stored_df.side == side).drop("side"), plans[side].tasks
            ).persist()
            for side in PAIR
        }

    def release(self) -> None:
        for packed_df in self._packed.values():
            packed_df.unpersist()
        self._folder.remove()

    def sweep(
        self, objective: Objective, side: str, vectors: DataFrame, num_sweeps: int
    ) -> DataFrame:
        """Solve the two sides alternately, starting from the ``(fold, id, vector)`` rows of ``side``.

        Returns the last side solved, with its ``observations``. The query plan starts from the blocks to
        inherit their session, then grows on the left of each cogroup, where Spark need not reanalyse it.
        """
        block_vectors = vectors.select(
            self._block(side, "id").alias("block"), "id", "vector"
        )
        cogrouped = (
            self._packed[side]
            .groupBy("block")
            .cogroup(self._by_block(block_vectors, self._plans[side].tasks))
        )
        side_tasks = {name: self._tasks(objective, name) for name in PAIR}
        gram_destinations = {name: self._gram_to_every_block(name) for name in PAIR}
        pickled_tasks = cloudpickle.dumps(side_tasks)
        blocks = {name: self._packed[name].groupBy("block") for name in PAIR}
        message_schema = StructType.fromDDL(tasks.MESSAGE_SCHEMA)
        df = cogrouped.applyInArrow(
            _make_task(pickled_tasks, side, "announce"), message_schema
        )
        for remaining in reversed(range(num_sweeps)):
            if side_tasks[side].defers:
                df = df.mapInArrow(side_tasks[side].combine, message_schema)
            messages = self._relay(df, side)
            side = OPPOSITE_SIDE[side]
            if objective.covers_unobserved:
                messages = messages.withColumn("block", gram_destinations[side])
            cogrouped = self._by_block(messages, self._plans[side].tasks).cogroup(
                blocks[side]
            )
            if remaining:
                df = cogrouped.applyInArrow(
                    _make_task(pickled_tasks, side, "solve_and_announce"),
                    message_schema,
                )
            else:
                df = cogrouped.applyInArrow(
                    _make_task(pickled_tasks, side, "solve_and_report"),
                    side_tasks[side].vector_schema,
                )
        return df.withColumn(FOLD, self._number % len(self._means)).drop("block")

    def _tasks(self, objective: Objective, side: str) -> tasks.SideTasks:
        """Configure the tasks and buffer limits for one side.

        A hot partner's normal equations use about as much memory as one vector per factor. Hosted pairs
        are buffered only while they use less memory than all aggregated equations would in single precision.
        """
        plan = self._plans[side]
        equation_vectors = (
            self._plans[OPPOSITE_SIDE[side]].hot_members * objective.factors
        )
        should_defer = (
            plan.tasks < plan.blocks
            or equation_vectors > self._limits.vectors_of(objective.factors)
        )
        buffer_limit = min(
            self._limits.waiting_values, equation_vectors * objective.factors // 2
        )
        return tasks.SideTasks(
            objective, side, should_defer, self._limits.summed_values, buffer_limit
        )

    def _relay(self, messages: DataFrame, side: str) -> DataFrame:
        """Tree-aggregate a side's messages until each block's fan-in is within the sender limit.

        Each level processes all data bound for the receiving blocks, so it uses one task per block of the larger side.
        """
        num_folds = len(self._means)
        dst_plan = self._plans[OPPOSITE_SIDE[side]]
        fan_in = max(
            self._plans[side].tasks, dst_plan.equations // max(dst_plan.hot_members, 1)
        )
        num_partitions = num_folds * max(plan.blocks for plan in self._plans.values())
        while fan_in > self._limits.senders:
            fan_in = math.ceil(fan_in / self._limits.senders)
            relay_key = col("sender") % (fan_in * num_folds)
            salted_df = messages.withColumn("relay", relay_key).repartition(
                num_partitions, "block", "relay"
            )
            messages = salted_df.groupBy("block", "relay").applyInArrow(
                tasks.merge_messages, tasks.MESSAGE_SCHEMA
            )
        return messages

    def _gram_to_every_block(self, side: str) -> Column:
        num_folds = len(self._means)
        max_offset = when(
            col("kind") == tasks.GRAM, (self._plans[side].blocks - 1) * num_folds
        ).otherwise(0)
        return explode(sequence("block", col("block") + max_offset, lit(num_folds)))

    def _block(self, side: str, key: str) -> Column:
        return hash_bucket(key, self._plans[side].blocks) * len(self._means) + col(FOLD)

    def _dealt(self, df: DataFrame, tasks_per_fold: int) -> DataFrame:
        return df.repartitionById(len(self._means) * tasks_per_fold, self._number)

    def _by_block(self, df: DataFrame, tasks_per_fold: int) -> GroupedData:
        return self._dealt(df, tasks_per_fold).groupBy(self._number)

    def _with_hot_flags(self, pairs: DataFrame) -> DataFrame:
        """Flag users and items that are hot in any fold.

        The hot keys are materialized so that Spark broadcasts them only if their actual size is small.
        """
        flagged_df = pairs
        for side, plan in self._plans.items():
            flag_col = f"{side}_is_hot"
            if plan.hot_members == 0:
                flagged_df = flagged_df.withColumn(flag_col, lit(False))
            else:
                max_degree = array_max(
                    array(
                        *(sum_out_of_fold(fold, 1) for fold in range(len(self._means)))
                    )
                )
                entity_flags = pairs.groupBy(side).agg(
                    (max_degree > plan.hot_above).alias(flag_col)
                )
                self._hot_members.append(materialize(entity_flags.filter(flag_col)))
                flagged_df = flagged_df.join(self._hot_members[-1], side, "left")
        return flagged_df.fillna(False)

    def _pack(self, flagged_df: DataFrame, side: str) -> DataFrame:
        """Pack a side's pairs into one row per block, including empty blocks."""
        other_side = OPPOSITE_SIDE[side]
        links = flagged_df.select(
            hash_bucket(side, self._plans[side].blocks).alias("block"),
            col(side).alias("id"),
            col(f"{side}_is_hot").alias("is_hot"),
            hash_bucket(other_side, self._plans[other_side].blocks).alias(
                "partner_block"
            ),
            col(other_side).alias("partner"),
            col(f"{other_side}_is_hot").alias("partner_is_hot"),
            HELD_OUT,
            "rows",
            "total",
        )
        if self._plans[side].hot_members:
            # A hot entity only needs the block ids of its regular partners, so deduplicate those links.
            is_route = col("is_hot") & ~col("partner_is_hot")
            zeroed_cols = dict.fromkeys(["partner", "rows", "total"], lit(0))
            routes = links.filter(is_route).withColumns(zeroed_cols).distinct()
            links = links.filter(~is_route).union(routes)

        num_buckets = self._plans[side].blocks
        means = self._means

        def pack_bucket(key: tuple, _: pa.Table, bucket_links: pa.Table) -> pa.Table:
            return pa.concat_tables(
                block.to_row()
                for block in Block.per_fold(key[0].as_py(), means, bucket_links)
            )

        def group_by_bucket(df: DataFrame) -> GroupedData:
            return df.repartitionById(num_buckets, self._number).groupBy(self._number)

        bucket_ids = flagged_df.sparkSession.range(num_buckets).selectExpr(
            "int(id) as block"
        )
        cogrouped = group_by_bucket(bucket_ids).cogroup(group_by_bucket(links))
        return cogrouped.applyInArrow(pack_bucket, BLOCK_SCHEMA).withColumn(
            "side", lit(side)
        )


def _make_task(
    pickled_tasks: bytes, side: str, method_name: str
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Wrap a ``SideTasks`` method as a cogroup UDF. Tasks are pickled once per query plan instead of per stage."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        # Workers run GC after every task. Freeze library objects, as scanning them takes longer than a small task.
        if gc.get_freeze_count() < _LIBRARY_OBJECTS:
            gc.freeze()
        return getattr(pickle.loads(pickled_tasks)[side], method_name)(left, right)

    return run
