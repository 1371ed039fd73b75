"""Alternating least squares (ALS) training with checkpointing.

``pyspark.ml``'s ALS is not used because it requires 32-bit ids, processes all pairs of a hot item in
one task, and supports only one of the four objectives, without biases or a warm start.
"""

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    transform,
)
from pyspark.sql.types import IntegralType

from shelfrank.columns import FEATURES, FOLD, ITEM, OPPOSITE_SIDE, PAIR, USER, WEIGHT
from shelfrank.functions.draws import hash_uniform
from shelfrank.functions.literals import literal_array_lookup
from shelfrank.functions.numbers import is_finite
from shelfrank.models.factors import FactorModel
from shelfrank.models.layout import BlockLayout
from shelfrank.models.objectives import BiasedRatings, ImplicitFeedback, Objective
from shelfrank.models.sizing import (
    HELD_OUT,
    BlockLimits,
    DegreeBucket,
    compute_degree_histogram,
    plan_sides,
)
from shelfrank.operators.encoding import build_dictionary, translate
from shelfrank.operators.matrix import has_both_ids, filter_by_items
from shelfrank.session import bind_to_session, create_shuffle_cleanup_session
from shelfrank.storage.runs import RunFolder
from shelfrank.storage.scratch import materialize, release, new_scratch_path

_INITIAL_VECTOR_NORM = 0.1
# A fit is considered large if the shuffle budget on disk covers fewer iterations than this.
_LARGE_BELOW_ITERATIONS = 3


def fit(
    rows: DataFrame,
    objective: Objective,
    limits: BlockLimits = BlockLimits(),
    **options,
) -> FactorModel:
    """Train one model on ``(user_id, item_id, weight)`` rows; see :meth:`TrainingSet.fit`."""
    with TrainingSet(rows, objective.factors, limits=limits) as training_set:
        return training_set.fit(objective, **options)


def fold_in(
    model: FactorModel, pairs_df: DataFrame, objective: ImplicitFeedback
) -> DataFrame:
    """Solve ``features`` for users in ``pairs_df`` that are not in the model, holding item vectors fixed."""
    new_user_pairs_df = filter_by_items(pairs_df, model.items).join(
        model.users, USER, "left_anti"
    )
    with TrainingSet(
        new_user_pairs_df, objective.factors, catalogue=model.items
    ) as training_set:
        return training_set.solve_users(objective, model.items)


class TrainingSet:
    """Training data partitioned into blocks for reuse across fits. Use it as a context manager.

    Ids may be of any type. Rows are dropped unless they have both ids and a finite weight, and implicit
    feedback requires positive weights. With ``folds``, the rows need a ``fold`` column and each fit trains
    one model per fold simultaneously, on the out-of-fold rows. The layout is sized for vectors of about
    ``factors`` values. ``catalogue`` lists all items, for when some do not appear in the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        factors: int,
        *,
        folds: int | None = None,
        limits: BlockLimits = BlockLimits(),
        catalogue: DataFrame | None = None,
    ):
        self._spark = rows.sparkSession
        self._folds = folds
        self._limits = limits
        self._id_types = {side: rows.schema[side].dataType for side in PAIR}
        id_sources = {USER: rows, ITEM: rows if catalogue is None else catalogue}
        self._dictionaries = {
            side: build_dictionary(id_sources[side], side, "id")
            for side in PAIR
            if not isinstance(self._id_types[side], IntegralType)
        }
        self._pairs = materialize(
            bind_to_session(
                create_shuffle_cleanup_session(self._spark), self._summed_pairs(rows)
            )
        )

        num_models = folds or 1
        histogram = compute_degree_histogram(self._pairs, num_models)
        self._means = [_mean_weight(histogram, fold) for fold in range(num_models)]
        self._row_count = sum(
            bucket.rows for bucket in histogram if bucket.side == USER
        )
        cores_per_fold = self._spark.sparkContext.defaultParallelism / num_models
        self.plans = plan_sides(histogram, factors, cores_per_fold, limits)
        self._layout = BlockLayout(self._pairs, self.plans, self._means, limits)

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *_) -> None:
        """Release the materialized pairs and blocks. Trained models remain readable."""
        self._layout.release()
        release(self._pairs)

    def fit(
        self,
        objective: Objective,
        *,
        start: DataFrame | None = None,
        progress: str | None = None,
        save_every: int = 5,
        save_users: bool = False,
    ) -> FactorModel:
        """Train a model. Each iteration solves all users exactly, and then all items.

        ``start`` provides item ``features`` for a warm start; other items are initialised randomly.
        The item vectors, which fully determine later iterations, are checkpointed under ``progress``
        every ``save_every`` iterations, along with the user vectors if ``save_users`` is set.

        Checkpointing truncates the lineage and lets a later call resume from the same directory, to
        reach the same result or run more iterations. It also frees the shuffle files, so shuffle-heavy
        fits are checkpointed more often.
        """
        max_interval = self._limits.shuffled_values // self._values_per_iteration(
            objective
        )
        save_every = max(1, min(save_every, max_interval))
        is_large = max_interval < _LARGE_BELOW_ITERATIONS
        settings = {
            **objective.parameters(),
            "rows": self._row_count,
            "folds": self._folds,
        }
        del settings["iterations"]
        checkpoints = RunFolder(
            self._spark, progress or new_scratch_path(self._spark, "fit"), settings
        )

        def run_to_checkpoint(
            iteration: int, side: str, vectors_df: DataFrame, num_sweeps: int
        ) -> DataFrame:
            source_side = OPPOSITE_SIDE[side] if num_sweeps % 2 else side
            name = f"iteration-{iteration:04d}/{'users' if side == USER else 'items'}"
            return checkpoints.table(
                name,
                partial(
                    self._layout.sweep, objective, source_side, vectors_df, num_sweeps
                ),
            )

        last_iteration = objective.iterations
        items_df = self._first_items(objective, start)
        prev_iteration = 0
        final_checkpoints = (
            {max(last_iteration - 1, 1), last_iteration}
            if is_large
            else {last_iteration}
        )
        for iteration in sorted(
            {*range(save_every, last_iteration, save_every), *final_checkpoints}
        ):
            num_sweeps, prev_iteration = 2 * (iteration - prev_iteration), iteration
            if save_users or (
                iteration == last_iteration and not objective.ends_with_users
            ):
                users_df = run_to_checkpoint(iteration, USER, items_df, num_sweeps - 1)
                # For large fits, recompute user vectors within their blocks to avoid shuffling them all to disk.
                source_df, item_sweeps = (
                    (items_df, num_sweeps) if is_large else (users_df, 1)
                )
                items_df = run_to_checkpoint(iteration, ITEM, source_df, item_sweeps)
            else:
                items_df = run_to_checkpoint(iteration, ITEM, items_df, num_sweeps)
        if objective.ends_with_users:
            users_df = run_to_checkpoint(last_iteration + 1, USER, items_df, 1)
        return self._model(objective, users_df, items_df)

    def solve_users(
        self, objective: ImplicitFeedback, items_df: DataFrame
    ) -> DataFrame:
        """Solve the model's user table, holding the given item ``features`` fixed."""
        vector = col(FEATURES).cast("array<double>").alias("vector")
        item_vectors_df = self._with_id(items_df, ITEM).select(
            lit(0).alias(FOLD), "id", vector
        )
        users_df = materialize(self._layout.sweep(objective, ITEM, item_vectors_df, 1))
        return self._model_table(
            objective, USER, bind_to_session(self._spark, users_df)
        )

    def fits_at_once(self, objective: Objective) -> int:
        """Return how many concurrent fits the disk budget allows, each with one iteration's shuffle and its vectors."""
        stored_values = (
            sum(plan.members for plan in self.plans.values())
            * (self._folds or 1)
            * objective.factors
        )
        return max(
            1,
            self._limits.shuffled_values
            // (self._values_per_iteration(objective) + stored_values),
        )

    def _values_per_iteration(self, objective: Objective) -> int:
        values_per_fold = sum(
            plan.received_values(objective.factors) for plan in self.plans.values()
        )
        return max(1, values_per_fold * (self._folds or 1))

    def _with_id(self, rows: DataFrame, side: str) -> DataFrame:
        """Add ``id``, the integer key that identifies a user or item during training."""
        if side in self._dictionaries:
            return translate(rows, self._dictionaries[side], side)
        return rows.withColumn("id", col(side).cast("bigint"))

    def _summed_pairs(self, rows: DataFrame) -> DataFrame:
        """Aggregate rows to a count and weight sum per pair and fold, which is all that least squares needs."""
        held_out = col(FOLD).cast("int") if self._folds else lit(-1)
        rows = rows.filter(has_both_ids() & is_finite(WEIGHT) & held_out.isNotNull())
        pairs_df = rows.groupBy(*PAIR, held_out.alias(HELD_OUT)).agg(
            count("*").alias("rows"), F.sum(WEIGHT).cast("double").alias("total")
        )
        for side in PAIR:
            pairs_df = (
                self._with_id(pairs_df, side).drop(side).withColumnRenamed("id", side)
            )
        return pairs_df

    def _first_items(self, objective: Objective, start: DataFrame | None) -> DataFrame:
        init_scale = _INITIAL_VECTOR_NORM * math.sqrt(12 / max(objective.factors, 1))
        features = transform(
            array_repeat(lit(0), objective.factors),
            lambda _, index: init_scale
            * (hash_uniform(objective.seed, "id", index) - 0.5),
        )
        training_folds = array_remove(
            sequence(lit(0), lit(len(self._means) - 1)), col(HELD_OUT)
        )
        items_df = self._pairs.select(
            explode(training_folds).alias(FOLD), col(ITEM).alias("id")
        ).distinct()
        if start is not None:
            items_df = items_df.join(self._with_id(start, ITEM), "id", "left")
            features = coalesce(col(FEATURES).cast("array<double>"), features)
        return items_df.select(
            FOLD, "id", objective.first_vector(features).alias("vector")
        )

    def _model(
        self, objective: Objective, users_df: DataFrame, items_df: DataFrame
    ) -> FactorModel:
        model = FactorModel(
            self._model_table(objective, USER, users_df),
            self._model_table(objective, ITEM, items_df),
            objective.factors,
            parameters=objective.parameters(),
        )
        if not isinstance(objective, BiasedRatings):
            return model
        global_mean = (
            literal_array_lookup(self._means, FOLD, "double")
            if self._folds
            else self._means[0]
        )
        return replace(model, global_mean=global_mean, scale=objective.scale)

    def _model_table(
        self, objective: Objective, side: str, vectors_df: DataFrame
    ) -> DataFrame:
        if side in self._dictionaries:
            decoded_df = translate(vectors_df, self._dictionaries[side], "id")
        else:
            decoded_df = vectors_df.withColumn(
                side, col("id").cast(self._id_types[side])
            )
        key_columns = [FOLD, side] if self._folds else [side]
        return decoded_df.select(
            *key_columns, "observations", *objective.model_columns(side, col("vector"))
        )


def _mean_weight(histogram: list[DegreeBucket], fold: int) -> float:
    """Return a fold's mean training weight, rounded because floating-point sums depend on summation order."""
    user_buckets = [b for b in histogram if b.fold == fold and b.side == USER]
    return round(
        sum(b.total for b in user_buckets) / max(sum(b.rows for b in user_buckets), 1),
        12,
    )
