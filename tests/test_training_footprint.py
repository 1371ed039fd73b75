"""Tests for training's shuffle, memory and disk footprint, using random ratings and large-scale block plans."""

import threading
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, length

from shelfrank.columns import ITEM, USER
from shelfrank.models import least_squares
from shelfrank.models.factors import FactorModel
from shelfrank.models.layout import BlockLayout
from shelfrank.models.objectives import BiasedRatings, ImplicitFeedback
from shelfrank.models.sizing import BlockLimits, DegreeBucket, plan_sides
from shelfrank.models.training import TrainingSet, fit
from shelfrank.operators.splits import assign_pair_folds
from tests.test_training import assert_same_model, column

# With these limits every item is a hot key, and there are far more user blocks than cores.
SMALL_BLOCKS = BlockLimits(pairs=40, values=400, min_hot_pairs=8)


@pytest.fixture(scope="module")
def ratings(spark):
    rng = np.random.default_rng(0)
    rows = [
        (user, int(item), rng.uniform(0.1, 1))
        for user in range(400)
        for item in rng.permutation(6)[:3]
    ]
    return spark.createDataFrame(
        rows, f"{USER} long, {ITEM} long, weight double"
    ).checkpoint()


def get_shuffle_ids_on_disk(spark) -> set[str]:
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    return {
        file.name.split("_")[1]
        for folder in local_dirs
        for file in Path(folder.getPath()).glob("*/shuffle_*.data")
    }


def test_large_fit_cleans_up_shuffle_files_after_each_iteration(
    spark, ratings, tmp_path
):
    before = get_shuffle_ids_on_disk(spark)
    objective = ImplicitFeedback(factors=2, iterations=3)
    model = fit(
        ratings, objective, BlockLimits(shuffled_values=100), progress=str(tmp_path)
    )
    assert (
        len(get_shuffle_ids_on_disk(spark) - before) <= 2
    ), "only the two that fill the cache of blocks may stay"
    assert len(list(tmp_path.glob("iteration-*/items"))) == 3
    assert_same_model(model, fit(ratings, objective))


def test_task_preaggregates_its_blocks_before_the_shuffle(ratings, monkeypatch):
    objective = ImplicitFeedback(factors=3, iterations=1)
    original_relay = BlockLayout._relay
    messages_by_side = {}

    def spy_on_relay(layout, messages, side):
        messages_by_side[side] = messages
        return original_relay(layout, messages, side)

    baseline_model = fit(ratings, objective)
    monkeypatch.setattr(BlockLayout, "_relay", spy_on_relay)
    with TrainingSet(ratings, 3, limits=SMALL_BLOCKS) as training_set:
        model = training_set.fit(objective)
        plan = training_set.plans[USER]
        max_messages = (
            messages_by_side[USER]
            .groupBy("block", "kind")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_messages == plan.tasks < plan.blocks
    assert np.allclose(
        column(model.items, ITEM), column(baseline_model.items, ITEM), rtol=0, atol=1e-6
    )


def test_partial_sums_are_not_lost_when_aggregation_buffer_is_full(ratings):
    objective = ImplicitFeedback(factors=3, iterations=1, double_precision=True)
    assert_same_model(
        fit(ratings, objective, replace(SMALL_BLOCKS, summed_values=25)),
        fit(ratings, objective),
    )


def test_equations_with_extreme_weights_are_flagged_as_ill_conditioned():
    curvature = np.array([1.0, 2.0, 1.0, 1e9])
    problems = least_squares.LeastSquaresProblems(
        np.array([0, 2, 4]), np.array([0, 1, 0, 1]), np.eye(2), curvature, curvature
    )
    assert least_squares.is_well_conditioned(
        problems, np.full(2, 0.1), np.eye(2)
    ).tolist() == [True, False]


def test_predict_does_not_reshuffle_rows_joined_with_user_vectors(
    spark, ratings, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "16"})
    features = array_repeat(col("id").cast("float"), 4).alias("features")
    users_df, items_df = (
        spark.range(400).select(col("id").alias(key), features) for key in (USER, ITEM)
    )
    predictions_df = FactorModel(users_df, items_df, 4).predict_known(ratings)
    assert (
        f"hashpartitioning({ITEM}"
        not in predictions_df._jdf.queryExecution().executedPlan().toString()
    )
    assert predictions_df.filter(f"prediction = 4 * {USER} * {ITEM}").count() == 1200


def test_preaggregation_keeps_folds_isolated(ratings):
    objective = BiasedRatings(factors=3, iterations=1, double_precision=True)
    folds_df = assign_pair_folds(ratings, 3)
    with TrainingSet(folds_df, 3, folds=3, limits=SMALL_BLOCKS) as training_set:
        assert training_set.plans[USER].tasks < training_set.plans[USER].blocks
        models = training_set.fit(objective)
    fold_model = replace(
        models,
        users=models.users.filter("fold = 1"),
        items=models.items.filter("fold = 1"),
    )
    assert_same_model(fold_model, fit(folds_df.filter("fold != 1"), objective))


def test_pairs_are_stored_once_for_all_folds(ratings):
    with TrainingSet(assign_pair_folds(ratings, 5), 3, folds=5) as training_set:
        assert training_set._pairs.count() == 1200


def test_pair_spanning_multiple_folds_is_counted_once_per_model(spark, ratings):
    objective = ImplicitFeedback(factors=3, iterations=1, double_precision=True)
    singletons_df = spark.createDataFrame(
        [(900, 900, 0.5, 1), (901, 901, 0.5, None)],
        assign_pair_folds(ratings, 3).schema,
    )
    folds_df = (
        assign_pair_folds(ratings, 3)
        .union(assign_pair_folds(ratings, 3, seed=1))
        .union(singletons_df)
    )
    with TrainingSet(folds_df, 3, folds=3, limits=SMALL_BLOCKS) as training_set:
        models = training_set.fit(objective)
    fold_model = replace(
        models,
        users=models.users.filter("fold = 1"),
        items=models.items.filter("fold = 1"),
    )
    assert_same_model(fold_model, fit(folds_df.filter("fold != 1"), objective))


def test_packed_rating_takes_under_five_bytes(spark):
    ratings_df = spark.range(30_000).selectExpr(
        f"id div 300 {USER}", f"id % 300 {ITEM}", "(id % 7 + 1) / 10 weight"
    )
    with TrainingSet(ratings_df, 3) as training_set:
        packed_bytes = (
            training_set._layout._packed[USER].agg(F.sum(length("own"))).first()[0]
        )
    assert packed_bytes < 5 * 30_000


def test_large_fit_does_not_shuffle_final_user_factors(ratings, monkeypatch):
    objective = BiasedRatings(factors=3, iterations=2)
    original_sweep = BlockLayout.sweep
    source_sides = set()

    def spy_on_sweep(layout, objective, side, vectors, sweeps):
        source_sides.add(side)
        return original_sweep(layout, objective, side, vectors, sweeps)

    baseline_model = fit(ratings, objective)
    monkeypatch.setattr(BlockLayout, "sweep", spy_on_sweep)
    assert_same_model(
        fit(ratings, objective, BlockLimits(shuffled_values=100)), baseline_model
    )
    assert source_sides == {ITEM}


def build_shop_plans(num_customers: int, factors: int) -> dict:
    """Build block plans for 12 cores, 4,000 products and 24 pairs per customer."""
    num_pairs = 24 * num_customers
    degrees = [
        DegreeBucket(
            0,
            side,
            2 ** (num_pairs // num_ids).bit_length(),
            num_ids,
            num_pairs,
            num_pairs,
            1.0,
        )
        for side, num_ids in ((USER, num_customers), (ITEM, 4000))
    ]
    return plan_sides(degrees, factors, 12, BlockLimits())


@pytest.mark.parametrize("factors", [20, 50, 150])
def test_block_size_stays_bounded_as_customer_count_grows(factors):
    for num_customers in (800_000, 4_800_000):
        assert (
            num_customers / build_shop_plans(num_customers, factors)[USER].blocks
            <= 21_000
        )


@pytest.mark.parametrize("factors", [20, 50, 100])
def test_iteration_at_scale_shuffles_less_than_one_vector_per_customer(factors):
    small_shop_volume, large_shop_volume = (
        sum(
            plan.received_values(factors)
            for plan in build_shop_plans(num_customers, factors).values()
        )
        for num_customers in (800_000, 4_800_000)
    )
    assert large_shop_volume < min(3 * small_shop_volume, 4_800_000 * factors)


@pytest.mark.parametrize("factors", [20, 50, 100])
def test_items_receive_normal_equations_when_smaller_than_user_vectors(factors):
    item_plan = build_shop_plans(150_000, factors)[ITEM]
    assert (item_plan.hot_members, item_plan.vectors) == (4000, 0)
    assert item_plan.received_values(factors) < 24 * 150_000 * factors


@pytest.mark.parametrize("factors", [0, 20, 50])
def test_item_block_shuffle_output_stays_bounded_as_customer_count_grows(factors):
    for num_customers in (2_000_000, 12_000_000, 72_000_000):
        plans = build_shop_plans(num_customers, factors)
        assert plans[USER].vectors / plans[ITEM].blocks <= BlockLimits().vectors_of(
            factors
        )
