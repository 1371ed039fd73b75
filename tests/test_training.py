"""Training tests on small synthetic data, checked against dense NumPy solutions and Spark ALS."""

import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import col, concat, lit

from shelfrank.columns import ITEM, USER
from shelfrank.models.factors import FactorModel
from shelfrank.models.layout import BlockLayout
from shelfrank.models.objectives import (
    BiasedRatings,
    ImplicitFeedback,
    ScaledConfidence,
    SvdPlusPlus,
)
from shelfrank.models.sizing import BlockLimits, DegreeBucket, plan_sides
from shelfrank.models.training import TrainingSet, fit, fold_in
from shelfrank.operators.auc import mean_auc, user_auc
from shelfrank.operators.recommend import recommend_items
from shelfrank.operators.splits import exact_pair_split, assign_row_folds, get_train_set
from shelfrank.storage.scratch import get_scratch_root
from tests.brute_force import Matrix, refit_implicit
from tests.support import rows_of

# Small enough to force many blocks, hot users, hot items and relayed messages on the synthetic data.
TIGHT_BLOCK_LIMITS = BlockLimits(pairs=100, vectors=64, senders=3, min_hot_pairs=1)


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Generate ratings with four preference clusters, one hot user, one hot item and duplicate rows."""
    rng = np.random.default_rng(0)
    records = [
        (user * 10**10 - 5, item, (7 if user % 4 == item % 4 else 2) + rng.integers(3))
        for user in range(80)
        for item in range(40)
        if user == 0
        or item == 0
        or rng.random() < (0.7 if user % 4 == item % 4 else 0.04)
    ]
    ratings = pd.DataFrame(records + records[::9], columns=[USER, ITEM, "weight"])
    return ratings.assign(weight=ratings.weight / 10)


@pytest.fixture(scope="module")
def rows(spark, planted):
    return spark.createDataFrame(planted)


def column(df, key_col: str, value_col: str = "features") -> np.ndarray:
    return np.array([value for _, value in rows_of(df.select(key_col, value_col))])


def assert_same_model(actual: FactorModel, expected: FactorModel) -> None:
    for key, actual_df, expected_df in (
        (USER, actual.users, expected.users),
        (ITEM, actual.items, expected.items),
    ):
        for name in expected_df.columns:
            assert np.allclose(
                column(actual_df, key, name),
                column(expected_df, key, name),
                rtol=0,
                atol=1e-9,
            )


@pytest.mark.parametrize(
    "kind", [ImplicitFeedback, ScaledConfidence, BiasedRatings, SvdPlusPlus]
)
def test_blocking_hot_keys_and_relays_do_not_change_the_model(rows, kind):
    objective = kind(factors=4, iterations=2, double_precision=True)
    with TrainingSet(rows, 4, limits=TIGHT_BLOCK_LIMITS) as training_set:
        plans = training_set.plans.values()
        assert all(
            plan.hot_members and plan.blocks > TIGHT_BLOCK_LIMITS.senders
            for plan in plans
        )
        min_hot_keys, max_hot_keys = sorted(plan.hot_members for plan in plans)
        assert (
            4 * min_hot_keys <= TIGHT_BLOCK_LIMITS.vectors < 4 * max_hot_keys
        ), "only one side should defer its equations"
        assert_same_model(training_set.fit(objective), fit(rows, objective))


def test_relay_task_count_scales_with_block_count(rows):
    def count_relay_tasks(limits: BlockLimits) -> int:
        objective = ImplicitFeedback(factors=4)
        with TrainingSet(rows, 4, limits=limits) as training_set:
            sweep_df = training_set._layout.sweep(
                objective, ITEM, training_set._first_items(objective, None), 1
            )
            plan = sweep_df._jdf.queryExecution().executedPlan().toString()
            [num_tasks] = set(
                re.findall(r"hashpartitioning\(block#\d+, relay#\d+, (\d+)\)", plan)
            )
            assert int(num_tasks) == max(
                side.blocks for side in training_set.plans.values()
            )
            return int(num_tasks)

    assert count_relay_tasks(BlockLimits(pairs=25, senders=3)) > count_relay_tasks(
        BlockLimits(pairs=200, senders=3)
    )


def test_fit_cleans_up_scratch_data_except_the_model(spark, rows):
    before = set(get_scratch_root(spark).children())
    model = fit(rows, ImplicitFeedback(factors=2, iterations=1))
    assert [
        name.partition("-")[0]
        for name in set(get_scratch_root(spark).children()) - before
    ] == ["fit"]
    assert model.users.count() == 80


def test_confidence_below_one_is_solved_exactly(rows, planted):
    objective = ScaledConfidence(
        factors=12, iterations=2, alpha=1.5, double_precision=True
    )
    model = fit(rows, objective)
    weights = Matrix(planted).values.T
    confidence = np.where(weights > 0, 1.5 * weights, 1)
    expected = refit_implicit(
        column(model.users, USER), weights > 0, confidence, np.full(40, 0.1)
    )
    assert confidence.min() < 1 and np.allclose(column(model.items, ITEM), expected)


def test_implicit_feedback_objective_matches_spark_als(rows):
    pairs_df = rows.groupBy(
        (col(USER) / 10**9 + 1).cast("int").alias(USER), ITEM
    ).sum("weight")
    pairs_df = pairs_df.toDF(USER, ITEM, "weight")
    column_params = {"userCol": USER, "itemCol": ITEM, "ratingCol": "weight"}
    als_model = ALS(
        rank=5, maxIter=2, regParam=0.1, implicitPrefs=True, seed=0, **column_params
    ).fit(pairs_df)
    expected = FactorModel.from_mllib(als_model)
    actual = fold_in(
        replace(expected, users=expected.users.limit(0)),
        pairs_df,
        ImplicitFeedback(factors=5),
    )
    assert np.allclose(column(actual, USER), column(expected.users, USER), atol=1e-5)

    als_top_items_df = als_model.recommendForAllUsers(1).select(
        USER, col("recommendations")[0][ITEM]
    )
    assert rows_of(recommend_items(expected, 1).select(USER, ITEM)) == rows_of(
        als_top_items_df
    )


def test_biases_and_features_are_fitted_jointly(rows, planted):
    model = fit(rows, BiasedRatings(factors=3, iterations=2, double_precision=True))
    users, items = (
        df.toPandas().set_index(df.columns[0]) for df in (model.users, model.items)
    )
    assert model.global_mean == pytest.approx(planted.weight.mean())
    for item, ratings in planted.groupby(ITEM):
        raters = users.loc[ratings[USER]]
        design = np.column_stack([np.ones(len(raters)), np.stack(raters.features)])
        target = ratings.weight.to_numpy() - model.global_mean - raters.bias.to_numpy()
        lhs = design.T @ design + 0.02 * len(ratings) * np.eye(4)
        solution = [items.bias[item], *items.features[item]]
        assert np.allclose(solution, np.linalg.solve(lhs, design.T @ target))
        assert items.observations[item] == len(ratings)


def test_svdpp_loss_decreases_and_user_factors_match_their_components(rows, planted):
    matrix = Matrix(planted)
    observed_idx = matrix.users.get_indexer(planted[USER]), matrix.items.get_indexer(
        planted[ITEM]
    )
    rated_mask = matrix.values > 0

    def compute_loss(model: FactorModel) -> float:
        p = column(model.users, USER, "own_features")
        q = column(model.items, ITEM)
        implicit_factors = column(model.items, ITEM, "implied")
        user_factors = p + rated_mask @ implicit_factors / np.sqrt(
            rated_mask.sum(axis=1, keepdims=True)
        )
        assert (
            np.allclose(user_factors, column(model.users, USER))
            and implicit_factors.any()
        )
        user_bias = column(model.users, USER, "bias")
        item_bias = column(model.items, ITEM, "bias")
        predictions = (
            model.global_mean + user_bias[:, None] + item_bias + user_factors @ q.T
        )
        user_penalty = (
            user_bias**2
            + (p**2).sum(axis=1)
            + rated_mask @ (implicit_factors**2).sum(axis=1)
        )
        l2_penalty = user_penalty[:, None] + item_bias**2 + (q**2).sum(axis=1)
        return (
            (predictions[observed_idx] - planted.weight) ** 2
            + 0.02 * l2_penalty[observed_idx]
        ).sum()

    with TrainingSet(rows, 3) as training_set:
        objectives = (
            SvdPlusPlus(factors=3, iterations=n, double_precision=True)
            for n in (1, 2, 4)
        )
        loss_at_1, loss_at_2, loss_at_4 = (
            compute_loss(training_set.fit(objective)) for objective in objectives
        )
    assert loss_at_1 > loss_at_2 > loss_at_4


def test_fit_preserves_string_ids_and_learns_preferences(rows):
    string_ids_df = rows.withColumn(ITEM, concat(lit("code "), ITEM)).dropDuplicates(
        [USER, ITEM]
    )
    split = exact_pair_split(string_ids_df, 0.2)
    model = fit(get_train_set(split), ImplicitFeedback(factors=4, alpha=10.0))
    assert rows_of(model.items.select(ITEM)) == rows_of(
        get_train_set(split).select(ITEM).distinct()
    )
    assert mean_auc(user_auc(model, split)).first().mean_auc > 0.8


def test_fit_resumes_from_last_checkpoint(rows, tmp_path, monkeypatch):
    objective = SvdPlusPlus(factors=2, iterations=3)
    original_sweep = BlockLayout.sweep
    calls = []

    def fail_on_third_call(*args):
        calls.append(args)
        if len(calls) == 3:
            raise InterruptedError
        return original_sweep(*args)

    baseline_model = fit(rows, objective)
    monkeypatch.setattr(BlockLayout, "sweep", fail_on_third_call)
    with pytest.raises(InterruptedError):
        fit(rows, objective, progress=str(tmp_path), save_every=1)
    assert_same_model(
        fit(rows, objective, progress=str(tmp_path), save_every=1), baseline_model
    )
    assert len(calls) == 5
    with pytest.raises(FileExistsError, match="differs in seed"):
        fit(rows, replace(objective, seed=1), progress=str(tmp_path))


def test_training_recovers_from_cache_eviction(spark, rows):
    objective = ScaledConfidence(factors=2, iterations=1)
    with TrainingSet(rows, 2) as training_set:
        baseline_model = training_set.fit(objective)
        spark.catalog.clearCache()
        assert_same_model(training_set.fit(objective), baseline_model)


def test_saved_model_loads_with_its_parameters(spark, rows, tmp_path):
    model = fit(rows, BiasedRatings(factors=2, iterations=1))
    path = str(tmp_path / "model")
    model.save(path)
    loaded = FactorModel.load(spark, path)
    assert rows_of(loaded.predict_all(rows)) == rows_of(model.predict_all(rows))
    assert (loaded.scale, loaded.parameters["regularisation"]) == ((0.1, 1.0), 0.02)
    with pytest.raises(FileExistsError):
        model.save(path)


@pytest.mark.parametrize("size", [0, 1])
def test_fit_handles_empty_and_single_row_input(rows, size):
    model = fit(rows.limit(size), ScaledConfidence(factors=2, iterations=1))
    assert (
        model.users.count()
        == model.items.count()
        == recommend_items(model, 3).count()
        == size
    )


@pytest.mark.parametrize(
    "wrong", [{"factors": 0}, {"iterations": 0}, {"regularisation": 0.0}]
)
def test_invalid_hyperparameters_are_rejected(wrong):
    with pytest.raises(ValueError, match="cannot train"):
        ImplicitFeedback(**wrong)


def test_blocks_stay_within_limits_under_extreme_item_skew():
    num_pairs, limits = 3 * 2**28, BlockLimits()
    degrees = [
        DegreeBucket(
            0, USER, top=4, members=2**28, pairs=num_pairs, rows=num_pairs, total=1.0
        ),
        DegreeBucket(0, ITEM, top=2**28, members=1, pairs=2**28, rows=2**28, total=1.0),
        DegreeBucket(
            0, ITEM, top=2**9, members=2**20, pairs=2**29, rows=2**29, total=1.0
        ),
    ]
    plans = plan_sides(degrees, factors=50, cores=64, limits=limits)
    assert (
        plans[USER].hot_members == 0
        and num_pairs / plans[USER].blocks <= limits.vectors
    )
    assert (
        plans[ITEM].hot_above <= limits.vectors
        and 2**29 / plans[ITEM].blocks <= limits.vectors
    )
