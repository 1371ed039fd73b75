"""Compare rankings and AUC with brute force, using single and multiple tiles and frequently tied scores."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col, length, lit, randn, spark_partition_id

from shelfrank.models.factors import FactorModel
from shelfrank.operators import (
    auc,
    metrics,
    popularity,
    recommend,
    shortlists,
    taste_cells,
    tiles,
)
from shelfrank.operators.search import best_matches
from tests import brute_force
from tests.support import assert_same_rows, rows_of

_rng = np.random.default_rng(0)
USER_FACTORS = {user: _rng.integers(-2, 3, 3) * (user != 3) for user in range(-2, 28)}
ITEM_FACTORS = {
    f"code {index}": _rng.integers(-2, 3, 3) * (index != 5) for index in range(130)
}
# User 0 has seen every item and user 1 all but two. One user and one item have no factor vector.
PAIRS = {
    (user, item): (float(_rng.integers(1, 4)), bool(_rng.random() < 0.3))
    for user in [*USER_FACTORS, 99]
    for index, item in enumerate([*ITEM_FACTORS, "unknown"])
    if user == 0 or (user == 1 and index > 1) or _rng.random() < 0.1
}


def create_vector_df(spark, vectors: dict, key_ddl: str):
    rows = [
        (entity_id, [float(value) for value in vector])
        for entity_id, vector in vectors.items()
    ]
    return spark.createDataFrame(rows, f"{key_ddl}, features array<float>")


@pytest.fixture(scope="module")
def model(spark) -> FactorModel:
    users_df = create_vector_df(spark, USER_FACTORS, "user_id int")
    items_df = create_vector_df(spark, ITEM_FACTORS, "item_id string")
    return FactorModel(users_df.checkpoint(), items_df.checkpoint(), 3)


@pytest.fixture(scope="module")
def split(spark):
    rows = [(*pair, *values) for pair, values in PAIRS.items()]
    schema = "user_id int, item_id string, weight double, is_test boolean"
    return spark.createDataFrame(rows, schema).checkpoint()


@pytest.fixture(params=["in one piece", "in many pieces"])
def pieces(request, monkeypatch):
    if request.param == "in many pieces":
        request.getfixturevalue("many_partitions")
        monkeypatch.setattr(tiles, "MAX_TILE_SIDE", 12)
        monkeypatch.setattr(tiles, "_CHUNK_SCORES", 40)
        monkeypatch.setattr(auc, "ITEMS_PER_BAND", 16)
        monkeypatch.setattr(auc, "_MAX_PENDING_SCORES", 20)
        monkeypatch.setattr(popularity, "PAGE_SIZE", 45)


def classes(user, score_fn) -> tuple[list, list]:
    positives = [
        score_fn(item)
        for item in ITEM_FACTORS
        if PAIRS.get((user, item), (0, False))[1]
    ]
    return positives, [
        score_fn(item) for item in ITEM_FACTORS if (user, item) not in PAIRS
    ]


def get_model_scores_by_class() -> dict:
    test_users = {
        user
        for (user, _), (_, is_test) in PAIRS.items()
        if is_test and user in USER_FACTORS
    }
    return {
        user: classes(user, lambda item: USER_FACTORS[user] @ ITEM_FACTORS[item])
        for user in test_users
    }


def compute_item_weights() -> Counter:
    weights = Counter()
    for (_, item), (weight, _) in PAIRS.items():
        weights[item] += weight
    return weights


@pytest.mark.parametrize("n", [1, 4, 500])
def test_recommend_items_returns_top_unseen_items(model, split, pieces, n):
    ranked_df = recommend.recommend_items(model, n, seen=split)
    assert_same_rows(
        rows_of(ranked_df),
        brute_force.recommend_top_n(USER_FACTORS, ITEM_FACTORS, n, PAIRS),
    )


def test_recommend_users_returns_top_users_per_item(model, pieces):
    ranked_df = recommend.recommend_users(model, 3)
    assert ranked_df.columns == ["item_id", "rank", "user_id", "score"]
    assert_same_rows(
        rows_of(ranked_df), brute_force.recommend_top_n(ITEM_FACTORS, USER_FACTORS, 3)
    )


def test_similar_items_ranks_self_first_and_breaks_ties_by_id(model, pieces):
    unit_vectors = {
        item: vector / (np.linalg.norm(vector) or 1)
        for item, vector in ITEM_FACTORS.items()
    }
    expected = []
    for item, vector in unit_vectors.items():
        neighbours = sorted(
            (-round(vector @ unit_vectors[other], 9), other)
            for other in ITEM_FACTORS
            if other != item
        )
        expected.append((item, 1, item, 1.0))
        for rank, (_, other) in enumerate(neighbours[:3], 2):
            expected.append((item, rank, other, float(vector @ unit_vectors[other])))
    assert_same_rows(rows_of(recommend.similar_items(model.items, 4)), expected)


def test_popular_unseen_items(split, pieces):
    users = {user: 1 for user, _ in PAIRS}
    expected = brute_force.recommend_top_n(users, compute_item_weights(), 50, PAIRS)
    assert_same_rows(rows_of(popularity.recommend_popular_unseen(split, 50)), expected)


def test_auc_per_user(model, split, pieces):
    expected = [
        (u, len(p), len(n), brute_force.auc(p, n))
        for u, (p, n) in get_model_scores_by_class().items()
    ]
    assert_same_rows(rows_of(auc.user_auc(model, split)), expected)


def test_pooled_auc(model, split, pieces):
    positives, negatives = (
        sum(scores, []) for scores in zip(*get_model_scores_by_class().values())
    )
    expected = (len(positives), len(negatives), brute_force.auc(positives, negatives))
    assert_same_rows(rows_of(auc.pooled_auc(model, split)), [expected])


def test_popularity_auc(model, split, pieces):
    scores_by_user = {
        user: classes(user, compute_item_weights().__getitem__)
        for user in [*USER_FACTORS, 99]
    }
    expected = [
        (u, len(p), len(n), brute_force.auc(p, n))
        for u, (p, n) in scores_by_user.items()
        if p
    ]
    assert_same_rows(rows_of(auc.popularity_auc(split, model.items, split)), expected)


def test_identical_vectors_tie_despite_floating_point_error(spark):
    user_vector, item_vector = _rng.normal(size=(2, 150))
    items_df = create_vector_df(
        spark, dict.fromkeys(range(40), item_vector), "item_id long"
    )
    model = FactorModel(
        create_vector_df(spark, {1: user_vector}, "user_id long"), items_df, 150
    )
    split_df = spark.createDataFrame(
        [(1, 17, True)], "user_id long, item_id long, is_test boolean"
    )
    assert rows_of(auc.user_auc(model, split_df)) == [(1, 1, 39, 0.5)]


def test_roc_auc_counts_ties_as_half(spark):
    rows = [(0.9, 1, 0), (0.5, 1, 0), (0.5, 0, 1), (0.3, 0, 1), (0.1, 0, 1)]
    scores_df = spark.createDataFrame(
        rows, "score double, positives int, negatives int"
    )
    assert_same_rows(rows_of(auc.roc_auc(scores_df)), [(2, 3, 5.5 / 6)])
    assert rows_of(auc.roc_auc(scores_df.filter("negatives = 1"))) == [(0, 3, None)]


def test_precision_divides_by_max_possible_hits(spark):
    ranked_df = spark.createDataFrame(
        [(1, n, n) for n in range(1, 6)], ["user_id", "rank", "item_id"]
    )
    pairs = [(1, 1, True), (1, 9, True), (1, 8, False), (2, 1, True)]
    split_df = spark.createDataFrame(pairs, ["user_id", "item_id", "is_test"])
    result = metrics.precision_at_k(ranked_df, split_df, ranked_df, 5).first()
    assert (result.hits, result.precision_hidden, result.precision_full) == (
        1,
        1 / 2,
        1 / 3,
    )


def test_prediction_errors_report_count_rmse_and_mae(spark):
    predictions_df = spark.createDataFrame(
        [(1.0, 0.7), (0.5, 0.9)], ["weight", "prediction"]
    )
    assert_same_rows(
        rows_of(metrics.compute_prediction_errors(predictions_df)),
        [(2, 0.125**0.5, 0.35)],
    )


def test_rating_model_scores_include_biases_and_global_mean(model):
    biased_model = replace(
        model,
        users=model.users.withColumn("bias", lit(0.25)),
        items=model.items.withColumn("bias", length("item_id") / 2),
        global_mean=0.5,
    )
    user_vectors = {user: [*vector, 1] for user, vector in USER_FACTORS.items()}
    item_vectors = {
        item: [*vector, 0.75 + len(item) / 2] for item, vector in ITEM_FACTORS.items()
    }
    ranked_df = recommend.recommend_items(biased_model, 3)
    assert_same_rows(
        rows_of(ranked_df), brute_force.recommend_top_n(user_vectors, item_vectors, 3)
    )


def test_nest_and_flatten_recommendations_round_trip(model):
    ranked_df = recommend.recommend_items(model, 3)
    assert rows_of(
        recommend.flatten_recommendations(recommend.nest_recommendations(ranked_df))
    ) == rows_of(ranked_df)


def test_rejects_mismatched_vector_lengths(spark, model):
    ragged_df = create_vector_df(spark, {1: [1, 2], 2: [1, 2, 3, 4]}, "user_id int")
    with pytest.raises(PythonException, match="of one length"):
        best_matches(ragged_df, model.items, 1).collect()


@pytest.fixture
def shortlisted(monkeypatch) -> list[int]:
    """Record the number of candidates per user in the most recent approximate search."""
    candidate_counts = []

    def best_matches_spy(users_df, items_df, *args, **kwargs):
        if "cell" in items_df.columns:
            candidate_counts[:] = [
                row["count"]
                for row in users_df.join(
                    items_df.groupBy("cell").count(), "cell"
                ).collect()
            ]
        return best_matches(users_df, items_df, *args, **kwargs)

    monkeypatch.setattr(shortlists, "best_matches", best_matches_spy)
    return candidate_counts


@pytest.mark.parametrize("parts_per_step", [256, 5])
def test_approximate_search_prunes_most_items_with_high_recall(
    spark, monkeypatch, shortlisted, parts_per_step
):
    monkeypatch.setattr(taste_cells, "PARTS_PER_STEP", parts_per_step)
    user_vectors, item_vectors = np.random.default_rng(1).normal(size=(2, 2000, 4))
    users_df = create_vector_df(spark, dict(enumerate(user_vectors)), "user_id long")
    items_df = create_vector_df(spark, dict(enumerate(item_vectors)), "item_id long")
    approximate, exact = (
        set(search(users_df, items_df, 5).select("user_id", "item_id").collect())
        for search in (shortlists.approximate_matches, best_matches)
    )
    assert len(approximate) == len(exact) and len(approximate & exact) >= 0.93 * len(
        exact
    )
    assert 0 < max(shortlisted) < 200


def test_candidates_per_user_grow_sublinearly_with_user_count(spark, shortlisted):
    mean_candidate_counts = []
    for num_users in (1000, 30_000):
        user_vectors = np.random.default_rng(num_users).normal(size=(num_users, 4))
        users_df = create_vector_df(
            spark, dict(enumerate(user_vectors)), "user_id long"
        )
        assert recommend.find_similar_users(users_df, 5).count() == 5 * num_users
        mean_candidate_counts.append(np.mean(shortlisted))
    assert mean_candidate_counts[1] < 2 * mean_candidate_counts[0] < 1000


def test_cell_count_and_item_replication_stay_bounded_with_many_users(spark):
    features = array(*(randn(seed) for seed in range(8))).alias("features")
    users_df = spark.range(60_000).select(col("id").alias("user_id"), features)
    items_df = users_df.filter("user_id < 10").withColumnRenamed("user_id", "item_id")
    user_cells_df, item_replicas_df = taste_cells.fit_cells(
        users_df, items_df, users_df.select("features").limit(0), 0.97, cosine=True
    )
    assert user_cells_df.count() == 60_000
    assert (
        item_replicas_df.count()
        == 10 * user_cells_df.select("cell").distinct().count()
        <= 10 * 256
    )


def test_approximate_search_prunes_small_catalogue(spark, model, shortlisted):
    users_df = create_vector_df(
        spark,
        dict(enumerate(np.random.default_rng(2).normal(size=(3000, 3)))),
        "user_id long",
    )
    assert shortlists.approximate_matches(users_df, model.items, 3).count() == 9000
    assert len(shortlisted) == 3000 and np.mean(shortlisted) < len(ITEM_FACTORS) / 4


def test_single_partition_inputs_are_replicated_in_parallel(model, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_TILE_SIDE", 5)
    monkeypatch.setattr(tiles, "COPIES_PER_TASK", 100)
    original_spread = tiles._spread
    num_partitions = {}

    def spread_spy(df, key, *sizes):
        df = original_spread(df, key, *sizes)
        num_partitions[key] = df.select(spark_partition_id()).distinct().count()
        return df

    monkeypatch.setattr(tiles, "_spread", spread_spy)
    ranked_df = best_matches(model.users.coalesce(1), model.items.coalesce(1), 3)
    assert_same_rows(
        rows_of(ranked_df), brute_force.recommend_top_n(USER_FACTORS, ITEM_FACTORS, 3)
    )
    assert num_partitions["item_id"] >= 6 and num_partitions["user_id"] >= 6


def test_sampled_auc_is_exact_for_user_with_few_negatives(model, split, pieces):
    sampled = {
        row.user_id: row.auc
        for row in auc.sampled_user_auc(model, split, negatives=15).collect()
    }
    exact = {
        user: brute_force.auc(*scores)
        for user, scores in get_model_scores_by_class().items()
        if all(scores)
    }
    assert sampled.keys() == exact.keys() and sampled[1] == pytest.approx(exact[1])
    assert sampled != pytest.approx(exact) and sampled == pytest.approx(exact, abs=0.3)


def test_similar_users_breaks_ties_by_lowest_id(spark):
    tied_users = {user: np.array([1, 2, 0]) * (1 + user % 3) for user in range(900)}
    random_users = dict(enumerate(_rng.normal(size=(900, 3)), 900))
    neighbours_df = recommend.find_similar_users(
        create_vector_df(spark, tied_users | random_users, "user_id long"), 2
    )
    actual = rows_of(neighbours_df.filter("user_id < 900").drop("cosine"))
    lowest_ids = {
        user: [other for other in range(3) if other != user][:2] for user in tied_users
    }
    assert actual == [
        (u, rank, other)
        for u in tied_users
        for rank, other in enumerate(lowest_ids[u], 1)
    ]


def test_approximate_search_returns_no_rows_for_empty_users_or_items(model):
    assert shortlists.approximate_matches(
        model.users.limit(0), model.items, 3
    ).isEmpty()
    assert shortlists.approximate_matches(
        model.users, model.items.limit(0), 3
    ).isEmpty()
