"""Validate trained models by their loss and holdout metrics, since they have no single expected output."""

import numpy as np
import pandas as pd
import pytest

from shelfrank.plans import jobs, training
from shelfrank.plans.inputs_sql import (
    CLICK_PAIRS,
    HOLDOUT,
    PREFERENCE_PAIRS,
    PURCHASES,
    RATINGS,
)
from tests.brute_force import Matrix, implicit_loss, refit_implicit
from tests.support import select

SPLIT_HASH_SQL = "md5('0:' || id_cliente || ':' || cod_interno)"
PREFERENCES_SQL = f"WITH {PREFERENCE_PAIRS} FROM pairs"
CLICKS_SQL = f"WITH {CLICK_PAIRS} FROM click_pairs"
RATING_PAIRS_SQL = f"""
    WITH {RATINGS}
    SELECT id_cliente, cod_interno, sum(preferencia) AS weight, {SPLIT_HASH_SQL} >= 'cccccccd' AS is_test
    FROM ratings GROUP BY ALL"""
SPLIT_RATINGS_SQL = f"""
    WITH {RATINGS}
    SELECT *, row_number() OVER (ORDER BY {SPLIT_HASH_SQL}, preferencia)
                  <= (3 * count(*) OVER () + 9) // 10 AS is_test
    FROM ratings"""


def sides(factors_df) -> list[pd.DataFrame]:
    rows = factors_df.toPandas().set_index("entity_id").sort_index()
    return [rows[rows.side == side] for side in ("customer", "product")]


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def assert_ranked(
    rankings: pd.DataFrame, group_col: str, candidate_col: str, score_col: str = "score"
) -> None:
    ordered = rankings.sort_values([group_col, "rank"])
    assert (ordered["rank"] == ordered.groupby(group_col).cumcount() + 1).all()
    assert (ordered.groupby(group_col)[score_col].diff().fillna(0) <= 1e-9).all()
    assert np.isfinite(ordered[score_col]).all()
    assert not ordered.duplicated([group_col, candidate_col]).any()


def assert_unseen_and_related(recs: pd.DataFrame, pairs: pd.DataFrame, k: int) -> None:
    """Assert that top-k lists are complete, exclude seen items and favour items co-occurring with seen ones."""
    user_col, item_col = pairs.columns[:2]
    assert_ranked(recs, user_col, item_col)
    matrix = Matrix(pairs)
    seen = matrix.values > 0
    recommended = matrix.mask(recs[user_col], recs[item_col])
    assert not (seen & recommended).any()
    assert (recommended.sum(axis=1) == np.minimum(k, (~seen).sum(axis=1))).all()
    affinity = seen.astype("f4") @ (seen.T.astype("f4") @ seen.astype("f4"))
    beats_baseline = affinity.mean(axis=1, where=recommended) > affinity.mean(
        axis=1, where=~seen
    )
    assert beats_baseline.mean() >= 2 / 3


def compute_expected_random_hits(
    train: pd.DataFrame, targets: pd.DataFrame, k: int
) -> float:
    """Return the expected hit count when each user gets k random unseen items from the training set."""
    user_col, item_col = train.columns[:2]
    unseen_counts = train[item_col].nunique() - train.groupby(user_col).size()
    warm_target_counts = (
        targets[targets[item_col].isin(train[item_col])].groupby(user_col).size()
    )
    return float((warm_target_counts * np.minimum(k / unseen_counts, 1)).sum())


@pytest.mark.parametrize(
    ("query", "sql", "factors", "confidence", "penalty"),
    [
        (
            training.fit_implicit_factors,
            RATING_PAIRS_SQL,
            150,
            lambda w: 1 + w,
            lambda n: 0.1 * n,
        ),
        (
            training.fit_confidence_factors,
            PREFERENCES_SQL,
            50,
            lambda w: 40 * w,
            np.ones_like,
        ),
    ],
    ids=["implicit", "confidence"],
)
def test_implicit_models_converge_near_loss_minimum(
    spark, shop_dir, query, sql, factors, confidence, penalty
):
    matrix = Matrix(select(shop_dir, sql))
    customers, products = sides(query(spark, shop_dir))
    observed = matrix.values > 0
    assert list(customers.index) == list(matrix.users) and list(products.index) == list(
        matrix.items
    )
    assert list(customers.pairs) == list(observed.sum(axis=1))
    assert list(products.pairs) == list(observed.sum(axis=0))

    x, y = (np.stack(side.features).astype(float) for side in (customers, products))
    c = np.where(observed, confidence(matrix.values), 1)
    user_penalty = penalty(observed.sum(axis=1))
    item_penalty = penalty(observed.sum(axis=0))

    def loss(user_factors, item_factors):
        return implicit_loss(
            user_factors, item_factors, observed, c, user_penalty, item_penalty
        )

    assert x.shape[1] == y.shape[1] == factors
    assert loss(x, y) < 0.95 * loss(0 * x, 0 * y)
    assert loss(refit_implicit(y, observed, c, user_penalty), y) > 0.95 * loss(x, y)
    assert loss(x, refit_implicit(x, observed.T, c.T, item_penalty)) > 0.9999 * loss(
        x, y
    )


@pytest.mark.parametrize(
    ("query", "factors"),
    [(training.fit_biased_factors, 100), (training.fit_svdpp_factors, 20)],
)
def test_rating_models_beat_mean_baseline_on_holdout(spark, shop_dir, query, factors):
    ratings = select(shop_dir, SPLIT_RATINGS_SQL)
    train = ratings[~ratings.is_test]
    test = ratings[ratings.is_test]
    customers, products = sides(query(spark, shop_dir))
    mean = train.preferencia.mean()
    assert customers.ratings.to_dict() == train.groupby("id_cliente").size().to_dict()
    assert products.ratings.to_dict() == train.groupby("cod_interno").size().to_dict()
    assert np.allclose(customers.global_mean, mean, rtol=1e-10)

    def stack_vectors(side: pd.DataFrame, column: str) -> pd.DataFrame:
        return pd.DataFrame(np.stack(side[column]), index=side.index)

    p = stack_vectors(customers, "features")
    q = stack_vectors(products, "features")
    if "implied" in products:
        assert customers.implied.isna().all() and stack_vectors(
            products, "implied"
        ).any(axis=None)
        rated = train.drop_duplicates(["id_cliente", "cod_interno"])
        implicit_factors = (
            stack_vectors(products, "implied")
            .loc[rated.cod_interno]
            .groupby(rated.id_cliente.values)
        )
        p += implicit_factors.sum().div(np.sqrt(implicit_factors.size()), axis=0)

    def lookup(table, ids) -> np.ndarray:
        return table.reindex(ids, fill_value=0).to_numpy()

    baseline = (
        mean
        + lookup(customers.bias, test.id_cliente)
        + lookup(products.bias, test.cod_interno)
    )
    predictions = baseline + (
        lookup(p, test.id_cliente) * lookup(q, test.cod_interno)
    ).sum(axis=1)
    assert p.shape[1] == q.shape[1] == factors
    assert rmse(predictions.clip(0.1, 1) - test.preferencia) < 0.95 * rmse(
        mean - test.preferencia
    )
    assert rmse(predictions - test.preferencia) < rmse(baseline - test.preferencia)


def load_product_factors(data_dir: str) -> pd.Series:
    return (
        select(data_dir, "FROM product_factors")
        .set_index("cod_interno")
        .features.sort_index()
    )


def test_new_customer_fold_in_matches_exact_solution(spark, data_dir):
    item_factors = load_product_factors(data_dir)
    new_customer_filter = "SEMI JOIN product_factors USING (cod_interno) ANTI JOIN customer_factors USING (id_cliente)"
    matrix = Matrix(
        select(data_dir, f"{PREFERENCES_SQL} {new_customer_filter}"),
        items=item_factors.index,
    )
    observed = matrix.values > 0
    confidence = np.where(observed, 40 * matrix.values, 1)
    penalty = np.full(len(observed), 0.1)
    expected = refit_implicit(
        np.stack(item_factors).astype(float), observed, confidence, penalty
    )

    rows = training.fold_in_new_customers(spark, data_dir).toPandas()
    loadings = rows.pivot(index="id_cliente", columns="factor", values="loading")
    assert list(loadings.index) == list(matrix.users) and list(loadings) == list(
        range(1, 17)
    )
    assert np.allclose(loadings, expected, rtol=1e-9, atol=1e-11)


def test_warm_start_matches_five_exact_als_iterations(spark, data_dir):
    known_products_sql = (
        f"{PREFERENCES_SQL} SEMI JOIN product_factors USING (cod_interno)"
    )
    matrix = Matrix(select(data_dir, known_products_sql))
    observed = matrix.values > 0
    confidence = np.where(observed, 40 * matrix.values, 1)
    item_factors = np.stack(load_product_factors(data_dir)[matrix.items]).astype(float)
    for _ in range(5):
        user_factors = refit_implicit(
            item_factors, observed, confidence, np.full(len(matrix.users), 0.1)
        )
        item_factors = refit_implicit(
            user_factors, observed.T, confidence.T, np.full(len(matrix.items), 0.1)
        )

    rows = training.resume_factor_training(spark, data_dir).toPandas()
    loadings = rows.pivot(index="cod_interno", columns="factor", values="loading")
    assert list(loadings.index) == list(matrix.items)
    assert np.allclose(loadings, item_factors, rtol=1e-7, atol=1e-9)


def test_implicit_predictions_cover_warm_test_pairs_and_beat_zero_baseline(
    spark, shop_dir
):
    pairs = select(shop_dir, RATING_PAIRS_SQL)
    train = pairs[~pairs.is_test]
    test = pairs[pairs.is_test]
    warm_pairs = test[
        test.id_cliente.isin(train.id_cliente)
        & test.cod_interno.isin(train.cod_interno)
    ]
    result = training.implicit_test_predictions(spark, shop_dir).toPandas()
    joined = result.merge(warm_pairs, on=["id_cliente", "cod_interno"], validate="1:1")
    assert len(joined) == len(result) == len(warm_pairs) and np.allclose(
        joined.weight_x, joined.weight_y
    )
    assert np.allclose(result.test_rmse, rmse(result.prediction - result.weight))
    assert result.test_rmse[0] < rmse(result.weight)


def test_purchase_recommendations_are_unseen_related_and_have_descriptions(
    spark, shop_dir
):
    purchases = select(
        shop_dir,
        f"WITH {PURCHASES} SELECT customerid, stockcode, bought FROM purchases",
    )
    recs = jobs.purchase_recommender_job(spark, shop_dir).toPandas()
    assert_unseen_and_related(recs, purchases, 5)
    descriptions_sql = "SELECT stockcode, min(description) FROM invoice_lines WHERE customerid NOTNULL GROUP BY 1"
    descriptions = set(zip(recs.stockcode, recs.description))
    assert descriptions <= set(
        select(shop_dir, descriptions_sql).itertuples(index=False, name=None)
    )


def test_click_recommendations_are_unseen_and_related(spark, shop_dir):
    recs = jobs.event_recommender_job(spark, shop_dir).toPandas()
    assert_unseen_and_related(recs, select(shop_dir, CLICKS_SQL), 10)


def test_similar_items_share_more_visitors_than_random_items(spark, shop_dir):
    matrix = Matrix(select(shop_dir, CLICKS_SQL))
    neighbours = jobs.event_similar_items(spark, shop_dir).toPandas()
    assert_ranked(neighbours, "itemid", "neighbour", "cosine")
    top_ranked = neighbours[neighbours["rank"] == 1]
    others = neighbours[neighbours["rank"] > 1]
    assert len(neighbours) == 3 * len(matrix.items)
    assert (top_ranked.itemid == top_ranked.neighbour).all() and (
        top_ranked.cosine == 1
    ).all()

    seen = (matrix.values > 0).astype("f4")
    cooccurrence = seen.T @ seen
    jaccard = cooccurrence / (
        np.add.outer(cooccurrence.diagonal(), cooccurrence.diagonal()) - cooccurrence
    )
    neighbour_jaccard = jaccard[
        matrix.items.get_indexer(others.itemid),
        matrix.items.get_indexer(others.neighbour),
    ]
    assert (
        neighbour_jaccard.mean()
        >= 1.25 * jaccard[~np.eye(len(jaccard), dtype=bool)].mean()
    )


def test_backtest_counts_clicks_after_cutoff_and_beats_random_baseline(spark, shop_dir):
    targets_sql = f"""
        WITH {CLICK_PAIRS}
        SELECT DISTINCT visitorid, itemid FROM clicks
        SEMI JOIN click_pairs v USING (visitorid) SEMI JOIN click_pairs i USING (itemid)
        ANTI JOIN click_pairs p USING (visitorid, itemid)
        WHERE event_date > DATE '2015-05-18'"""
    train = select(shop_dir, CLICKS_SQL)
    targets = select(shop_dir, targets_sql)
    [report] = jobs.event_model_backtest(spark, shop_dir).collect()

    popularity = train.groupby("itemid").weight.sum()
    popular_items = popularity.sort_values(ascending=False, kind="stable").index
    seen = train.groupby("visitorid").itemid.agg(set)
    popularity_hits = sum(
        len(
            set(popular_items[~popular_items.isin(seen[visitor])][:10])
            & set(target_items)
        )
        for visitor, target_items in targets.groupby("visitorid").itemid
    )
    assert report.visitors == targets.visitorid.nunique()
    assert report.possible == targets.groupby("visitorid").size().clip(upper=10).sum()
    assert report.popularity_hits == popularity_hits
    assert (
        3 * compute_expected_random_hits(train, targets, 10)
        <= report.model_hits
        <= report.possible
    )


@pytest.fixture(scope="module")
def holdout(shop_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    pairs = select(shop_dir, f"WITH {HOLDOUT} FROM holdout")
    return pairs[~pairs.is_hidden], pairs[pairs.is_hidden]


def count_capped_pairs(pairs: pd.DataFrame, train: pd.DataFrame) -> int:
    known_customer_pairs = pairs[pairs.id_cliente.isin(train.id_cliente)]
    return known_customer_pairs.groupby("id_cliente").size().clip(upper=5).sum()


def test_masked_precision_beats_random_baseline(spark, shop_dir, holdout):
    train, test = holdout
    [report] = jobs.masked_precision_job(spark, shop_dir).collect()
    assert (report.train_pairs, report.hidden_pairs) == (len(train), len(test))
    assert report.possible_hidden == count_capped_pairs(test, train)
    assert report.possible_full == count_capped_pairs(pd.concat(holdout), train)
    assert (
        2 * compute_expected_random_hits(train, test, 5)
        <= report.hits
        <= report.possible_hidden
    )
    assert report.precision_hidden == report.hits / report.possible_hidden
    assert report.precision_full == report.hits / report.possible_full


def test_precision_tuning_selects_trial_with_most_hits(spark, shop_dir, holdout):
    train, test = holdout
    trials = jobs.tune_confidence_by_precision(spark, shop_dir).toPandas()
    ranked = trials.sort_values(
        ["hits", "factors", "regularisation"], ascending=[False, True, True]
    )
    assert set(zip(trials.factors, trials.regularisation)) == {
        (20, 0.1),
        (20, 1),
        (50, 0.1),
        (50, 1),
    }
    assert list(ranked.is_best) == [True, False, False, False]
    assert (trials.possible == count_capped_pairs(test, train)).all()
    assert trials.hits.max() >= 2 * compute_expected_random_hits(train, test, 5)


def test_masked_auc_beats_random_baseline_and_popularity_auc_is_exact(
    spark, shop_dir, holdout
):
    train, test = holdout
    matrix = Matrix(pd.concat(holdout))
    popularity = matrix.values.sum(axis=0)
    positives = matrix.mask(test.id_cliente, test.cod_interno)
    aucs = [
        (
            np.sign(
                np.subtract.outer(popularity[positive], popularity[negative])
            ).mean()
            + 1
        )
        / 2
        for positive, negative in zip(positives, matrix.values == 0)
        if positive.any() and negative.any()
    ]
    [report] = jobs.masked_auc_job(spark, shop_dir).collect()
    assert report.customers == len(aucs)
    assert report.popularity_auc == round(float(np.mean(aucs)), 3)
    assert report.model_auc > 0.65


def test_requests_are_served_only_for_ids_in_training_set(spark, shop_dir):
    matrix = Matrix(select(shop_dir, PREFERENCES_SQL))
    requests = select(shop_dir, "FROM serving_requests")
    responses = jobs.request_answering_job(spark, shop_dir).toPandas()
    customers, products = (
        responses[responses.kind == kind] for kind in ("customer", "product")
    )
    for recs, requested_ids, train_ids in (
        (customers, requests.id_cliente, matrix.users),
        (products, requests.cod_interno, matrix.items),
    ):
        assert_ranked(recs, "subject_id", "cod_interno")
        expected = dict.fromkeys(set(requested_ids.dropna()) & set(train_ids), 5)
        assert recs.groupby("subject_id").size().to_dict() == expected

    top_ranked = products[products["rank"] == 1]
    assert (top_ranked.subject_id == top_ranked.cod_interno).all() and (
        top_ranked.score == 1
    ).all()
    recommended = matrix.mask(customers.subject_id, customers.cod_interno)
    purchased = matrix.values > 0
    assert (
        purchased[recommended].mean() >= 3 * purchased[recommended.any(axis=1)].mean()
    )


def test_implicit_recommender_ranks_for_customers_and_products(spark, shop_dir):
    pairs = select(shop_dir, RATING_PAIRS_SQL)
    matrix = Matrix(pairs[~pairs.is_test])
    result = jobs.implicit_recommender_job(spark, shop_dir).toPandas()
    customers, products = (
        result[result.side == side] for side in ("customer", "product")
    )
    assert (len(customers), len(products)) == (
        10 * len(matrix.users),
        10 * len(matrix.items),
    )
    for recs, recommended in (
        (customers, matrix.mask(customers.owner_id, customers.listed_id)),
        (products, matrix.mask(products.listed_id, products.owner_id)),
    ):
        assert_ranked(recs, "owner_id", "listed_id")
        assert (matrix.values > 0)[recommended].mean() >= 3 * (matrix.values > 0).mean()
    assert result.test_rmse.nunique() == 1
    assert result.test_rmse[0] < rmse(pairs.weight[pairs.is_test])


def test_rating_top_n_ranks_test_products_per_customer(spark, shop_dir):
    ratings = select(shop_dir, SPLIT_RATINGS_SQL)
    test = ratings[ratings.is_test]
    products_by_customer = test.groupby("id_cliente").cod_interno.agg(list)
    rows = jobs.rating_top_n_job(spark, shop_dir).collect()
    assert sorted(row.id_cliente for row in rows) == list(products_by_customer.index)
    for row in rows:
        rated_products = products_by_customer[row.id_cliente]
        sort_keys = [
            (-prediction, product)
            for prediction, product in zip(row.estimates, row.products)
        ]
        assert row.test_ratings == len(rated_products) and set(row.products) <= set(
            rated_products
        )
        assert row.listed == len(set(row.products)) == min(10, len(set(rated_products)))
        assert (
            sort_keys == sorted(sort_keys)
            and 0.1 <= min(row.estimates) <= max(row.estimates) <= 1
        )
    assert rows[0].test_rmse < 0.95 * rmse(
        test.preferencia - ratings.preferencia[~ratings.is_test].mean()
    )


def test_every_fold_beats_training_mean_baseline(spark, shop_dir):
    ratings = select(
        shop_dir,
        f"WITH {RATINGS} SELECT *, ('0x' || {SPLIT_HASH_SQL}[:8])::BIGINT % 5 AS fold FROM ratings",
    )
    rows = jobs.rating_cross_validation(spark, shop_dir).collect()
    assert sorted(row.fold for row in rows) == [0, 1, 2, 3, 4]
    for row in rows:
        in_fold = ratings.fold == row.fold
        train = ratings.preferencia[~in_fold]
        test = ratings.preferencia[in_fold]
        assert (row.train_ratings, row.test_ratings) == (len(train), len(test))
        assert row.baseline_rmse == pytest.approx(rmse(test - train.mean()), rel=1e-9)
        assert row.mae <= row.rmse < row.baseline_rmse


def test_factor_models_beat_bias_only_baseline(spark, shop_dir):
    ratings = select(shop_dir, SPLIT_RATINGS_SQL)
    errors = jobs.rating_model_comparison(spark, shop_dir).toPandas().set_index("model")
    assert (errors.ratings == ratings.is_test.sum()).all() and (
        errors.mae <= errors.rmse
    ).all()
    assert (
        errors.rmse[["biased_factors", "svdpp"]].max()
        < errors.rmse["biases"]
        < ratings.preferencia.std()
    )
    assert errors.rmse["svdpp"] != pytest.approx(
        errors.rmse["biased_factors"], rel=1e-4
    )


def test_implicit_grid_search_refits_best_model(spark, shop_dir):
    pairs = select(shop_dir, RATING_PAIRS_SQL)
    report = jobs.implicit_grid_search_job(spark, shop_dir).toPandas()
    ranked = report.sort_values(["mean_rmse", "factors", "regularisation"])
    assert (
        len(report.drop_duplicates(["factors", "regularisation"])) == len(report) == 16
    )
    assert (report.train_pairs == (~pairs.is_test).sum()).all()
    assert (
        list(ranked.is_best) == list(ranked.test_rmse.notna()) == [True] + 15 * [False]
    )
    assert ranked.test_rmse.iloc[0] < rmse(pairs.weight[pairs.is_test])


def test_rating_grid_search_best_rmse_is_below_rating_stddev(spark, shop_dir):
    ratings = select(shop_dir, f"WITH {RATINGS} FROM ratings")
    report = jobs.rating_grid_search_job(spark, shop_dir).toPandas()
    ranked = report.sort_values(["mean_rmse", "passes", "regularisation"])
    assert set(zip(report.passes, report.regularisation)) == {
        (10, 0.4),
        (10, 0.6),
        (15, 0.4),
        (15, 0.6),
    }
    assert (report.ratings == len(ratings)).all() and report.step_size.isna().all()
    assert list(ranked.is_best) == [True, False, False, False]
    assert (report.mean_mae <= report.mean_rmse).all()
    assert ranked.mean_rmse.iloc[0] < ratings.preferencia.std()
