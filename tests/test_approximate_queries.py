"""Check the error bounds of approximate queries and random sampling against exact results."""

import math

import numpy as np
import pandas as pd
import pytest

from shelfrank.plans import clicks, evaluation, preferences, serving
from shelfrank.plans.evaluation_sql import CUSTOMER_AUC
from shelfrank.plans.inputs_sql import CLICKS, PREFERENCE_PAIRS, RATINGS
from tests.support import assert_same_rows, connect_duckdb, rows_of, select


def vectors(data_dir: str, table: str) -> tuple[pd.Index, np.ndarray]:
    factors_df = select(data_dir, f"FROM {table} ORDER BY 1")
    return pd.Index(factors_df.iloc[:, 0]), np.stack(factors_df.features).astype(float)


def test_approx_daily_distinct_counts_are_within_five_percent(spark, data_dir):
    events_df = select(
        data_dir, f"WITH {CLICKS} FROM clicks WHERE event_date IS NOT NULL"
    )
    event_dates = events_df.event_date.dt.date
    rows = clicks.approx_daily_sparsity(spark, data_dir).collect()
    assert sorted(row.event_date for row in rows) == sorted(set(event_dates))
    for row in rows:
        cumulative_df = events_df.loc[
            event_dates <= row.event_date, ["visitorid", "itemid"]
        ]
        exact_counts = [*cumulative_df.nunique(), len(cumulative_df.drop_duplicates())]
        assert row.events == len(cumulative_df)
        assert [row.visitors, row.item_count, row.pairs] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )
        num_cells = row.visitors * row.item_count
        assert row.sparsity_pct == pytest.approx(100 * (1 - row.pairs / num_cells))


def test_heavy_hitters_include_frequent_ids_and_exclude_rare_ids(spark, data_dir):
    events_df = select(data_dir, "FROM visitor_events")
    result_df = (
        clicks.approx_heavy_hitters(spark, data_dir).toPandas().set_index("entity_id")
    )
    for side, column in (("visitor", "visitorid"), ("item", "itemid")):
        counts = events_df[column].value_counts()
        reported_df = result_df[result_df.side == side]
        total = counts.sum()
        assert (reported_df.total_rows == total).all()
        assert set(counts.index[counts >= 0.002 * total]) <= set(reported_df.index)
        assert (counts[reported_df.index] >= 0.001 * total).all()
        assert (
            abs(counts[reported_df.index] - reported_df.estimated_rows) <= 0.001 * total
        ).all()


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    pairs_df = select(
        data_dir,
        f"WITH {CLICKS} SELECT visitorid, itemid, sum(weight) AS w FROM clicks GROUP BY ALL",
    )
    measures = {
        "pair_weight": pairs_df.w,
        "items_per_visitor": pairs_df.visitorid.value_counts(),
        "visitors_per_item": pairs_df.itemid.value_counts(),
    }
    rows = rows_of(clicks.approx_activity_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (m, p) for m in sorted(measures) for p in (25, 50, 75, 90, 99)
    ]
    for measure, percentile, population, estimate in rows:
        values = np.sort(measures[measure])
        rank_error = np.abs(
            np.arange(1, len(values) + 1) - len(values) * percentile / 100
        )
        assert population == len(values)
        assert estimate in values[rank_error <= 0.005 * population + 1]


def test_approx_recommendations_have_full_length_exact_scores_and_high_recall(
    spark, data_dir
):
    customers, customer_factors = vectors(data_dir, "customer_factors")
    products, product_factors = vectors(data_dir, "product_factors")
    seen_df = select(data_dir, f"WITH {PREFERENCE_PAIRS} FROM pairs")
    seen_df = seen_df[
        seen_df.id_cliente.isin(customers) & seen_df.cod_interno.isin(products)
    ]
    scores = customer_factors @ product_factors.T
    scores[
        customers.get_indexer(seen_df.id_cliente),
        products.get_indexer(seen_df.cod_interno),
    ] = -np.inf

    recs_df = serving.approx_recommend_unseen(spark, data_dir).toPandas()
    recs_df = recs_df.sort_values(
        ["id_cliente", "score", "cod_interno"], ascending=[True, False, True]
    )
    row_idx = customers.get_indexer(recs_df.id_cliente)
    col_idx = products.get_indexer(recs_df.cod_interno)
    expected_lengths = np.minimum(10, np.isfinite(scores).sum(axis=1))
    assert (np.bincount(row_idx, minlength=len(customers)) == expected_lengths).all()
    assert (recs_df["rank"] == recs_df.groupby("id_cliente").cumcount() + 1).all()
    assert not recs_df.duplicated(["id_cliente", "cod_interno"]).any()
    assert (recs_df.score == scores[row_idx, col_idx]).all()
    assert (
        recs_df.score >= np.partition(scores, -10, axis=1)[row_idx, -10]
    ).mean() >= 0.9


def test_approx_nearest_neighbours_are_within_cosine_tolerance(spark, data_dir):
    customers, factors = vectors(data_dir, "customer_factors")
    customers, factors = customers[factors.any(axis=1)], factors[factors.any(axis=1)]
    unit_vectors = factors / np.linalg.norm(factors, axis=1, keepdims=True)
    negated_top_cosines = np.concatenate(
        [
            np.sort(np.partition(-batch @ unit_vectors.T, 6, axis=1)[:, :6], axis=1)
            for batch in np.array_split(unit_vectors, 50)
        ]
    )

    result_df = serving.approx_similar_customers(spark, data_dir).toPandas()
    row_idx = customers.get_indexer(result_df.id_cliente)
    neighbour_idx = customers.get_indexer(result_df.neighbour)
    assert sorted(zip(row_idx, result_df["rank"])) == [
        (c, r) for c in range(len(customers)) for r in range(1, 6)
    ]
    assert (row_idx != neighbour_idx).all() and len(
        set(zip(row_idx, neighbour_idx))
    ) == len(result_df)
    assert np.allclose(
        result_df.cosine,
        (unit_vectors[row_idx] * unit_vectors[neighbour_idx]).sum(axis=1),
    )
    assert (
        result_df.cosine >= -negated_top_cosines[row_idx, result_df["rank"]] - 0.02
    ).mean() >= 0.9


def test_sampled_auc_is_within_tolerance_and_deterministic(spark, data_dir):
    exact_df = (
        select(data_dir, CUSTOMER_AUC).dropna().set_index("id_cliente").sort_index()
    )
    first_df, second_df = (
        evaluation.approx_customer_auc(spark, data_dir)
        .toPandas()
        .set_index("id_cliente")
        .sort_index()
        for _ in range(2)
    )
    assert first_df.equals(second_df)
    assert first_df[["positives", "negatives"]].equals(
        exact_df[["positives", "negatives"]]
    )
    assert first_df.auc.between(0, 1).all()
    assert (abs(first_df.auc - exact_df.auc) <= 0.05).mean() >= 0.95
    assert abs(first_df.auc.mean() - exact_df.auc.mean()) <= 0.01


def collect_validated_split(query, spark, data_dir) -> pd.DataFrame:
    """Collect a split and assert that it contains exactly the valid ratings."""
    split_df = query(spark, data_dir).toPandas()
    expected = connect_duckdb(data_dir).sql(f"WITH {RATINGS} FROM ratings").fetchall()
    assert_same_rows(
        list(split_df.iloc[:, :3].itertuples(index=False, name=None)), expected
    )
    return split_df


def assert_split_is_unbiased(split_df: pd.DataFrame, test_fraction: float) -> None:
    for column in ("id_cliente", "cod_interno", "preferencia"):
        for _, bucket in split_df.is_test.groupby(
            split_df[column].rank(method="min", pct=True).round(1)
        ):
            assert abs(bucket.sum() - test_fraction * len(bucket)) <= 2 * math.sqrt(
                len(bucket)
            )


def test_random_split_holds_out_about_twenty_percent(spark, data_dir):
    split_df = collect_validated_split(preferences.random_split, spark, data_dir)
    assert abs(split_df.is_test.sum() - 0.2 * len(split_df)) <= 2 * math.sqrt(
        len(split_df)
    )
    assert_split_is_unbiased(split_df, 0.2)


def test_exact_split_holds_out_thirty_percent(spark, data_dir):
    split_df = collect_validated_split(preferences.exact_split, spark, data_dir)
    assert split_df.is_test.sum() == (3 * len(split_df) + 9) // 10
    assert_split_is_unbiased(split_df, 0.3)


def test_folds_are_balanced_and_independent(spark, data_dir):
    folds_df = collect_validated_split(preferences.kfold_assign, spark, data_dir)
    three_fold_ids = folds_df.fold_of_three
    five_fold_ids = folds_df.fold_of_five
    for fold_ids, num_folds in (
        (three_fold_ids, 3),
        (five_fold_ids, 5),
        (5 * three_fold_ids + five_fold_ids, 15),
    ):
        expected_sizes = [len(fold_ids) / num_folds] * num_folds
        assert list(np.bincount(fold_ids)) == pytest.approx(
            expected_sizes, abs=2 * math.sqrt(len(fold_ids))
        )
