"""Tests that read back the side outputs of jobs and validate them against the inputs."""

import numpy as np
import pandas as pd
import pytest

from shelfrank.jobs import events, models, preferences, purchases
from shelfrank.models.factors import FactorModel
from shelfrank.models.objectives import ScaledConfidence
from shelfrank.operators import baskets, explanations
from shelfrank.plans import jobs, preferences_sql, purchases_sql, serving
from shelfrank.plans.inputs_sql import HOLDOUT, PREFERENCE_PAIRS
from shelfrank.sources.tables import WEB_SHOP, WHOLESALE, table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    select,
    write_tables,
)

FAST_MODEL_CONFIG = ScaledConfidence(factors=2, iterations=1)
TRAINING_DAY_MS = 1_431_000_000_000
LATER_MS = 1_432_500_000_000


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on rows or a data directory and returns its result and an output reader."""

    def run_job(job, table: str, source: list | str, **options):
        input_dir = (
            source
            if isinstance(source, str)
            else write_tables(spark, tmp_path, **{table: source})
        )
        result = job(
            spark, table_path(input_dir, table), str(tmp_path / "output"), **options
        )
        return result, lambda name: spark.read.parquet(str(tmp_path / "output" / name))

    return run_job


def views(timestamp_ms: int, *pairs: tuple) -> list[tuple]:
    return [
        (timestamp_ms, visitor, "view", item, None, None) for visitor, item in pairs
    ]


def test_purchases_with_non_numeric_stock_codes_are_quarantined(run):
    lines = [
        (None, code, None, n, None, None, 7, None)
        for code, n in (("12", 1), ("SHIP", 2), ("1A", 0), ("B", -1))
    ]
    _, read_output = run(purchases.stock_number_matrix, "invoice_lines", lines)
    assert rows_of(read_output("quarantine")) == [(7, "1A", 1), (7, "SHIP", 2)]


def test_counts_events_by_outcome(run):
    rows = views(TRAINING_DAY_MS, (1, 1), (1, 1), (2, 2), (None, 1), (1, None)) + views(
        LATER_MS, (1, 2)
    )
    rows += [(TRAINING_DAY_MS, 1, "View", 1, None, None)]
    _, read_output = run(
        events.event_recommender, "visitor_events", rows, objective=FAST_MODEL_CONFIG
    )
    assert dict(rows_of(read_output("event_counts"))) == {
        "kept": 3,
        "missing_id": 2,
        "outside_dates": 1,
        "unknown_name": 1,
    }


def test_backtest_saves_evaluated_recommendations(run):
    rows = views(TRAINING_DAY_MS, (1, 1), (2, 2), (3, 2), (3, 3)) + views(
        LATER_MS, (1, 3), (1, 1), (9, 1)
    )
    report_df, read_output = run(
        events.event_backtest,
        "visitor_events",
        rows,
        objective=FAST_MODEL_CONFIG,
        top=2,
    )
    assert rows_of(read_output("targets")) == [(1, 3)] and rows_of(report_df) == [
        (1, 1, 1, 1)
    ]
    assert rows_of(
        read_output("popularity_lists").select("visitorid", "rank", "itemid")
    ) == [(1, 1, 2), (1, 2, 3)]
    assert rows_of(read_output("model_lists").select("visitorid", "itemid")) == [
        (1, 2),
        (1, 3),
    ]


def test_masked_auc_saves_holdout_split(run, odd_dir):
    _, read_output = run(
        preferences.masked_auc,
        "customer_preferences",
        odd_dir,
        objective=FAST_MODEL_CONFIG,
    )
    assert_matches_sql(
        read_output("altered_customers"), odd_dir, preferences_sql.ALTERED_CUSTOMERS
    )
    train_sql = f"WITH {HOLDOUT} SELECT id_cliente, cod_interno, weight AS preferencia FROM holdout WHERE NOT is_hidden"
    assert_matches_sql(read_output("training_pairs"), odd_dir, train_sql)


def test_grid_search_saves_model_with_best_hyperparameters(
    spark, run, odd_dir, tmp_path
):
    param_grid = {"factors": (1, 4), "regularisation": (1.0,), "iterations": 1}
    report_df, read_output = run(
        preferences.precision_search, "customer_preferences", odd_dir, **param_grid
    )
    [best_row] = report_df.where("is_best").collect()
    assert best_row.hits == max(row.hits for row in report_df.collect())
    assert (
        FactorModel.load(spark, str(tmp_path / "output/model")).factors
        == best_row.factors
    )
    assert rows_of(read_output("model/items")) == rows_of(
        read_output(f"models/factors-{best_row.factors}_*/items")
    )


def test_reports_requested_ids_missing_from_model(spark, run, tmp_path):
    request_rows = [(0, None, 1, 8), (1, None, 9, 5), (2, None, 9, None)]
    requests_path = table_path(
        write_tables(spark, tmp_path, serving_requests=request_rows), "serving_requests"
    )
    rows = [(1, 5, 1.0), (2, 6, 1.0), (9, 8, -1.0)]
    _, read_output = run(
        preferences.request_answering,
        "customer_preferences",
        rows,
        requests=requests_path,
        objective=FAST_MODEL_CONFIG,
    )
    assert rows_of(read_output("unknown_ids")) == [("customer", 9), ("product", 8)]


def test_generates_recommendations_from_log_files_end_to_end(spark, tmp_path):
    source = tmp_path / "logs"
    output = tmp_path / "output"
    source.mkdir()
    clicks = ["1,view,5,", "1,transaction,5,1", "2,addtocart,6,", "2,view,7,", "3,view"]
    (source / "log.csv").write_text(
        "\n".join(["header", *(f"{TRAINING_DAY_MS},{click}" for click in clicks)])
    )
    recs_df = events.event_file_recommender(
        spark, str(source), str(output), objective=FAST_MODEL_CONFIG
    )
    assert recs_df.columns == ["visitorid", "rank", "itemid", "score", "visitor_weight"]
    assert rows_of(recs_df.drop("rank", "score")) == [(1, 6, 4), (1, 7, 4), (2, 5, 3)]
    assert rows_of(spark.read.parquet(str(output / "quarantine"))) == [
        ("log.csv", f"{TRAINING_DAY_MS},3,view")
    ]
    assert rows_of(spark.read.parquet(str(output / "interactions"))) == [
        (1, 5, 4),
        (2, 6, 2),
        (2, 7, 1),
    ]
    scored_df = FactorModel.load(spark, str(output / "model")).predict_known(
        WEB_SHOP.adopt(recs_df)
    )
    assert_same_rows(
        rows_of(scored_df.select("score")), rows_of(scored_df.select("prediction"))
    )


def test_item_neighbours_share_buyers_have_descriptions_and_model_is_queryable(
    spark, run, shop_dir, tmp_path
):
    similar_df, read_output = run(
        purchases.purchase_neighbours, "invoice_lines", shop_dir
    )
    similar_df = similar_df.toPandas()
    purchases_df = read_output("purchases").toPandas()
    matrix = pd.crosstab(purchases_df.stockcode, purchases_df.customerid).astype(float)
    shared_buyers = matrix.to_numpy() @ matrix.to_numpy().T
    jaccard = shared_buyers / (
        np.add.outer(np.diag(shared_buyers), np.diag(shared_buyers)) - shared_buyers
    )
    self_df = similar_df[similar_df["rank"] == 1]
    others_df = similar_df[similar_df["rank"] > 1]
    assert (
        len(similar_df) == 5 * len(matrix)
        and (self_df.neighbour == self_df.stockcode).all()
        and (self_df.cosine == 1).all()
    )
    neighbour_jaccard = jaccard[
        matrix.index.get_indexer(others_df.stockcode),
        matrix.index.get_indexer(others_df.neighbour),
    ]
    assert (
        neighbour_jaccard.mean() >= 4 * jaccard[~np.eye(len(matrix), dtype=bool)].mean()
    )
    description_sql = "SELECT stockcode, min(description) AS d FROM invoice_lines WHERE customerid IS NOT NULL GROUP BY 1"
    descriptions = select(shop_dir, description_sql)
    descriptions = descriptions.set_index("stockcode").d.fillna("none")
    assert list(similar_df.description.fillna("none")) == list(
        descriptions[similar_df.stockcode]
    )
    assert list(similar_df.neighbour_description.fillna("none")) == list(
        descriptions[similar_df.neighbour]
    )

    model_path, pairs_path = (
        str(tmp_path / "output" / name) for name in ("model", "purchases")
    )
    responses_df = models.ask_model(
        spark,
        model_path,
        str(tmp_path / "asked"),
        requests=pairs_path,
        columns=WHOLESALE,
        top=2,
    )
    assert rows_of(responses_df.groupBy("kind", "status").count()) == [
        ("customer", "ok", 2 * matrix.shape[1]),
        ("product", "ok", 2 * matrix.shape[0]),
    ]


def test_bought_together_matches_sql_self_join(spark, data_dir, monkeypatch):
    monkeypatch.setattr(baskets, "PART_ITEMS", 20)
    assert_matches_sql(
        jobs.bought_together_job(spark, data_dir),
        data_dir,
        purchases_sql.BOUGHT_TOGETHER,
    )


def test_explanations_match_dense_numpy_reference(spark, data_dir, monkeypatch):
    monkeypatch.setattr(explanations, "SLICE_PAIRS", 30)
    products_df = select(data_dir, "FROM product_factors ORDER BY 1")
    ids = products_df.cod_interno.to_numpy()
    factors = np.stack(products_df.features).astype(float)
    pairs_sql = f"WITH {PREFERENCE_PAIRS} FROM pairs SEMI JOIN product_factors USING (cod_interno) ORDER BY 2"
    pairs_df = select(data_dir, pairs_sql)
    expected = []
    for customer, history_df in pairs_df.groupby("id_cliente"):
        seen_idx = np.searchsorted(ids, history_df.cod_interno)
        confidence = np.ones(len(ids))
        confidence[seen_idx] = 40 * history_df.weight
        normal_matrix = (factors.T * confidence) @ factors + 0.1 * np.eye(16)
        contributions = factors @ np.linalg.solve(
            normal_matrix, factors[seen_idx].T * confidence[seen_idx]
        )
        unseen_idx = np.setdiff1d(np.arange(len(ids)), seen_idx)
        for rank, item in enumerate(
            unseen_idx[
                np.argsort(
                    -contributions[unseen_idx].sum(axis=1).round(9), kind="stable"
                )[:5]
            ],
            1,
        ):
            top_idx = contributions[item].round(9).argmax()
            expected.append(
                (
                    customer,
                    rank,
                    ids[item],
                    contributions[item].sum(),
                    ids[seen_idx[top_idx]],
                    contributions[item, top_idx],
                )
            )
    actual_df = (
        serving.explain_recommendations(spark, data_dir)
        .orderBy("id_cliente", "rank")
        .toPandas()
    )
    pd.testing.assert_frame_equal(
        actual_df,
        pd.DataFrame(expected, columns=actual_df.columns),
        check_dtype=False,
        rtol=1e-8,
    )
