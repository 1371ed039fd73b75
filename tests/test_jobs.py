"""Tests for job outputs, failure recovery and idempotent reruns."""

import json
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfrank import cli
from shelfrank.jobs import events, models, purchases, upkeep
from shelfrank.models.factors import FactorModel
from shelfrank.models.objectives import ImplicitFeedback, ScaledConfidence
from shelfrank.models.training import TrainingSet
from shelfrank.plans import upkeep_sql
from shelfrank.sources.tables import WHOLESALE, load_table, table_path
from shelfrank.storage.folders import Folder
from tests.support import assert_matches_sql, rows_of
from tests.workbook_builder import row, build_workbook


def list_outputs(directory) -> set[str]:
    return {path.name for path in directory.iterdir() if path.name[0] not in "._"}


def files(directory) -> set:
    return set(directory.rglob("*.parquet"))


def inject_publish_failure(monkeypatch, table_name: str) -> None:
    """Make the next attempt to publish ``table_name`` fail."""
    original_publish = Folder.publish_table

    def publish_or_fail(folder, *args):
        if folder.path.endswith(table_name):
            monkeypatch.setattr(Folder, "publish_table", original_publish)
            raise InterruptedError
        return original_publish(folder, *args)

    monkeypatch.setattr(Folder, "publish_table", publish_or_fail)


def test_cli_builds_encoded_matrix_from_event_files(spark, tmp_path):
    source = tmp_path / "logs"
    output = tmp_path / "output"
    source.mkdir()
    lines = [
        "86399999,9,view,5,",
        *["86400000,20,view,5,"] * 2,
        "86400000,3,transaction,70,1",
        "x",
    ]
    (source / "log.csv").write_text("\n".join(["header", *lines]))
    cli.main(
        [
            "event-file-matrix",
            str(source),
            str(output),
            "--first=1970-1-2",
            "--last=1970-1-3",
        ]
    )
    tables = {
        name: rows_of(spark.read.parquet(str(output / name)))
        for name in list_outputs(output)
    }
    assert tables["interactions"] == [(3, 70, 0, 1, 3), (20, 5, 1, 0, 2)]
    assert tables["visitor_codes"] == [(3, 0), (20, 1)]
    assert tables["item_codes"] == [(5, 0), (70, 1)]
    assert tables["quarantine"] == [("log.csv", "x")]
    assert ("transactionid", 6, "bigint", 3, 1) in tables["profile"]


def test_interrupted_workbook_job_resumes_on_rerun(spark, tmp_path, monkeypatch):
    source = tmp_path / "workbooks"
    output = tmp_path / "output"
    source.mkdir()
    lines = [
        (1, "A", "pot", 2),
        (1, "B", "pan", 0),
        (2, "A", "POT", -1),
        (None, "C", "lid", 5),
    ]
    header = row(1, "CustomerID", "StockCode", "Description", "Quantity")
    for name in ("one.xlsx", "resent.xlsx"):
        content = build_workbook(
            header,
            *(row(row_number, *line) for row_number, line in enumerate(lines, 2)),
        )
        (source / name).write_bytes(content)
    inject_publish_failure(monkeypatch, "purchases")
    with pytest.raises(InterruptedError):
        purchases.workbook_purchase_matrix(spark, str(source), str(output))
    files_before = files(output)

    matrix_df = purchases.workbook_purchase_matrix(spark, str(source), str(output))
    assert rows_of(matrix_df) == [(1, "A", 4, 0.0), (1, "B", 1, 0.0)]
    assert list_outputs(output) == {
        "lines",
        "unreadable_files",
        "item_lookup",
        "purchases",
        "sparsity",
    }
    assert files_before < files(output)
    lookup_df = spark.read.parquet(str(output / "item_lookup"))
    assert rows_of(lookup_df) == [("A", "POT"), ("A", "pot"), ("B", "pan")]


def test_rerun_with_changed_input_rejects_stale_output(spark, tmp_path):
    source = tmp_path / "logs"
    output = str(tmp_path / "output")
    source.mkdir()
    (source / "one.csv").write_text("header\n1,2,view,3,")
    events.import_event_files(spark, str(source), output)
    shutil.copy(source / "one.csv", source / "two.csv")
    with pytest.raises(FileExistsError, match="differs in inputs"):
        events.import_event_files(spark, str(source), output)


def test_resumed_job_scores_match_saved_model_without_retraining(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_job():
        source = table_path(odd_dir, "invoice_lines")
        objective = ImplicitFeedback(factors=4, iterations=1)
        return purchases.purchase_recommender(
            spark, source, str(tmp_path), objective=objective
        )

    inject_publish_failure(monkeypatch, "recommendations")
    with pytest.raises(InterruptedError):
        run_job()
    monkeypatch.setattr(
        TrainingSet, "__init__", lambda *_, **__: pytest.fail("trained twice")
    )
    recs_df = WHOLESALE.adopt(run_job())
    scored_df = FactorModel.load(spark, str(tmp_path / "model")).predict_known(recs_df)
    assert (
        scored_df.filter(F.abs(col("score") - col("prediction")) < 1e-12).count()
        == recs_df.count()
        > 0
    )
    assert list_outputs(tmp_path) == {
        "purchases",
        "sparsity",
        "training",
        "model",
        "recommendations",
    }


def test_adds_and_serves_new_customers_without_changing_existing_factors(
    spark, odd_dir, tmp_path
):
    source = table_path(odd_dir, "customer_preferences")
    model_path = str(tmp_path / "added/model")
    new_users_df = models.add_new_customers(
        spark, source, str(tmp_path / "added"), data_dir=odd_dir
    )
    users_df = FactorModel.load(spark, model_path).users
    existing_users_df = load_table(spark, odd_dir, "customer_factors").select(
        "id_cliente", "features"
    )
    assert rows_of(users_df.join(new_users_df, "user_id", "left_anti")) == rows_of(
        existing_users_df
    )
    assert (
        users_df.count()
        == existing_users_df.count() + new_users_df.count()
        > existing_users_df.count()
    )
    recs_df = models.recommend_from_model(
        spark, model_path, str(tmp_path / "lists"), top=2
    )
    assert recs_df.count() == 2 * users_df.count()


def test_model_refresh_checkpoints_user_and_item_factors_each_iteration(
    spark, odd_dir, tmp_path
):
    source = table_path(odd_dir, "customer_preferences")
    objective = ScaledConfidence(factors=16, iterations=2)
    models.refresh_ranking_model(
        spark, source, str(tmp_path), data_dir=odd_dir, objective=objective
    )
    for iteration in ("iteration-0001", "iteration-0002"):
        assert list_outputs(tmp_path / "training" / iteration) == {"users", "items"}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (upkeep.merge_deliveries, upkeep_sql.MERGE_DAILY_INTERACTIONS),
        (upkeep.extend_visitor_codes, upkeep_sql.EXTEND_VISITOR_DICTIONARY),
    ],
    ids=["interactions", "visitor codes"],
)
def test_reprocessing_batches_is_idempotent(spark, odd_dir, tmp_path, job, sql):
    paths = table_path(odd_dir, "visitor_events"), str(tmp_path)
    job(spark, *paths, through="2015-4-29")
    job(spark, *paths)
    files_before = files(tmp_path)
    assert_matches_sql(job(spark, *paths, after="2015-5-10"), odd_dir, sql)
    assert files(tmp_path) == files_before


def test_refresh_rewrites_only_stale_recommendations_and_is_idempotent(
    spark, shop_dir, tmp_path
):
    paths = table_path(shop_dir, "customer_ratings"), str(tmp_path)
    upkeep.refresh_lists(spark, *paths, data_dir=shop_dir)
    files_before = files(tmp_path)
    recs_df = upkeep.refresh_lists(spark, *paths, data_dir=shop_dir)
    updated_count = spark.read.parquet(str(tmp_path / "changes/0000000001")).count()
    assert 0 < updated_count == recs_df.filter("revision = 2").count() < recs_df.count()
    assert files(tmp_path) == files_before


def test_cli_arguments_map_to_job_options(tmp_path):
    def parse_options(*argv: str) -> dict:
        args = cli.build_parser().parse_args([argv[0], "in", "out", *argv[1:]])
        return cli.get_job_options(cli.JOBS[argv[0].replace("-", "_")], args)

    assert parse_options(
        "event-recommender", "--factors=8", "--zone=-03:00", "--top=3"
    ) == {
        "days": events.DateRange("2015-5-3", "2015-5-18", "-03:00"),
        "objective": ScaledConfidence(factors=8),
        "top": 3,
    }
    assert parse_options("rating-grid-search", "--regularisation", "1", "2")[
        "regularisation"
    ] == [1.0, 2.0]
    connection = {"url": "jdbc:derby:memory:shop"}
    (tmp_path / "db.json").write_text(json.dumps(connection))
    assert (
        parse_options("extract-ratings", f"--connection={tmp_path}/db.json")[
            "connection"
        ]
        == connection
    )


def test_cli_runs_named_query(spark, odd_dir, capsys):
    cli.main(["query", "matrix_sparsity", odd_dir])
    assert "sparsity_pct" in capsys.readouterr().out


def test_cli_exits_with_error_message_on_missing_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            ["train-implicit", str(tmp_path / "missing"), str(tmp_path / "output")]
        )
    assert (
        "there is nothing at" in capsys.readouterr().err
        and not (tmp_path / "output").exists()
    )
