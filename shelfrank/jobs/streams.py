"""Streaming jobs that incrementally update a stored table from files in a landing folder.

Rerun a job with the same output to process new files, or set ``every`` on its ``pace`` options to
run it continuously. Each job returns an empty DataFrame until the first file arrives.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.columns import ITEM, PAIR, USER
from shelfrank.operators.preferences import get_positive_pairs
from shelfrank.operators.recommend import flatten_recommendations
from shelfrank.sources.event_files import stream_event_text
from shelfrank.sources.stored_models import load_ranking_model, load_rating_model
from shelfrank.sources.tables import (
    GROCERY,
    WEB_SHOP,
    WHOLESALE,
    load_table,
    stream_table,
)
from shelfrank.storage.tables import AppendOnlyTable, KeyedTable
from shelfrank.streaming.follow import StreamOptions
from shelfrank.streaming.ingest import ingest_event_files
from shelfrank.streaming.interactions import (
    stream_event_interactions,
    stream_purchase_interactions,
)
from shelfrank.streaming.serving import answer_requests, stream_rating_errors
from shelfrank.streaming.top_items import DAY, stream_daily_top_items


def update_event_log(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Ingest each new click-log CSV file exactly once.

    Appends to ``events``, ``quarantine`` and ``ledger``, and returns the ledger.
    """
    raw_df = stream_event_text(spark, source, pace.files_per_batch)
    events, quarantine, ledger = (
        AppendOnlyTable(spark, f"{output}/{name}")
        for name in ("events", "quarantine", "ledger")
    )
    ingest_event_files(
        raw_df, events, quarantine, ledger, _get_checkpoint_path(output), pace
    ).awaitTermination()
    return _read_or_empty(
        ledger,
        "file_name string, good_lines long, bad_lines long, first_ms long, last_ms long",
    )


def update_event_interactions(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Merge new click events into the counts and weight of each visitor-item pair in ``interactions``."""
    events_df = WEB_SHOP.adopt(
        stream_table(spark, source, "visitor_events", pace.files_per_batch)
    )
    table = KeyedTable(spark, f"{output}/interactions", PAIR)
    stream_event_interactions(
        events_df, table, _get_checkpoint_path(output), pace
    ).awaitTermination()
    totals_schema = (
        "views long, carts long, transactions long, weight long, confidence double"
    )
    return WEB_SHOP.restore(
        _read_or_empty(table, f"{USER} long, {ITEM} long, {totals_schema}")
    )


def update_daily_top_items(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    top: int = 10,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update each day's most popular items in ``top_items`` from new click events, however late they arrive."""
    events_df = WEB_SHOP.adopt(
        stream_table(spark, source, "visitor_events", pace.files_per_batch)
    )
    table = KeyedTable(spark, f"{output}/top_items", [DAY])
    stream_daily_top_items(
        events_df, table, top, _get_checkpoint_path(output), pace
    ).awaitTermination()
    top_items_df = _read_or_empty(
        table,
        f"{DAY} date, recommendations array<struct<{ITEM}: long, popularity: long>>",
    )
    return WEB_SHOP.restore(flatten_recommendations(top_items_df, DAY))


def update_purchases(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Merge new invoice lines and returns into ``purchases``."""
    lines_df = WHOLESALE.adopt(
        stream_table(spark, source, "invoice_lines", pace.files_per_batch)
    )
    table = KeyedTable(spark, f"{output}/purchases", PAIR)
    stream_purchase_interactions(
        lines_df, table, _get_checkpoint_path(output), pace
    ).awaitTermination()
    return WHOLESALE.restore(
        _read_or_empty(
            table, f"{USER} long, {ITEM} string, net_quantity long, weight long"
        )
    )


def update_answers(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    data_dir: str,
    top: int = 5,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append one response per new request to ``answers``, using the model and purchases in ``data_dir``."""
    requests_df = GROCERY.adopt(
        stream_table(spark, source, "serving_requests", pace.files_per_batch)
    )
    preferences_df = GROCERY.adopt(load_table(spark, data_dir, "customer_preferences"))
    purchases_df = get_positive_pairs(preferences_df)
    model = load_ranking_model(spark, data_dir)
    table = AppendOnlyTable(spark, f"{output}/answers")
    answer_requests(
        requests_df, model, purchases_df, table, top, _get_checkpoint_path(output), pace
    ).awaitTermination()
    responses_df = _read_or_empty(
        table, f"request_id long, {USER} long, known boolean, items array<long>"
    )
    return GROCERY.restore(responses_df).withColumnRenamed("items", "products")


def update_rating_errors(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    data_dir: str,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Evaluate the rating model in ``data_dir`` on new ratings and update the per-product metrics in ``errors``."""
    ratings_df = GROCERY.adopt(
        stream_table(spark, source, "customer_ratings", pace.files_per_batch)
    )
    model = load_rating_model(spark, data_dir)
    table = KeyedTable(spark, f"{output}/errors", [ITEM])
    stream_rating_errors(
        ratings_df, model, table, _get_checkpoint_path(output), pace
    ).awaitTermination()
    errors_df = _read_or_empty(
        table, f"{ITEM} long, ratings long, rmse double, mae double"
    )
    return GROCERY.restore(errors_df.select(ITEM, "ratings", "rmse", "mae"))


def _read_or_empty(table: KeyedTable | AppendOnlyTable, schema: str) -> DataFrame:
    return table.read() if table.versions() else table.spark.createDataFrame([], schema)


def _get_checkpoint_path(output: str) -> str:
    """Return a checkpoint path next to the output tables, since batch IDs are used as table versions."""
    return f"{output}/checkpoint"
