"""Streaming inference with a stored model: serve recommendations and evaluate against new ratings."""

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from shelfrank.columns import ITEM, PAIR, USER
from shelfrank.models.factors import FactorModel
from shelfrank.operators.incremental import add_stored_totals
from shelfrank.operators.lookup import skew_aware_join
from shelfrank.operators.metrics import build_error_aggregates, with_mean_errors
from shelfrank.operators.preferences import get_valid_ratings
from shelfrank.operators.recommend import recommend_items, with_item_list
from shelfrank.storage.clustered import ClusteredTable
from shelfrank.storage.scratch import materialize, release
from shelfrank.storage.tables import AppendOnlyTable, KeyedTable
from shelfrank.streaming.follow import StreamOptions, start_versioned_stream


def answer_requests(
    requests: DataFrame,
    model: FactorModel,
    seen: DataFrame,
    table: AppendOnlyTable,
    n: int,
    checkpoint_dir: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append one response per ``request_id``, with a ``known`` user flag and the top ``n`` unseen ``items``.

    User factors and histories are written once, clustered by user, so each batch reads only the clusters
    containing its users. Requests are deduplicated across batches using the state store.
    """
    profiles = ClusteredTable(
        model.users.unionByName(seen.select(*PAIR), allowMissingColumns=True), USER
    )
    request_keys = requests.select("request_id", USER)
    unique_requests = request_keys.mapInArrow(
        _deduplicate_requests, request_keys.schema
    ).dropDuplicates()

    def commit_batch(batch: DataFrame, version: int) -> None:
        new_requests = materialize(batch)
        user_data = materialize(profiles.rows_of(new_requests))
        factors = user_data.filter(isnull(ITEM)).drop(ITEM)
        history = user_data.filter(isnotnull(ITEM)).select(*PAIR)
        ranked = recommend_items(replace(model, users=factors), n, seen=history)
        item_lists = materialize(with_item_list(factors.select(USER), ranked, "items"))
        responses = skew_aware_join(new_requests, item_lists, [USER]).select(
            "request_id",
            USER,
            isnotnull("items").alias("known"),
            coalesce("items", array()).alias("items"),
        )
        table.append(responses, version=version)
        release(new_requests, user_data, item_lists)

    return start_versioned_stream(
        unique_requests, table, commit_batch, checkpoint_dir, pace
    )


def _deduplicate_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle so that a retry storm does not overload one task."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def stream_rating_errors(
    ratings: DataFrame,
    model: FactorModel,
    table: KeyedTable,
    checkpoint_dir: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain a rating model's ``rmse`` and ``mae`` in a table keyed by item.

    Running sums are stored in the table, whose size is bounded by the catalogue. The model is joined to
    each micro-batch rather than the stream, so hot customer keys can be detected and spread across tasks.
    """

    def commit_batch(batch: DataFrame, version: int) -> None:
        error_sums = (
            model.predict_all(batch).groupBy(ITEM).agg(*build_error_aggregates())
        )
        table.upsert(
            with_mean_errors(add_stored_totals(table, error_sums)), version=version
        )

    return start_versioned_stream(
        get_valid_ratings(ratings, model.scale),
        table,
        commit_batch,
        checkpoint_dir,
        pace,
    )
