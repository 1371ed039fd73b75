"""Daily top items by popularity, updated for arbitrarily late events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from shelfrank.columns import ITEM, WEIGHT
from shelfrank.operators.events import get_weighted_events, with_event_date
from shelfrank.operators.ordering import top_n
from shelfrank.operators.recommend import flatten_recommendations, nest_recommendations
from shelfrank.storage.tables import KeyedTable
from shelfrank.streaming.follow import StreamOptions, start_versioned_stream

DAY = "event_date"


def stream_daily_top_items(
    events: DataFrame,
    table: KeyedTable,
    n: int,
    checkpoint_dir: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain the top ``n`` items and their ``popularity`` in a table keyed by UTC date.

    Popularity never decreases, so only a day's stored top items and those updated by the batch need
    to be ranked. A list is upserted only if it has changed.
    """
    totals = (
        with_event_date(get_weighted_events(events.filter(col("event_ms").isNotNull())))
        .groupBy(DAY, ITEM)
        .agg(F.sum(WEIGHT).alias("popularity"))
    )

    def select_top_items(candidates: DataFrame) -> DataFrame:
        return nest_recommendations(
            top_n(candidates, DAY, [desc("popularity"), ITEM], n), DAY
        )

    def commit_batch(updates: DataFrame, version: int) -> None:
        if not table.versions():
            table.upsert(select_top_items(updates), version=version)
            return
        stored = table.read()
        candidates = (
            updates.unionByName(
                flatten_recommendations(stored, DAY).select(*updates.columns)
            )
            .groupBy(DAY, ITEM)
            .agg(F.max("popularity").alias("popularity"))
        )
        table.upsert(
            select_top_items(candidates).join(stored, stored.columns, "left_anti"),
            version=version,
        )

    return start_versioned_stream(totals, table, commit_batch, checkpoint_dir, pace)
