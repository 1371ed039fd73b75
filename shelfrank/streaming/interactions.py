"""Incrementally maintained interaction tables for training, keyed by user and item.

Running totals are kept in the state store, so each batch processes only the pairs it updates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from shelfrank.columns import PAIR, WEIGHT
from shelfrank.operators.events import get_weighted_events
from shelfrank.operators.matrix import with_confidence
from shelfrank.operators.purchases import compute_net_quantities, with_purchase_weight
from shelfrank.storage.tables import KeyedTable
from shelfrank.streaming.follow import StreamOptions, start_versioned_stream

_EVENT_COUNTS = {"views": "view", "carts": "addtocart", "transactions": "transaction"}


def stream_event_interactions(
    events: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain ``views``, ``carts``, ``transactions``, ``weight`` and ``confidence`` per user-item pair."""
    count_exprs = [
        count_if(col("event_name") == event).alias(name)
        for name, event in _EVENT_COUNTS.items()
    ]
    totals = (
        get_weighted_events(events)
        .groupBy(*PAIR)
        .agg(*count_exprs, F.sum(WEIGHT).alias(WEIGHT))
    )

    def commit_batch(updates: DataFrame, version: int) -> None:
        table.upsert(updates, version=version)

    return start_versioned_stream(
        with_confidence(totals), table, commit_batch, checkpoint_dir, pace
    )


def stream_purchase_interactions(
    invoice_lines: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain the purchase ``net_quantity`` and ``weight`` per user-item pair.

    A pair whose total turns negative is deleted from the table but kept in the state store. If a return
    arrives before its purchase, the pair is reinserted with the correct total once the purchase arrives.
    """
    totals = with_purchase_weight(compute_net_quantities(invoice_lines)).drop(
        "line_count"
    )

    def commit_batch(updates: DataFrame, version: int) -> None:
        table.upsert(updates, delete_where=col(WEIGHT).isNull(), version=version)

    return start_versioned_stream(totals, table, commit_batch, checkpoint_dir, pace)
