"""Clickstream event store, partitioned by UTC date and sorted by event time within each file."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.functions.dates import epoch_ms_to_date, parse_date
from shelfrank.sources.tables import SCHEMAS

EVENT_DATE = "event_date"


def rebalance_by_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, then rebalance and sort for a partitioned write. Null dates are kept.

    Rebalancing lets Spark split skewed dates across tasks and coalesce small partitions.
    """
    return (
        events.withColumn(EVENT_DATE, epoch_ms_to_date("event_ms"))
        .hint("rebalance", EVENT_DATE)
        .sortWithinPartitions(EVENT_DATE, "event_ms")
    )


def read_event_days(
    spark: SparkSession, path: str, start_date: str | date, end_date: str | date
) -> DataFrame:
    """Read events from ``start_date`` to ``end_date`` inclusive, pruning all other partitions."""
    events = spark.read.schema(
        f"{SCHEMAS['visitor_events']}, {EVENT_DATE} date"
    ).parquet(path)
    return events.filter(
        col(EVENT_DATE).between(parse_date(start_date), parse_date(end_date))
    )
