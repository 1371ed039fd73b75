"""Convert clickstream events, with ``event_ms`` and ``event_name``, into weighted interactions."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from shelfrank.columns import WEIGHT
from shelfrank.functions.dates import epoch_ms_to_date, parse_date, in_date_range
from shelfrank.operators.matrix import has_both_ids, sum_pairs
from shelfrank.operators.ordering import with_exclusive_prefix_sum

# Implicit feedback weight for each event type. Names are matched exactly.
EVENT_WEIGHTS = {"view": 1, "addtocart": 2, "transaction": 3}


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates from ``first`` to ``last`` in a given time zone."""

    first: str | date
    last: str | date
    zone: str = "UTC"

    def __post_init__(self):
        if parse_date(self.first) > parse_date(self.last):
            raise ValueError(f"the range from {self.first} to {self.last} holds no day")

    def holds_event(self) -> Column:
        return in_date_range("event_ms", self.first, self.last, self.zone)

    def ends_before_event(self) -> Column:
        return epoch_ms_to_date("event_ms", self.zone) > lit(parse_date(self.last))


def get_event_weight(weights: Mapping[str, int] = EVENT_WEIGHTS) -> Column:
    """Return the weight for ``event_name``, or null if the name is not in ``weights``."""
    return coalesce(
        *(when(col("event_name") == name, w) for name, w in weights.items())
    )


def with_event_date(events: DataFrame, time_zone: str = "UTC") -> DataFrame:
    return events.withColumn("event_date", epoch_ms_to_date("event_ms", time_zone))


def get_weighted_events(
    events: DataFrame,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
    default: int | None = None,
) -> DataFrame:
    """Keep events with both ids and add their ``weight``. Unknown event names are dropped unless ``default`` is set."""
    if default is None:
        events = events.filter(col("event_name").isin(*weights))
    return events.filter(has_both_ids()).withColumn(
        WEIGHT, coalesce(get_event_weight(weights), lit(default))
    )


def aggregate_event_pairs(
    events: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Sum event weights per user and item, so that three views equal one transaction."""
    return sum_pairs(
        get_weighted_events(
            events if date_range is None else events.filter(date_range.holds_event())
        )
    )


def count_event_outcomes(events: DataFrame, date_range: DateRange) -> DataFrame:
    """Count ``events`` per ``outcome``: either kept, or the first matching drop reason."""
    outcome = (
        when(~has_both_ids(), "missing_id")
        .when(get_event_weight().isNull(), "unknown_name")
        .when(date_range.holds_event(), "kept")
        .otherwise("outside_dates")
    )
    return events.groupBy(outcome.alias("outcome")).agg(count("*").alias("events"))


def build_date_index(events: DataFrame) -> DataFrame:
    """Return the event count, time span, late event count and offset in the date-sorted log per ``event_date``."""
    daily_stats = events.groupBy("event_date").agg(
        count("*").alias("events"),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
        count_if(col("delivered_on") > col("event_date")).alias("late_events"),
    )
    return with_exclusive_prefix_sum(
        daily_stats, [asc_nulls_last("event_date")], "events", "first_position"
    )
