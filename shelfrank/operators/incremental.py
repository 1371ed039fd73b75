"""Incremental updates to stored tables. Each update is safe to retry after an interruption."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from shelfrank.columns import ITEM, PAIR, USER, WEIGHT
from shelfrank.functions.numbers import zero_if_null
from shelfrank.models.factors import FactorModel
from shelfrank.operators.events import get_weighted_events
from shelfrank.operators.ordering import with_position
from shelfrank.operators.recommend import recommend_items, with_item_list
from shelfrank.storage.scratch import materialize_with_count
from shelfrank.storage.tables import AppendOnlyTable, KeyedTable, TotalsTable

DELIVERY_DATE = "delivered_on"


def list_delivery_dates(events: DataFrame) -> list[date]:
    """Return the distinct delivery dates in ``events``, oldest first. Collects at most one row per calendar day."""
    return sorted(day for [day] in events.select(DELIVERY_DATE).distinct().collect())


def open_interaction_table(spark: SparkSession, path: str) -> TotalsTable:
    """Open the user-item interaction table that :func:`merge_deliveries` maintains at ``path``."""
    return TotalsTable(spark, path, PAIR, highest=("last_event_ms", "last_delivery"))


def get_merged_delivery_dates(table: TotalsTable) -> set[date]:
    """Return all delivery dates :func:`merge_deliveries` has merged into ``table``, from its latest commit metadata."""
    return {
        date.fromisoformat(day)
        for latest in table.versions()[-1:]
        for day in table.note(latest)["deliveries"]
    }


def merge_deliveries(table: TotalsTable, events: DataFrame) -> list[date]:
    """Upsert complete deliveries into a table from :func:`open_interaction_table` and return the new dates.

    Delivery dates are recorded in the same commit as their rows, so no delivery is counted twice.
    """
    merged_dates = get_merged_delivery_dates(table)
    new_dates = sorted(set(list_delivery_dates(events)) - merged_dates)
    if table.versions() and not new_dates:
        return new_dates
    changes = (
        get_weighted_events(events.filter(col(DELIVERY_DATE).isin(new_dates)))
        .groupBy(*PAIR)
        .agg(
            F.sum(WEIGHT).alias(WEIGHT),
            count("*").alias("events"),
            F.max("event_ms").alias("last_event_ms"),
            F.max(DELIVERY_DATE).alias("last_delivery"),
        )
    )
    table.upsert(changes, note={"deliveries": sorted([*merged_dates, *new_dates])})
    return new_dates


def add_stored_totals(table: KeyedTable, changes: DataFrame) -> DataFrame:
    """Return updated totals for the changed keys. Does a full table scan, so it suits tables up to catalogue size."""
    if not table.versions():
        return changes
    value_cols = [name for name in changes.columns if name not in table.key]
    stored = table.read().select(
        *table.key, *(col(n).alias(f"stored_{n}") for n in value_cols)
    )
    totals = {name: col(name) + zero_if_null(f"stored_{name}") for name in value_cols}
    return (
        changes.join(stored, table.key, "left")
        .withColumns(totals)
        .select(*changes.columns)
    )


def extend_user_codes(dictionary: AppendOnlyTable, events: DataFrame) -> None:
    """Assign the next dense codes to users in ``events`` that are not yet in the dictionary.

    New users are numbered by ``first_delivery``, then id. A code never changes once assigned.
    """
    new_users = (
        events.filter(col(USER).isNotNull())
        .groupBy(USER)
        .agg(F.min(DELIVERY_DATE).alias("first_delivery"))
    )
    next_code = 0
    if dictionary.versions():
        existing_users = dictionary.read()
        new_users = new_users.join(existing_users, USER, "left_anti")
        next_code = existing_users.count()
    encoded = with_position(new_users, ["first_delivery", USER], "code")
    if not dictionary.versions() or not encoded.isEmpty():
        dictionary.append(encoded.withColumn("code", col("code") + next_code))


def publish_recommendations(
    table: KeyedTable, model: FactorModel, seen: DataFrame, n: int
) -> None:
    """Upsert every user's top ``n`` unseen ``items`` with ``revision`` set to 1."""
    ranked = recommend_items(model, n, seen=seen)
    recommendations = with_item_list(model.users.select(USER), ranked, "items")
    table.upsert(recommendations.withColumn("revision", lit(1)))


def refresh_recommendations(
    table: KeyedTable, model: FactorModel, seen: DataFrame, new_pairs: DataFrame, n: int
) -> int:
    """Recompute the recommendation lists that contain a pair in ``new_pairs`` and return the number updated.

    ``seen`` is the interaction history before ``new_pairs``. Other lists remain exact, because excluding
    an item that was not on a list cannot change it.
    """
    new_pairs = new_pairs.select(*PAIR).dropna().distinct()
    entries = table.read().select(USER, "revision", explode("items").alias(ITEM))
    stale_users, stale_count = materialize_with_count(
        entries.join(new_pairs, PAIR, "left_semi").select(USER, "revision").distinct()
    )
    if stale_count:
        history = seen.select(*PAIR).union(new_pairs).distinct()
        refreshed = with_item_list(
            stale_users,
            recommend_items(model, n, seen=history, users=stale_users),
            "items",
        )
        table.upsert(
            refreshed.select(USER, "items", (col("revision") + 1).alias("revision"))
        )
    return stale_count
