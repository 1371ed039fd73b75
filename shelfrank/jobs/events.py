"""Jobs that process the web shop's clickstream events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfrank.columns import IS_TEST, PAIR, USER, WEIGHT
from shelfrank.jobs.defaults import TRAINING_DATE_RANGE
from shelfrank.jobs.inputs import read_events
from shelfrank.jobs.run import JobRun
from shelfrank.models.objectives import ScaledConfidence
from shelfrank.operators.encoding import build_dictionary, translate
from shelfrank.operators.events import (
    DateRange,
    build_date_index,
    count_event_outcomes,
    aggregate_event_pairs,
    get_weighted_events,
)
from shelfrank.operators.matrix import filter_by_items, filter_by_users, sum_pairs
from shelfrank.operators.metrics import precision_at_k
from shelfrank.operators.popularity import recommend_popular_unseen
from shelfrank.operators.profiling import profile_columns, with_figure
from shelfrank.operators.recommend import recommend_items, similar_items
from shelfrank.sources.event_files import (
    bad_lines,
    good_events,
    parsed_lines,
    read_event_text,
)
from shelfrank.sources.event_store import EVENT_DATE, rebalance_by_event_date
from shelfrank.sources.tables import WEB_SHOP, read_with_schema
from shelfrank.storage.scratch import materialize


def import_event_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse a directory of clickstream CSV files into typed rows, quarantining malformed lines.

    Writes ``events`` and ``quarantine``, and returns their union.
    """
    events, quarantine = _split_valid_and_quarantined(
        JobRun(spark, output, "import_event_files", [source]), source
    )
    return events.unionByName(quarantine, allowMissingColumns=True)


def event_file_matrix(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    days: DateRange = TRAINING_DATE_RANGE,
) -> DataFrame:
    """Build a weighted visitor-item interaction table with dense integer ids from clickstream CSV files.

    Writes ``events``, ``quarantine``, a ``profile`` of the filtered events, ``visitor_codes``,
    ``item_codes`` and ``interactions``.
    """
    run = JobRun(spark, output, "event_file_matrix", [source], days=days)
    events, _ = _split_valid_and_quarantined(run, source)
    weighted_events = get_weighted_events(
        WEB_SHOP.adopt(events).filter(days.holds_event())
    )
    run.table("profile", lambda: profile_columns(WEB_SHOP.restore(weighted_events)))

    def encode_interactions() -> DataFrame:
        encoded = interactions = materialize(
            WEB_SHOP.restore(sum_pairs(weighted_events))
        )
        code_cols = {WEB_SHOP.user: "visitor_code", WEB_SHOP.item: "item_code"}
        for id_col, code_col in code_cols.items():
            dictionary = run.table(
                f"{code_col}s",
                partial(build_dictionary, interactions, id_col, code_col),
            )
            encoded = translate(encoded, dictionary, id_col)
        return encoded.select(*code_cols, *code_cols.values(), WEIGHT)

    return run.table("interactions", encode_interactions)


def store_events(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Partition clickstream events by date so that date range reads can use partition pruning.

    Writes ``events`` with one partition per date, and returns each partition's size and time span.
    """
    run = JobRun(spark, output, "store_events", [source])
    events = read_with_schema(spark, source, "visitor_events")
    return build_date_index(
        run.table("events", lambda: rebalance_by_event_date(events), EVENT_DATE)
    )


def event_recommender(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    days: DateRange = TRAINING_DATE_RANGE,
    objective: ScaledConfidence = ScaledConfidence(),
    top: int = 10,
) -> DataFrame:
    """Train on clickstream events and recommend unseen items to each visitor.

    Writes ``event_counts`` (retained events, and dropped events by reason), ``interactions``, ``model`` and
    ``recommendations``.
    """
    settings = {"days": days, "objective": objective, "top": top}
    run = JobRun(spark, output, "event_recommender", [source], **settings)
    events = read_events(spark, source)
    run.table("event_counts", lambda: count_event_outcomes(events, days))
    interactions = _build_interactions(run, events, days)
    model = run.model(interactions, objective)
    return run.table(
        "recommendations",
        lambda: WEB_SHOP.restore(recommend_items(model, top, seen=interactions)),
    )


def event_file_recommender(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    days: DateRange = TRAINING_DATE_RANGE,
    objective: ScaledConfidence = ScaledConfidence(),
    top: int = 10,
) -> DataFrame:
    """Ingest clickstream CSV files, train a model and recommend unseen items to each visitor.

    Writes ``events``, ``quarantine``, ``interactions``, ``model`` and ``recommendations``. Recommendations include
    ``visitor_weight``, the visitor's total interaction weight, which indicates how much data supports them.
    """
    settings = {"days": days, "objective": objective, "top": top}
    run = JobRun(spark, output, "event_file_recommender", [source], **settings)
    events, _ = _split_valid_and_quarantined(run, source)
    interactions = _build_interactions(run, WEB_SHOP.adopt(events), days)
    model = run.model(interactions, objective)
    visitor_weights = interactions.groupBy(USER).agg(
        F.sum(WEIGHT).alias("visitor_weight")
    )
    return run.table(
        "recommendations",
        lambda: WEB_SHOP.restore(
            recommend_items(model, top, seen=interactions).join(visitor_weights, USER)
        ),
    )


def event_neighbours(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    days: DateRange = TRAINING_DATE_RANGE,
    objective: ScaledConfidence = ScaledConfidence(),
    top: int = 3,
) -> DataFrame:
    """Train item factors on clickstream events and find each item's nearest neighbours.

    Each item is its own first neighbour. Writes ``model`` and ``similar_items``.
    """
    settings = {"days": days, "objective": objective, "top": top}
    run = JobRun(spark, output, "event_neighbours", [source], **settings)
    model = run.model(
        aggregate_event_pairs(read_events(spark, source), days), objective
    )
    return run.table(
        "similar_items", lambda: WEB_SHOP.restore(similar_items(model.items, top))
    )


def event_backtest(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    days: DateRange = TRAINING_DATE_RANGE,
    objective: ScaledConfidence = ScaledConfidence(),
    top: int = 10,
) -> DataFrame:
    """Train on a date range and count recommendation hits on new interactions after that range.

    A popularity baseline is evaluated the same way. Cold-start visitors and items are excluded from the
    targets. Writes ``interactions``, ``model``, ``targets``, ``model_lists``,
    ``popularity_lists`` and ``report``.
    """
    settings = {"days": days, "objective": objective, "top": top}
    run = JobRun(spark, output, "event_backtest", [source], **settings)
    events = read_events(spark, source)
    interactions = _build_interactions(run, events, days)
    model = run.model(interactions, objective)

    def build_targets() -> DataFrame:
        new_interactions = aggregate_event_pairs(
            events.filter(days.ends_before_event())
        ).join(interactions, PAIR, "left_anti")
        return WEB_SHOP.restore(
            filter_by_users(
                filter_by_items(new_interactions, model.items), model.users
            ).select(*PAIR)
        )

    targets = WEB_SHOP.adopt(run.table("targets", build_targets)).withColumn(
        IS_TEST, lit(True)
    )
    recommenders = {
        "model": lambda: WEB_SHOP.restore(
            recommend_items(model, top, seen=interactions, users=targets)
        ),
        "popularity": lambda: WEB_SHOP.restore(
            recommend_popular_unseen(interactions, top, users=targets)
        ),
    }
    recommendations = {
        name: WEB_SHOP.adopt(run.table(f"{name}_lists", recommenders[name]))
        for name in recommenders
    }

    def build_report() -> DataFrame:
        model_metrics, popularity_metrics = (
            precision_at_k(recommendations[name], targets, targets, top)
            for name in recommenders
        )
        counts = model_metrics.select("users", "possible_hidden", "hits")
        report = counts.toDF("visitors", "possible", "model_hits")
        return with_figure(report, popularity_metrics, "hits", "popularity_hits")

    return run.table("report", build_report)


def _build_interactions(run: JobRun, events: DataFrame, days: DateRange) -> DataFrame:
    interactions = run.table(
        "interactions", lambda: WEB_SHOP.restore(aggregate_event_pairs(events, days))
    )
    return WEB_SHOP.adopt(interactions)


def _split_valid_and_quarantined(
    run: JobRun, source: str
) -> tuple[DataFrame, DataFrame]:
    if not (run.folder / "quarantine").exists():
        with parsed_lines(read_event_text(run.folder.spark, source)) as lines:
            run.table("events", lambda: good_events(lines))
            run.table("quarantine", lambda: bad_lines(lines))
    return (run.folder / "events").read_table(), (
        run.folder / "quarantine"
    ).read_table()
