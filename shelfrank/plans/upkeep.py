"""Queries that build a stored table incrementally, simulating daily runs, and return its contents."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfrank.jobs import upkeep
from shelfrank.jobs.events import store_events
from shelfrank.operators.incremental import list_delivery_dates
from shelfrank.plans import inputs
from shelfrank.sources.tables import table_path
from shelfrank.storage.scratch import new_scratch_path

CATCH_UP_RUNS = 3


def append_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the invoice lines to a text export twice and count the copies of each row."""
    source = table_path(data_dir, "invoice_lines")
    folder = new_scratch_path(spark, "export")
    upkeep.export_table(spark, source, folder)
    exported = upkeep.export_table(spark, source, folder)
    return exported.groupBy(*exported.columns).agg(count("*").alias("copies"))


def store_events_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the click log partitioned by date and return each partition's row count and time range."""
    return inputs.run_job(store_events, spark, data_dir, "visitor_events")


def merge_daily_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all event deliveries into the stored visitor-item table and return it."""
    return _run_backfill(upkeep.merge_deliveries, spark, data_dir)


def extend_visitor_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored visitor codes once all deliveries have added their new visitors."""
    return _run_backfill(upkeep.extend_visitor_codes, spark, data_dir)


def upsert_recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the top-5 lists made stale by the ratings and return every customer's stored list."""
    job = upkeep.refresh_lists
    return inputs.run_job(job, spark, data_dir, "customer_ratings", data_dir=data_dir)


def _run_backfill(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run ``job`` over the full click log in consecutive batches split by delivery date."""
    dates = ["", *map(str, list_delivery_dates(inputs.events(spark, data_dir)))]
    boundaries = [
        dates[run * (len(dates) - 1) // CATCH_UP_RUNS]
        for run in range(CATCH_UP_RUNS + 1)
    ]
    source = table_path(data_dir, "visitor_events")
    output = new_scratch_path(spark, job.__name__)
    for after, through in pairwise(boundaries):
        table = job(spark, source, output, after=after, through=through)
    return table
