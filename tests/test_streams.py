"""Streaming job tests covering incremental input and recovery from a crash between table commit and checkpoint."""

from datetime import date, datetime
from functools import partial

import pytest

from shelfrank.columns import PAIR
from shelfrank.jobs import streams
from shelfrank.plans import serving
from shelfrank.sources.tables import SCHEMAS, WHOLESALE, stream_table
from shelfrank.storage.tables import AppendOnlyTable, KeyedTable
from shelfrank.streaming.follow import StreamOptions
from shelfrank.streaming.interactions import stream_purchase_interactions
from tests.support import assert_same_rows, rows_of

DAY_MS = 86_400_000
TODAY = date(2015, 5, 28)


class StreamHarness:
    """Runs a streaming job against a landing directory, one file per micro-batch."""

    def __init__(self, spark, base_dir, monkeypatch):
        self.spark, self._monkeypatch = spark, monkeypatch
        self.source = base_dir / "landing"
        self.output = base_dir / "output"
        self.source.mkdir()

    def deliver(self, table_name: str, rows: list[tuple]) -> None:
        batch_df = self.spark.createDataFrame(rows, SCHEMAS[table_name]).repartition(1)
        batch_df.write.parquet(str(self.source), mode="append")

    def run(self, job, **options) -> list[tuple]:
        paths = str(self.source), str(self.output)
        return rows_of(
            job(
                self.spark,
                *paths,
                pace=StreamOptions(files_per_batch=1, state_partitions=2),
                **options,
            )
        )

    def run_with_a_stop(self, job, **options) -> list[tuple]:
        """Crash the job after a table commit but before Spark checkpoints the batch, then rerun it."""

        def fail_after(commit):
            def commit_and_fail(*args, **kwargs):
                commit(*args, **kwargs)
                raise InterruptedError("stopped")

            return commit_and_fail

        with self._monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped"
        ):
            patch.setattr(KeyedTable, "upsert", fail_after(KeyedTable.upsert))
            patch.setattr(AppendOnlyTable, "append", fail_after(AppendOnlyTable.append))
            self.run(job, **options)
        return self.run(job, **options)

    def written(self, name: str) -> list[tuple]:
        return rows_of(
            self.spark.read.parquet(str(self.output / name)).drop("table_version")
        )


@pytest.fixture
def feed(spark, tmp_path, monkeypatch) -> StreamHarness:
    return StreamHarness(spark, tmp_path, monkeypatch)


def make_click_event(
    day: int | None, visitor_id: int, event_type: str, item_id: int
) -> tuple:
    return (
        None if day is None else day * DAY_MS,
        visitor_id,
        event_type,
        item_id,
        None,
        TODAY,
    )


def test_click_weights_accumulate_exactly_once_and_only_changed_pairs_are_written(feed):
    job = streams.update_event_interactions
    feed.deliver(
        "visitor_events",
        [make_click_event(9, 1, "view", 5), make_click_event(9, 2, "transaction", 5)],
    )
    feed.run(job)
    feed.deliver(
        "visitor_events",
        [make_click_event(0, 1, "view", 5), make_click_event(9, 2, "wishlist", 5)],
    )
    feed.deliver("visitor_events", [make_click_event(None, 1, "addtocart", 5)])
    assert feed.run_with_a_stop(job) == [
        (1, 5, 2, 1, 0, 4, 160.0),
        (2, 5, 0, 0, 1, 3, 120.0),
    ]
    assert len(feed.written("interactions/changes/0000000002")) == 1
    assert (
        feed.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


def test_deleted_purchase_is_reinserted_with_cumulative_total(feed):
    def make_invoice_lines(**quantities) -> list[tuple]:
        return [
            ("1", code, None, n, None, None, 7, None) for code, n in quantities.items()
        ]

    feed.deliver("invoice_lines", make_invoice_lines(a=2, b=-3, c=None))
    assert feed.run(streams.update_purchases) == [(7, "a", 2, 2), (7, "c", 0, 1)]
    feed.deliver("invoice_lines", make_invoice_lines(a=-5, b=3))
    assert feed.run_with_a_stop(streams.update_purchases) == [
        (7, "b", 0, 1),
        (7, "c", 0, 1),
    ]
    feed.deliver("invoice_lines", make_invoice_lines(a=7, c=2))
    assert feed.run(streams.update_purchases) == [
        (7, "a", 4, 4),
        (7, "b", 0, 1),
        (7, "c", 2, 2),
    ]


def test_stream_stays_active_with_processing_time_trigger(feed):
    lines_df = WHOLESALE.adopt(
        stream_table(feed.spark, str(feed.source), "invoice_lines")
    )
    table = KeyedTable(feed.spark, str(feed.output / "purchases"), PAIR)
    query = stream_purchase_interactions(
        lines_df,
        table,
        str(feed.output / "checkpoint"),
        StreamOptions(every="1 second"),
    )
    try:
        for total in (2, 4):
            feed.deliver("invoice_lines", [("1", "a", None, 2, None, None, 7, None)])
            # The first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert query.isActive and rows_of(table.read()) == [(7, "a", total, total)]
    finally:
        query.stop()


def test_late_clicks_update_only_their_event_date(feed):
    job = streams.update_daily_top_items
    first_day = date(1970, 1, 1)
    second_day = date(1970, 1, 2)
    event_types = {1: "transaction", 2: "addtocart", 3: "addtocart"}
    feed.deliver(
        "visitor_events",
        [
            make_click_event(d, 1, event_types[i], i)
            for d in (0, 1)
            for i in event_types
        ],
    )
    feed.run(job, top=2)
    feed.deliver(
        "visitor_events",
        [make_click_event(0, 2, "addtocart", 3), make_click_event(1, 2, "view", 4)],
    )
    top_items = feed.run_with_a_stop(job, top=2)
    assert top_items == [
        (first_day, 1, 3, 4),
        (first_day, 2, 1, 3),
        (second_day, 1, 1, 3),
        (second_day, 2, 2, 2),
    ]
    assert [day for day, *_ in feed.written("top_items/changes/0000000001")] == [
        first_day
    ]


def test_each_log_file_is_ingested_exactly_once(feed):
    assert feed.run(streams.update_event_log) == []
    # The truncated last line is synthetic test data.
    csv_text = "header\n5,1,view,2,\n9,1,view,2,\n7,1,vi"
    (feed.source / "a.csv").write_text(csv_text)
    feed.run(streams.update_event_log)
    (feed.source / "resent.csv").write_text(csv_text)
    manifest = feed.run_with_a_stop(streams.update_event_log)
    assert manifest == [("a.csv", 2, 1, 5, 9), ("resent.csv", 2, 1, 5, 9)]
    assert len(feed.written("events")) == 4
    assert feed.written("quarantine") == [("a.csv", "7,1,vi"), ("resent.csv", "7,1,vi")]


def test_retried_requests_are_deduplicated(feed, odd_dir):
    recommendations = rows_of(serving.recommend_all_unseen(feed.spark, odd_dir))
    customer = recommendations[-1][0]
    top_products = [product for _, _, product, _ in recommendations[-5:]]
    first_request, anonymous_request, unknown_request, second_request = (
        (request_id, datetime(2015, 5, 20), requester_id, None)
        for request_id, requester_id in enumerate([customer, None, -99, customer])
    )
    feed.deliver("serving_requests", [first_request, first_request, anonymous_request])
    feed.run(streams.update_answers, data_dir=odd_dir)
    feed.deliver("serving_requests", [first_request, unknown_request, second_request])
    feed.deliver("serving_requests", [anonymous_request, second_request])
    assert_same_rows(
        feed.run_with_a_stop(streams.update_answers, data_dir=odd_dir),
        [
            (0, customer, True, top_products),
            (1, None, False, []),
            (2, -99, False, []),
            (3, customer, True, top_products),
        ],
    )


def test_rating_errors_are_aggregated_across_batches(feed, odd_dir):
    job, mean = streams.update_rating_errors, 0.5625
    feed.deliver(
        "customer_ratings", [(-99, -98, mean + 0.3), (-99, -97, mean), (-99, -97, 10.0)]
    )
    feed.run(job, data_dir=odd_dir)
    feed.deliver("customer_ratings", [(-99, -98, mean - 0.4)])
    errors = feed.run_with_a_stop(job, data_dir=odd_dir)
    assert_same_rows(errors, [(-98, 2, 0.125**0.5, 0.35), (-97, 1, 0.0, 0.0)])


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.update_event_interactions, "visitor_events"),
        (streams.update_daily_top_items, "visitor_events"),
        (streams.update_purchases, "invoice_lines"),
        (streams.update_answers, "serving_requests"),
        (streams.update_rating_errors, "customer_ratings"),
    ],
)
def test_stream_without_input_files_returns_empty_table(feed, odd_dir, job, table):
    options = (
        {"data_dir": odd_dir}
        if table in ("serving_requests", "customer_ratings")
        else {}
    )
    run_job = partial(
        job,
        feed.spark,
        str(feed.source),
        str(feed.output),
        pace=StreamOptions(state_partitions=1),
        **options,
    )
    initial_df = run_job()
    feed.deliver(table, [])
    assert initial_df.isEmpty() and initial_df.dtypes == run_job().dtypes
