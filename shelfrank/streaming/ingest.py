"""Streaming ingestion of clickstream log files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from shelfrank.sources.event_files import BAD_LINE, bad_lines, good_events, parsed_lines
from shelfrank.storage.tables import AppendOnlyTable
from shelfrank.streaming.follow import StreamOptions, start_versioned_stream


def file_ledger(lines: DataFrame) -> DataFrame:
    """Return each file's valid and malformed line counts and the time range of its valid events."""
    return lines.groupBy("file_name").agg(
        count_if(col(BAD_LINE).isNull()).alias("good_lines"),
        count(BAD_LINE).alias("bad_lines"),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
    )


def ingest_event_files(
    raw_text: DataFrame,
    events: AppendOnlyTable,
    quarantine: AppendOnlyTable,
    ledger: AppendOnlyTable,
    checkpoint_dir: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append valid events, quarantine malformed lines, then record each file in the ledger.

    A file never spans two batches. After a failure between the three writes, the replayed
    batch performs only the missing writes.
    """
    outputs = ((events, good_events), (quarantine, bad_lines), (ledger, file_ledger))

    def commit_batch(batch: DataFrame, version: int) -> None:
        with parsed_lines(batch) as lines:
            for table, transform in outputs:
                if version not in table.versions():
                    table.append(transform(lines), version=version)

    return start_versioned_stream(raw_text, ledger, commit_batch, checkpoint_dir, pace)
