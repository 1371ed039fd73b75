"""Read click-log CSV files, preserving every malformed line verbatim.

Spark's CSV reader would silently drop whitespace-only lines, skip a blank first line to find the header
and accept signed ids. The files are read as splittable text instead, and parsed against ``FIELDS``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    left,
    length,
    lit,
    nullif,
    split,
    struct,
    when,
    xxhash64,
)

from shelfrank.sources.files import create_file_stream_reader, file_name
from shelfrank.storage.scratch import materialize, release


class Field(NamedTuple):
    name: str
    type: str
    pattern: str


# Record schema, in file column order. Fields are never quoted.
FIELDS = (
    Field("event_ms", "bigint", "[0-9]{1,13}"),
    Field("visitorid", "bigint", "[0-9]{1,18}"),
    Field("event_name", "string", "[^,]*"),
    Field("itemid", "bigint", "[0-9]{1,18}"),
    Field("transactionid", "bigint", "[0-9]{0,18}"),
)
BAD_LINE = "bad_line"

_VALID_LINE_PATTERN = r"\A" + ",".join(field.pattern for field in FIELDS) + r"\z"
_BOM_BYTES = 3


def read_event_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw lines from ``folder`` with the file metadata that :func:`parsed_lines` expects."""
    return _with_file_metadata(spark.read.text(folder, lineSep="\n"))


def stream_event_text(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Streaming version of :func:`read_event_text`."""
    return _with_file_metadata(
        create_file_stream_reader(spark, files_per_batch).text(folder, lineSep="\n")
    )


@contextmanager
def parsed_lines(text: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame with ``file_name``, ``FIELDS`` and ``bad_line`` for each non-empty, non-header line.

    Valid lines have a null ``bad_line``. Malformed lines have their raw text there, and null fields. The files are
    read once into a scratch table, which is released when the context exits.

    A carriage return is part of the line ending only if a line feed follows. Spark does not report whether a file
    ends with a line feed, so this is inferred from its byte count. Compressed files are assumed to end with one.
    """
    metadata_cols = ["path", "file_size", "split_start", "run", "run_bytes"]
    is_tail = col("run_bytes").isNotNull()
    annotated = text.mapInArrow(
        _mark_lines, f"{text.schema.toDDL()}, run long, run_bytes long"
    )
    tail = when(is_tail, struct("line", *metadata_cols)).alias("tail")
    parsed = materialize(
        _parse(annotated.withColumn("tail", tail), lit(True), keep=is_tail)
    )

    file_window = Window.partitionBy("path")
    is_last = struct("split_start", "run") == F.max(struct("split_start", "run")).over(
        file_window
    )
    remaining_bytes = col("file_size") - F.sum("run_bytes").over(file_window)
    tails = parsed.filter(col("tail").isNotNull()).select("tail.*", "tail")
    tails = tails.withColumn(
        "ended", ~(is_last & remaining_bytes.isin(-1, _BOM_BYTES - 1))
    )
    try:
        yield parsed.filter(col("tail").isNull()).union(
            _parse(tails, col("ended"), lit(False))
        ).drop("tail")
    finally:
        release(parsed)


def good_events(lines: DataFrame) -> DataFrame:
    return lines.filter(col(BAD_LINE).isNull()).drop(BAD_LINE)


def bad_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col(BAD_LINE).isNotNull()).select("file_name", BAD_LINE)


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split_start"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def _parse(lines: DataFrame, has_line_feed: Column, keep: Column) -> DataFrame:
    """Parse the ``line`` column, dropping empty lines unless ``keep`` is true."""
    line = col("line")
    without_cr = when(
        has_line_feed & line.endswith("\r"), left(line, length(line) - 1)
    ).otherwise(line)
    validated = (
        lines.withColumn("line", without_cr)
        .filter(keep | (line != ""))
        .withColumn("values", when(line.rlike(_VALID_LINE_PATTERN), split(line, ",")))
    )
    return validated.select(
        file_name("path").alias("file_name"),
        *(
            nullif(get("values", index), lit("")).cast(field.type).alias(field.name)
            for index, field in enumerate(FIELDS)
        ),
        when(col("values").isNull(), line).alias(BAD_LINE),
        "tail",
    )


def _mark_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blank file headers and record the byte count of each run (a split's lines in one batch) on its last line.

    A task reads its splits sequentially, so this avoids the shuffle a window function would need.
    """
    previous_split = None
    for batch_index, batch in enumerate(batches):
        split_ids = batch["split"].to_numpy()
        is_first = np.append(
            split_ids[0] != previous_split, split_ids[1:] != split_ids[:-1]
        )
        is_last = np.append(is_first[1:], True)
        previous_split = split_ids[-1]
        run_bytes = np.cumsum(
            pc.binary_length(batch["line"]).to_numpy() + 1, dtype=np.int64
        )
        run_bytes[is_last] = np.diff(run_bytes[is_last], prepend=0)
        is_header = is_first & (batch["split_start"].to_numpy() == 0)
        columns = dict(zip(batch.column_names, batch.columns)) | {
            "line": pc.if_else(is_header, "", batch["line"])
        }
        run_columns = {
            "run": np.full(len(batch), batch_index),
            "run_bytes": pa.array(run_bytes, mask=~is_last),
        }
        yield pa.record_batch(columns | run_columns)
