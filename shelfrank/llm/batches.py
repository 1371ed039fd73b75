"""Helpers for running NumPy over text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 20
_SUM_CHUNK_SIZE = 1 << 13

Kernel = Callable[[pa.RecordBatch], dict]


def as_utf8_text(column: str = "text") -> Column:
    """Cast a column to valid UTF-8, replace nulls with empty strings and alias it as ``text``."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns of the same name.

    Expansion uses a generator so that a downstream filter on a field cannot make Spark evaluate the struct twice.
    """
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.drop(*field_names).select("*", inline(array(temp_name))).drop(temp_name)


def with_batch_columns(
    df: DataFrame,
    inputs: list[Column],
    schema: str,
    kernel_factory: Callable[[], Kernel],
) -> DataFrame:
    """Add the columns of ``schema``, computed by an Arrow UDF that receives only ``inputs``.

    Each task calls ``kernel_factory`` once. The kernel maps a slice of the inputs to a dict of columns by name.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in slices(map(pa.RecordBatch.from_struct_array, batches)):
            columns = kernel(batch)
            yield pa.StructArray.from_arrays(
                [pa.array(columns[f.name], f.type) for f in fields], fields=fields
            )

    return with_struct_fields(df, apply_kernel(struct(*inputs)))


def slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``slice_bytes`` bytes in the first column. Oversized rows are never split."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch.column(0)).fill_null(0).to_numpy().astype(np.int64)
            + 16
        )
        starts = np.unique(
            (np.cumsum(lengths) - lengths) // slice_bytes, return_index=True
        )[1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def sum_over_batches(
    df: DataFrame,
    shape: tuple[int, ...],
    map_fn: Callable,
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Sum ``map_fn(slice)``, an array of the given ``shape``, over all slices of ``df``.

    Each task computes a partial sum, and the partial sums are merged in chunks after a shuffle, so the
    driver collects only one array regardless of the number of tasks.
    """

    def serialize_chunks(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if totals:
            yield pa.record_batch(
                {
                    "start": list(totals),
                    "values": [x.tobytes() for x in totals.values()],
                }
            )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(map_fn, slices(batches, slice_bytes)), np.zeros(shape)).ravel()
        chunks = {
            start: total[start : start + _SUM_CHUNK_SIZE]
            for start in range(0, len(total), _SUM_CHUNK_SIZE)
        }
        yield from serialize_chunks(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                totals[start] = totals.get(start, 0) + np.frombuffer(values.as_buffer())
        yield from serialize_chunks(totals)

    schema = "start long, values binary"
    result = np.zeros(shape)
    for row in (
        df.mapInArrow(sum_partition, schema)
        .repartition("start")
        .mapInArrow(merge_chunks, schema)
        .collect()
    ):
        result.ravel()[row.start : row.start + _SUM_CHUNK_SIZE] = np.frombuffer(
            row["values"]
        )
    return result
