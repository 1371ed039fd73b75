"""Row numbering, prefix sums and top-N selection without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
)

from shelfrank.columns import RANK
from shelfrank.functions.literals import literal_array_lookup, row_to_literals
from shelfrank.storage.scratch import materialize

_ROW_ID = "_place"
# monotonically_increasing_id() stores the row number in these low bits and the partition id above them.
_ROW_BITS = 33
_COPIES_PER_TASK = 100_000
# take_ordered() expects this many sampled rows below its cutoff and picks a bound six standard deviations above.
_SAMPLES_BELOW_CUTOFF = 1000
_SAMPLES_BELOW_BOUND = 1200


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number. ``order_by`` should uniquely identify each row.

    Each task numbers one range partition; only the partition sizes are collected.
    """
    indexed = _materialize_range_partitions(df, order_by)
    local_index = col(_ROW_ID).bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed.withColumn(
        output_col, _compute_partition_offset(indexed, lit(1)) + local_index
    ).drop(_ROW_ID)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], sum_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer column ``sum_col`` over all preceding rows, sorted by ``order_by``."""
    indexed = _materialize_range_partitions(df, order_by)
    window = (
        Window.partitionBy(_get_partition_id())
        .orderBy(_ROW_ID)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sum = F.sum(sum_col).over(window) - col(sum_col)
    return indexed.withColumn(
        output_col, _compute_partition_offset(indexed, col(sum_col)) + local_sum
    ).drop(_ROW_ID)


def top_n(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``rank``.

    Spark limits each group to ``n`` rows before the shuffle, so a hot key costs no more than any
    other, as long as ``n`` is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(RANK, rank).filter(col(RANK) <= n)


def take_ordered(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order of all columns, nulls last: a deterministic ``LIMIT``.

    ``orderBy().limit()`` alone would send ``n`` rows from every partition to one task. Instead, sampling
    finds an upper bound just past the cutoff, and only the rows below that bound are sorted.
    """
    order_by = [asc_nulls_last(name) for name in df.columns]
    sort_key = _nulls_last_key([col(name) for name in df.columns])
    sample = df.sample(
        _SAMPLES_BELOW_CUTOFF / max(n, _SAMPLES_BELOW_CUTOFF), seed=0
    ).orderBy(*order_by)
    offset = _SAMPLES_BELOW_BOUND
    while (bound_row := sample.offset(offset).first()) is not None:
        bound_values = row_to_literals(bound_row, df.schema)
        bound = _nulls_last_key(bound_values)
        below_count, tie_count = df.agg(
            count_if(sort_key < bound), count_if(sort_key == bound)
        ).first()
        if below_count + tie_count >= n:
            tied_rows = df.sparkSession.range(max(n - below_count, 0)).select(
                *bound_values
            )
            return (
                df.filter(sort_key < bound)
                .unionByName(tied_rows)
                .orderBy(*order_by)
                .limit(n)
            )
        offset *= 2
    return df.orderBy(*order_by).limit(n)


def with_duplicate_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based index within each group of duplicate rows, making every row unique.

    Duplicates are counted and then regenerated, across several tasks for very frequent rows.
    """
    count, start = col("_copies"), col("_first")
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    rare = row_counts.filter(count <= _COPIES_PER_TASK).withColumn("_first", lit(0))
    frequent = (
        row_counts.filter(count > _COPIES_PER_TASK)
        .withColumn(
            "_first", explode(sequence(lit(0), count - 1, lit(_COPIES_PER_TASK)))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, start
        )
    )
    indices = sequence(start, least(start + _COPIES_PER_TASK, count) - 1)
    return rare.unionByName(frequent).select(
        *df.columns, explode(indices).alias(output_col)
    )


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition, sort and materialize with row ids, since Spark resamples range bounds on each execution."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumn(_ROW_ID, monotonically_increasing_id()))


def _get_partition_id() -> Column:
    return shiftright(_ROW_ID, _ROW_BITS).cast("int")


def _compute_partition_offset(indexed: DataFrame, value: Column) -> Column:
    """Return the sum of ``value`` over all partitions preceding each row's partition."""
    if len(indexed.inputFiles()) == 1:
        return lit(0)
    totals = dict(indexed.groupBy(_get_partition_id()).agg(F.sum(value)).collect())
    ordered_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    return literal_array_lookup(
        accumulate(ordered_totals, initial=0), _get_partition_id()
    )


def _nulls_last_key(values: Sequence[Column]) -> Column:
    parts = [part for value in values for part in (value.isNull(), value)]
    return struct(*(part.alias(f"part{index}") for index, part in enumerate(parts)))
