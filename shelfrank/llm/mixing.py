"""Mix sources to target weights by upsampling or downsampling documents, using only built-in Spark functions."""

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from shelfrank.functions.draws import hash_uniform
from shelfrank.operators.lookup import skew_aware_join
from shelfrank.operators.ordering import with_duplicate_index
from shelfrank.session import get_shuffle_partitions
from shelfrank.storage.scratch import materialize, materialize_with_count, release

PARTITION_BYTES = 128 << 20
# Above this sampling rate, copies are generated in chunks (runs) that are repartitioned to avoid skew.
COPIES_PER_RUN = 64
# Beyond this many standard deviations from the mean, the tail probability is below the resolution of a uniform draw.
_TAIL_DEVIATIONS = 10


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float],
    other_weight: float = 0.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source``'s share of the text is proportional to its weight.

    Sources missing from ``weights``, including the null source, get ``other_weight``. The expected output size
    is ``epochs`` times the input size in bytes, which determines a sampling ``rate`` per source. Each document's
    copy count is Poisson-distributed with that mean and derived deterministically from a hash of ``seed`` and
    ``doc_id``. The ``copy`` column holds the zero-based index of each copy.

    The output is globally sorted by ``shuffle_key``, regardless of how the input is partitioned.

    Null and empty texts count as zero bytes but are sampled at their source's rate; sources with no text are
    dropped. Rows that share an id (null or not) are sampled independently, even if they are exact duplicates.
    """
    if min([other_weight, epochs, *weights.values()]) < 0:
        raise ValueError("weights and epochs cannot be negative")
    docs = docs.drop("rate", "copy", "shuffle_key")
    rates, expected_bytes, max_rate = _compute_sampling_rates(
        docs, weights, other_weight, epochs
    )
    keyed_df = _with_document_hash(
        docs.select(_source_key(), struct("*").alias("document"))
    )
    num_copies = poisson_quantile(hash_uniform(seed, "identity"), col("rate"))
    keyed_df = skew_aware_join(keyed_df, rates, ["key"], "inner").withColumn(
        "copies", num_copies
    )

    runs_df = keyed_df.withColumn(
        "run", explode(_range_or_null(lit(0), col("copies"), COPIES_PER_RUN))
    )
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(expected_bytes / PARTITION_BYTES),
    )
    if max_rate > COPIES_PER_RUN:
        runs_df = runs_df.repartition(num_partitions, "identity", "run")
    run_end = least("copies", col("run") + COPIES_PER_RUN)
    mixed_df = runs_df.withColumn(
        "copy", explode(_range_or_null(col("run"), run_end, 1))
    ).select(
        "document.*",
        "rate",
        "copy",
        hash_uniform(seed, "identity", "copy").alias("shuffle_key"),
    )
    # Keys are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    partition_id = (col("shuffle_key") * num_partitions).cast("int")
    return mixed_df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF with the given mean exceeds ``probability``.

    Probability masses are computed relative to the lowest plausible count to avoid underflow for large means.
    """
    half_width = _TAIL_DEVIATIONS * (sqrt(mean) + 1)
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count, ceil(mean + half_width))

    def scan_cdf(threshold: Column) -> Column:
        def accumulate(acc: Column, count: Column) -> Column:
            total = acc.total + acc.mass
            return make_state(
                acc.mass * mean / (count + 1),
                total,
                acc.passed + (total <= threshold).cast("long"),
            )

        return aggregate(counts, make_state(lit(1.0), lit(0.0), min_count), accumulate)

    def make_state(mass: Column, total: Column, quantile: Column) -> Column:
        return struct(
            mass.alias("mass"), total.alias("total"), quantile.alias("passed")
        )

    return transform(array(probability * scan_cdf(lit(0.0)).total), scan_cdf)[0].passed


def _with_document_hash(df: DataFrame) -> DataFrame:
    """Add an ``identity`` hash that uniquely identifies each ``document``, independent of partitioning.

    The hash is derived from the id or, if the id is not unique, from the full row and its duplicate index.
    """
    df = df.withColumn("identity", xxhash64("document.doc_id"))
    duplicate_ids, num_duplicate_ids = materialize_with_count(
        df.groupBy("identity").count().filter("count > 1")
    )
    if num_duplicate_ids == 0:
        release(duplicate_ids)
        return df
    flagged_df = skew_aware_join(df, duplicate_ids, ["identity"])
    indexed_df = with_duplicate_index(
        flagged_df.filter(isnotnull("count")).select("key", "document"), "number"
    )
    rehashed_df = indexed_df.select(
        "key", "document", xxhash64(to_json("document"), "number").alias("identity")
    )
    return flagged_df.filter(isnull("count")).drop("count").unionByName(rehashed_df)


def _compute_sampling_rates(
    docs: DataFrame, weights: Mapping[str, float], other_weight: float, epochs: float
) -> tuple[DataFrame, float, float]:
    """Return each source's ``key`` and sampling ``rate``, the expected output size in bytes, and the maximum rate."""
    weight_map = create_map(
        *map(lit, chain(*((source, float(value)) for source, value in weights.items())))
    )
    weight = try_element_at(weight_map.cast("map<string, double>"), col("key.source"))
    sources = (
        docs.groupBy(_source_key())
        .agg(F.sum(octet_length("text")).alias("size"))
        .withColumn("weight", coalesce(weight, lit(float(other_weight))))
        .filter("size > 0")
    )
    metrics = Observation()
    sum_exprs = [F.sum(name).alias(name) for name in ("size", "weight")]
    sources = materialize(
        sources.observe(
            metrics, *sum_exprs, F.max(expr("weight / size")).alias("densest")
        )
    )
    expected_bytes = epochs * (metrics.get["size"] or 0)
    bytes_per_weight = (
        expected_bytes / metrics.get["weight"] if metrics.get["weight"] else 0.0
    )
    rates = sources.select(
        "key", (expr("weight / size") * bytes_per_weight).alias("rate")
    )
    return rates, expected_bytes, (metrics.get["densest"] or 0) * bytes_per_weight


def _source_key() -> Column:
    """Build a null-safe join key by wrapping ``source`` in a struct, since a bare null never matches."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _range_or_null(start: Column, end: Column, step: int) -> Column:
    """Return ``range(start, end, step)`` as an array, or null if the range is empty."""
    return when(
        end > start, sequence(start.cast("long"), end - 1, lit(step).cast("long"))
    )
