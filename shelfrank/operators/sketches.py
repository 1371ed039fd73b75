"""Low-cost estimates from mergeable sketches, used to choose training settings in advance.

Each scan task builds its own sketches. They are merged in two stages, so that no single task has to
read a sketch from each of potentially a million scan tasks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from shelfrank.columns import ITEM, PAIR, USER, WEIGHT
from shelfrank.functions.numbers import sparsity_pct
from shelfrank.storage.scratch import materialize

_TASKS_PER_MERGE = 1000
# 2**14 registers give distinct counts a standard error below 1%.
_HLL_BITS = 14
# The quantile rank error is at most 1/2000 of the population.
_QUANTILE_ACCURACY = 2000


def estimate_cumulative_shape(events: DataFrame, day_col: str) -> DataFrame:
    """Return the cumulative ``events`` count, estimated distinct counts and matrix sparsity per day.

    The final unpartitioned window processes only one row per calendar day, regardless of event volume.
    """
    keys = {"users": xxhash64(USER), "items": xxhash64(ITEM), "pairs": xxhash64(*PAIR)}
    daily = (
        events.withColumn("_merge", _merge_group_id())
        .groupBy(day_col, "_merge")
        .agg(
            count("*").alias("events"),
            *(hll_sketch_agg(key, _HLL_BITS).alias(name) for name, key in keys.items()),
        )
        .groupBy(day_col)
        .agg(
            F.sum("events").alias("events"),
            *(hll_union_agg(name).alias(name) for name in keys),
        )
    )
    window = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, 0)
    shape = daily.select(
        day_col,
        F.sum("events").over(window).alias("events"),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(window)).alias(name)
            for name in keys
        ),
    )
    matrix_size = col("users").cast("double") * col("items")
    return shape.withColumn("sparsity_pct", sparsity_pct(col("pairs"), matrix_size))


def find_heavy_hitters(
    rows: DataFrame, id_cols: Mapping[str, str], share: float = 0.002
) -> DataFrame:
    """Find the ids that account for at least ``share`` of a column's non-null rows, in one scan.

    ``id_cols`` maps labels to id columns. Ids with a frequency below ``share / 2`` are never reported,
    and the count error is less than ``share / 4`` of the rows.
    """
    top_k = int(2 / share)
    # The sketch's error is at most 3.5 times the row count divided by the number of tracked ids.
    max_tracked = int(16 / share)
    ids = (
        rows.select(*(col(column).alias(label) for label, column in id_cols.items()))
        .unpivot([], list(id_cols), "side", "entity_id")
        .dropna()
    )
    sketches = (
        ids.withColumn("_merge", _merge_group_id())
        .groupBy("side", "_merge")
        .agg(
            count("*").alias("total_rows"),
            expr(f"approx_top_k_accumulate(entity_id, {max_tracked})").alias("sketch"),
        )
        .groupBy("side")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return sketches.select(
        "side", estimates.alias("entity_id", "estimated_rows"), "total_rows"
    ).filter(col("estimated_rows") >= 0.75 * share * col("total_rows"))


def estimate_activity_quantiles(
    pairs: DataFrame, percentiles: Sequence[int], user_word: str = "user"
) -> DataFrame:
    """Estimate percentiles of pair weight, items per user and users per item."""
    pairs = materialize(pairs)
    measures = {
        "pair_weight": pairs.select(col(WEIGHT).alias("value")),
        f"items_per_{user_word}": pairs.groupBy(USER).agg(count("*").alias("value")),
        f"{user_word}s_per_item": pairs.groupBy(ITEM).agg(count("*").alias("value")),
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        values.agg(
            lit(measure).alias("measure"),
            count("*").alias("population"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for measure, values in measures.items()
    )
    return (
        reduce(DataFrame.unionByName, summaries)
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile"))
        .select(
            "measure",
            "percentile",
            "population",
            get("estimates", "place").alias("estimate"),
        )
    )


def _merge_group_id() -> Column:
    return floor(spark_partition_id() / _TASKS_PER_MERGE)
