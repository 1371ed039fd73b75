"""Market basket analysis of co-purchased products. No customer id is needed, so anonymous sales count too."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from shelfrank.columns import ITEM, RANK, WEIGHT
from shelfrank.functions.draws import hash_bucket
from shelfrank.operators.lookup import skew_aware_join
from shelfrank.operators.ordering import top_n, with_position
from shelfrank.session import (
    bind_to_session,
    create_narrow_row_session,
    get_shuffle_partitions,
)
from shelfrank.storage.scratch import materialize, release

BASKET = "basket"
COMPANION = "companion"
PART_ITEMS = 500
_MEETINGS_PER_TASK = 20_000_000


def build_invoice_baskets(invoice_lines: DataFrame) -> DataFrame:
    """Return the distinct products sold on each invoice as ``basket`` and item. Product returns are ignored."""
    return (
        invoice_lines.filter(col(WEIGHT) > 0)
        .select(col("invoiceno").alias(BASKET), ITEM)
        .dropna()
        .distinct()
    )


def top_co_purchased_items(baskets: DataFrame, n: int) -> DataFrame:
    """Return each item's ``n`` most frequently co-purchased ``companion`` items, breaking ties by lower id.

    ``baskets`` must contain distinct (basket, item) rows. ``together`` counts the baskets with both items,
    ``share`` is that count as a fraction of the item's baskets (confidence), and ``lift`` is ``share`` divided by
    the fraction of all baskets that contain the companion.
    """
    baskets = materialize(baskets)
    metrics = Observation()
    sizes = baskets.groupBy(BASKET).count()
    sizes = sizes.observe(
        metrics, count("*").alias("baskets"), F.sum(F.pow("count", 2)).alias("meetings")
    )
    large_baskets = materialize(
        sizes.select(BASKET, ceil(col("count") / PART_ITEMS).alias("parts")).filter(
            "parts > 1"
        )
    )
    num_partitions = max(
        get_shuffle_partitions(baskets.sparkSession),
        int((metrics.get["meetings"] or 0) / _MEETINGS_PER_TASK),
    )

    # Pairs far outnumber input rows, so encode items as compact integers. Codes preserve id order for tie-breaking.
    item_counts = with_position(
        baskets.groupBy(ITEM).agg(count("*").alias("holders")), [ITEM], "code"
    )
    encoded = skew_aware_join(
        baskets, item_counts.select(ITEM, "code"), [ITEM], "inner"
    ).drop(ITEM)
    pair_counts = _count_cooccurrences(
        skew_aware_join(encoded, large_baskets, [BASKET], sample_from=baskets).fillna(
            {"parts": 1}
        ),
        num_partitions,
    )
    pair_counts = bind_to_session(
        create_narrow_row_session(baskets.sparkSession), pair_counts
    )
    ranked = materialize(
        top_n(pair_counts, "code", [desc("together"), "other_code"], n)
    )
    release(baskets, large_baskets)
    share = col("together") / col("holders")
    lift = (
        col("together")
        * float(metrics.get["baskets"])
        / (col("holders").cast("double") * col("others"))
    )
    decoded = item_counts.join(ranked, "code").join(
        item_counts.toDF(COMPANION, "others", "other_code"), "other_code"
    )
    return decoded.select(
        ITEM, RANK, COMPANION, "together", share.alias("share"), lift.alias("lift")
    )


def _count_cooccurrences(baskets: DataFrame, num_partitions: int) -> DataFrame:
    """Count item co-occurrences, splitting each basket into ``parts`` blocks with one bounded row per block pair.

    This spreads a very large basket over many tasks. Item pairs are partially aggregated before the shuffle.
    """
    blocks = baskets.withColumn("part", hash_bucket("code", col("parts")))
    blocks = blocks.withColumn(
        "other", explode(sequence(lit(0), col("parts").cast("int") - 1))
    )
    blocks = blocks.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    )
    group_keys = [BASKET, "low", "high"]
    block_pairs = (
        blocks.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(
            collect_list(when(expr("part = low"), col("code"))).alias("left"),
            collect_list(when(expr("part = high"), col("code"))).alias("right"),
        )
    )
    item_pairs = block_pairs.withColumn("a", explode("left")).withColumn(
        "b", explode("right")
    )
    pair_counts = (
        item_pairs.filter("low < high OR a < b")
        .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(count("*").alias("together"))
    )
    directions = (
        struct(col(src).alias("code"), col(dst).alias("other_code"))
        for src, dst in ("ab", "ba")
    )
    return pair_counts.select(inline(array(*directions)), "together")
