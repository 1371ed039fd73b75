"""Operations on the category tree, stored as ``(categoryid, parentid)`` rows that may contain orphans and cycles."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    reverse,
    struct,
    when,
)

from shelfrank.columns import ITEM, USER, WEIGHT
from shelfrank.storage.scratch import materialize, release

CATEGORY = "categoryid"
PARENT = "parentid"


def validate_parent_links(tree: DataFrame) -> DataFrame:
    """Add each category's ``link`` status (root, self, orphan or ok) and its number of ``children``."""
    parents = tree.select(col(CATEGORY).alias(PARENT), lit(True).alias("has_parent"))
    child_counts = (
        tree.filter(col(PARENT) != col(CATEGORY))
        .groupBy(col(PARENT).alias(CATEGORY))
        .agg(count("*").alias("children"))
    )
    link_status = (
        when(col(PARENT).isNull(), "root")
        .when(col(PARENT) == col(CATEGORY), "self")
        .when(col("has_parent"), "ok")
        .otherwise("orphan")
    )
    return (
        tree.join(child_counts, CATEGORY, "left")
        .join(parents, PARENT, "left")
        .select(CATEGORY, PARENT, link_status.alias("link"), "children")
        .fillna({"children": 0})
    )


def ancestry(tree: DataFrame) -> DataFrame:
    """Return each category's ``status`` and ``ancestors``, ordered upward starting with the category itself.

    The status is rooted, orphaned or looped, depending on whether the path ends at a root, a missing parent
    or a cycle. Each iteration extends a path with the path of its next ancestor (pointer jumping), so
    depth ``d`` takes about ``log2(d)`` joins.
    """
    is_unresolved = col("status").isNull()
    paths = tree.select(
        CATEGORY,
        array(CATEGORY).alias("ancestors"),
        col(PARENT).alias("next"),
        when(col(PARENT).isNull(), "rooted").alias("status"),
    )
    while True:
        next_paths = paths.select(
            col(CATEGORY).alias("next"), struct("*").alias("onward")
        )
        is_orphan = col("onward").isNull()
        ancestors = coalesce(array_union("ancestors", "onward.ancestors"), "ancestors")
        status = (
            when(is_orphan, "orphaned")
            .when(array_contains(ancestors, col("onward.next")), "looped")
            .otherwise(col("onward.status"))
        )
        extended_paths = (
            paths.filter(is_unresolved)
            .join(next_paths, "next", "left")
            .select(
                CATEGORY,
                ancestors.alias("ancestors"),
                "onward.next",
                status.alias("status"),
            )
        )
        metrics = Observation()
        updated_paths = paths.filter(~is_unresolved).unionByName(extended_paths)
        paths, previous = (
            materialize(
                updated_paths.observe(metrics, count_if(is_unresolved).alias("open"))
            ),
            paths,
        )
        release(previous)
        if metrics.get["open"] == 0:
            return paths.drop("next")


def build_category_lineages(tree: DataFrame) -> DataFrame:
    """Return each category's ``status`` and, if rooted, its ``root_id``, ``depth`` and ``lineage``."""
    lineage = when(col("status") == "rooted", reverse("ancestors"))
    return ancestry(tree).select(
        CATEGORY,
        "status",
        get(lineage, 0).alias("root_id"),
        (array_size(lineage) - 1).alias("depth"),
        lineage.alias("lineage"),
    )


def roll_up(pairs: DataFrame, item_categories: DataFrame, tree: DataFrame) -> DataFrame:
    """Aggregate ``weight``, ``active_items`` and ``users`` over all items in each category's subtree.

    ``item_categories`` maps items to categories. An item counts once per category, even if multiple
    paths lead there.
    """
    ancestors = ancestry(tree).select(CATEGORY, explode("ancestors").alias("ancestor"))
    item_ancestors = item_categories.join(ancestors, CATEGORY).select(
        ITEM, col("ancestor").alias(CATEGORY)
    )
    item_ancestors = materialize(item_ancestors.distinct())
    pairs = materialize(pairs)
    item_totals = (
        pairs.groupBy(ITEM)
        .agg(F.sum(WEIGHT).alias(WEIGHT))
        .join(item_ancestors, ITEM)
        .groupBy(CATEGORY)
        .agg(F.sum(WEIGHT).alias(WEIGHT), count("*").alias("active_items"))
    )
    user_counts = (
        pairs.join(item_ancestors, ITEM)
        .groupBy(CATEGORY)
        .agg(count_distinct(USER).alias("users"))
    )
    totals = (
        tree.select(CATEGORY)
        .join(item_totals, CATEGORY, "left")
        .join(user_counts, CATEGORY, "left")
    )
    return totals.fillna(0)
