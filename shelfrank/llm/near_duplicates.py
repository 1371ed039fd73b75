"""Near-duplicate detection: generate candidates with tensored MinHash LSH, then verify their full shingle sets.

1. Compute each text's signature once. Texts with identical shingle sets collapse into a single node.
2. Drop collection hashes that are unique to one node, and pair up the rest to form LSH table keys.
3. Treat nodes in the same bucket as candidates, grouped by the minimum node id. Oversized buckets (e.g. from
   boilerplate) are not truncated. Their nodes are regrouped by their rarest shingles (prefix filtering), which
   prunes false positives but provably never separates near duplicates (Chaudhuri et al., 2006).
4. Use ``set_links`` to compare the full sets in each group and merge the edges into connected components.
"""

import sys
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from shelfrank.llm.batches import with_batch_columns, as_utf8_text, unique_column_name
from shelfrank.llm.minhash import MinHash, lsh_table_keys
from shelfrank.llm.set_links import find_similarity_components, aggregate_by_key
from shelfrank.llm.sieve import might_contain
from shelfrank.operators.lookup import skew_aware_join
from shelfrank.storage.scratch import materialize, materialize_with_count, release

CROWDED_BUCKET = 100


@dataclass(frozen=True)
class _DuplicateGroups:
    """``rows`` holds the ``row_key``, ``n_shingles`` and ``digest`` of every input row.

    ``firsts`` maps each digest in a multi-row group to that group's canonical (minimum) row key, ``first``.
    """

    rows: DataFrame
    firsts: DataFrame


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. ``component_id`` is the minimum id in the
    document's connected component of near duplicates, and ``kept`` is true if it equals ``doc_id``. There are
    no false positive matches. With the default collections, the false negative rate is below one in a million
    at exactly 80% similarity, and lower for more similar pairs.

    Texts that are null or have no words produce no shingles and never match. Duplicate input rows produce
    duplicate output rows. A row with a null id still connects its neighbours, but ``component_id`` is null only
    if the component has no non-null id.
    """
    groups = _group_near_duplicates(docs, minhash)
    doc_id = col("row_key.doc_id")
    component_id = coalesce("first", "row_key").doc_id
    return skew_aware_join(groups.rows, groups.firsts, ["digest"]).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping only the row with the minimum id in each near-duplicate group.

    Exact duplicate rows are also reduced to one. Texts without words belong to no group, so all are kept. The
    texts are scanned again, and the shuffle is mostly limited to the rows being dropped.
    """
    groups = _group_near_duplicates(docs, minhash)
    key_col = unique_column_name(docs, "row_key")
    keep_col = unique_column_name(docs, "stays")
    members = skew_aware_join(groups.rows, groups.firsts, ["digest"], "inner")
    key_counts = members.groupBy(
        col("row_key").alias(key_col), expr("row_key = first").alias(keep_col)
    ).count()
    duplicate_keys, num_keys = materialize_with_count(
        key_counts.filter(~col(keep_col) | (col("count") > 1)).drop("count")
    )
    keyed_df = docs.withColumn(key_col, _row_key())
    is_candidate = might_contain(col(key_col), duplicate_keys, num_keys)
    row_keys = groups.rows.select(col("row_key").alias(key_col))
    flagged_df = skew_aware_join(
        keyed_df.filter(is_candidate), duplicate_keys, [key_col], sample_from=row_keys
    )
    release(groups.rows, groups.firsts)
    retained_df = flagged_df.filter(isnull(keep_col))
    if not duplicate_keys.filter(col(keep_col)).isEmpty():
        retained_df = retained_df.union(
            flagged_df.filter(col(keep_col)).dropDuplicates([key_col])
        )
    return (
        keyed_df.filter(~is_candidate)
        .drop(key_col)
        .union(retained_df.drop(key_col, keep_col))
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids, and sorts by id with nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _group_near_duplicates(docs: DataFrame, minhash: MinHash) -> _DuplicateGroups:
    texts = docs.select(_row_key().alias("row_key"), "text")
    schema = "n_shingles long, digest binary, collections array<long>"
    signatures = materialize(
        with_batch_columns(
            texts,
            [as_utf8_text()],
            schema,
            lambda: lambda batch: minhash.sign(batch["text"]),
        ).drop("text")
    )
    nodes = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "collections")
        .agg(F.min("row_key").alias("row_key"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    buckets = _build_lsh_buckets(nodes)
    candidates = _get_candidate_texts(texts, nodes, buckets)
    small_buckets = buckets.filter("not crowded").select(
        "group", "node", lit(sys.maxsize).alias("most_shared")
    )
    members = small_buckets.union(
        _group_by_shingle(candidates.filter("crowded"), minhash)
    )
    components = find_similarity_components(members, candidates, minhash)

    assignments = components.join(
        nodes.withColumnRenamed("node", "member"), "member", "right"
    )
    assignments = materialize(
        assignments.filter("node IS NOT NULL OR copies > 1").select(
            coalesce("node", "member").alias("component"), "digest", "row_key"
        )
    )
    min_keys = aggregate_by_key(
        assignments, "component", F.min("row_key").alias("first")
    )
    canonical_keys = materialize(
        assignments.join(min_keys, "component").select("digest", "first")
    )
    release(nodes, buckets, candidates, components, assignments)
    return _DuplicateGroups(signatures, canonical_keys)


def _build_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return the ``group`` and ``node`` pairs of multi-node LSH buckets, flagging oversized ones as ``crowded``."""
    shared_keys = _find_shared_keys(
        nodes.select("node", col("collections").alias("keys"))
    )
    eligible_nodes = materialize(
        shared_keys.groupBy("node")
        .agg(collect_list("key").alias("shared"))
        .filter("size(shared) > 1")
    )
    collisions = _find_shared_keys(
        eligible_nodes.select("node", lsh_table_keys(col("shared")).alias("keys"))
    )
    buckets = materialize(
        collisions.select(
            "group", "node", (col("size") > CROWDED_BUCKET).alias("crowded")
        ).distinct()
    )
    release(eligible_nodes)
    return buckets


def _find_shared_keys(node_keys: DataFrame) -> DataFrame:
    """Explode ``keys`` and keep the shared ones, adding their node count (``size``) and minimum node (``group``)."""
    postings = node_keys.select("node", explode("keys").alias("key"))
    key_stats = aggregate_by_key(
        postings, "key", count("*").alias("size"), F.min("node").alias("group")
    )
    return postings.join(key_stats.filter("size > 1"), "key")


def _get_candidate_texts(
    texts: DataFrame, nodes: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Return one text per node in a multi-node bucket. Prefiltering keeps most other texts out of the shuffle."""
    candidate_nodes = buckets.groupBy("node").agg(F.max("crowded").alias("crowded"))
    candidate_nodes, num_nodes = materialize_with_count(
        candidate_nodes.join(nodes.select("node", "row_key", "n_shingles"), "node")
    )
    prefiltered_df = texts.filter(
        might_contain(col("row_key"), candidate_nodes, num_nodes)
    )
    candidates = prefiltered_df.dropDuplicates(["row_key"]).join(
        candidate_nodes, "row_key"
    )
    candidates = materialize(
        candidates.select("node", "n_shingles", "crowded", as_utf8_text())
    )
    release(candidate_nodes)
    return candidates


def _group_by_shingle(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Group nodes by shingle for prefix filtering. ``most_shared`` bounds the overlap if it is the rarest one shared.

    The bound is the shingle's rank in the node's set, by descending frequency. The bounds of common shingles are
    too low for a match, so in effect only the rarest shingles generate candidate pairs.
    """

    def compute_shingles(batch: pa.RecordBatch) -> dict:
        return {"keys": minhash.shingle_sets(batch["text"])}

    shared_keys = _find_shared_keys(
        with_batch_columns(
            candidates, [as_utf8_text()], "keys array<long>", lambda: compute_shingles
        )
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("size"), "key")
    )
    return shared_keys.select("group", "node", frequency_rank.alias("most_shared"))
