"""Sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from shelfrank.llm.batches import as_utf8_text
from shelfrank.operators.ordering import take_ordered
from shelfrank.storage.scratch import materialize, release

MAX_EXAMPLES = 50_000


def held_out(num_folds: int = 4, fold: int = 2) -> Column:
    """Flag holdout documents: the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text``, ``doc_id`` and ``label`` for at most ``max_examples`` labelled ids, sampled by hash.

    Null labels, null ids and ids with conflicting labels are dropped. Regardless of the number of labels, little
    more than the sampled ids is collected on one node. The ids are broadcast to avoid shuffling the text.
    """
    consistent_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter("label = highest")
    )
    hashed_labels = materialize(
        consistent_labels.select(xxhash64("doc_id").alias("draw"), "doc_id", "label")
    )
    sample = materialize(take_ordered(hashed_labels, max_examples).drop("draw"))
    release(hashed_labels)
    return (
        docs.select("doc_id", as_utf8_text())
        .join(broadcast(sample), "doc_id")
        .select("text", "doc_id", "label")
    )
