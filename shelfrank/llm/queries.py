"""Named queries over a directory of corpus tables, using the production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    array_union,
    col,
    size,
)

from shelfrank.llm.boosted_trees import TreeEnsemble
from shelfrank.llm.decontamination import Match, find_contamination
from shelfrank.llm.html_extraction import extract_main_text
from shelfrank.llm.labelled import held_out
from shelfrank.llm.latent_space import fit_latent_space
from shelfrank.llm.license_scan import scan_licenses
from shelfrank.llm.license_signatures import SIGNATURES
from shelfrank.llm.minhash import MinHash
from shelfrank.llm.mixing import mix_sources
from shelfrank.llm.near_duplicates import near_duplicate_groups
from shelfrank.llm.quality_classifier import fit_quality_classifier, score_quality
from shelfrank.llm.quality_rules import judge_quality
from shelfrank.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfrank.sources.tables import table_path

# Target mixture: three upweighted sources, with a weight of 1 for each of the others.
SOURCE_WEIGHTS = {"src0": 4.0, "src1": 3.0, "src2": 2.0}
OTHER_SOURCE_WEIGHT = 1.0
# License names whose matches are always reported, even when a more specific signature takes precedence.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def train_quality_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    return fit_quality_classifier(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, resampled to the target source weights."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, OTHER_SOURCE_WEIGHT
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching item, if any."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(
        docs, read_table(spark, data_dir, "benchmark"), fit_latent_space(docs)
    )
    return matches.select("doc_id", *Match._fields)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% ``held_out`` split."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_quality(docs, keep_text=False).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        "n_clauses",
        "top_pattern",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the positions of its ``BASE_PHRASES`` matches."""
    base_rule_ids = [
        rule_id
        for rule_id, signature in enumerate(SIGNATURES)
        if signature.pattern in BASE_PHRASES
    ]
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_matches = col("base")
    return scanned_df.withColumn(
        "base", F.filter("matches", lambda match: match.rule.isin(base_rule_ids))
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.first_word).alias("first_word"),
        array_max(base_matches.first_word).alias("last_word"),
        array_join(array_sort(array_distinct(base_matches.label)), ",").alias(
            "base_labels"
        ),
        array_join(array_sort(array_union(base_matches.label, "licenses")), ",").alias(
            "labels"
        ),
        "score",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )
