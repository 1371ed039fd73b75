"""Build a filtered, deduplicated and decontaminated training mixture from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. Filter stages return a subset of ``docs`` with its schema and values unchanged. Empty input
produces empty output.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from shelfrank.jobs.run import JobRun
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.latent_space import fit_latent_space
from shelfrank.llm.mixing import mix_sources
from shelfrank.llm.near_duplicates import drop_near_duplicates
from shelfrank.llm.quality_classifier import score_quality
from shelfrank.llm.quality_rules import judge_quality
from shelfrank.llm.queries import (
    OTHER_SOURCE_WEIGHT,
    SOURCE_WEIGHTS,
    train_quality_model,
    read_table,
)
from shelfrank.session import build_session
from shelfrank.sources.tables import table_path
from shelfrank.storage.scratch import materialize, release


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return _apply_filter(
        docs, ["text", "lang", "source"], lambda df: judge_quality(df).filter("kept")
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is treated as empty.

    The classifier is trained on labelled documents from the unfiltered corpus, because the quality rules leave
    few negative examples.
    """
    model = train_quality_model(spark, sf_dir)
    return _apply_filter(
        docs, ["text"], lambda df: score_quality(df, model).filter("predicted = 1")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    latent_space = fit_latent_space(docs)
    return _apply_filter(
        docs,
        ["text"],
        lambda df: find_contamination(df, benchmark, latent_space).filter(
            "not contaminated"
        ),
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights and shuffle them.

    Sets ``rate``, ``copy`` and ``shuffle_key``. A null source is treated as a separate source.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, OTHER_SOURCE_WEIGHT)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``output``. A rerun resumes after the last completed stage."""
    input_paths = [
        table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    job_run = JobRun(spark, output, "corpus_pipeline", input_paths)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = job_run.table(name, partial(stage, spark, docs, sf_dir))
    return docs


def _apply_filter(
    docs: DataFrame, inputs: list[str], keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter ``docs`` with ``keep``. Rows are wrapped in a struct so the filter cannot overwrite their columns."""
    return keep(docs.select(*inputs, struct("*").alias("document"))).select(
        "document.*"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder of the Parquet tables")
    parser.add_argument("output", help="the folder to write to")
    arguments = parser.parse_args()
    run_with_checkpoints(
        build_session("corpus pipeline"), arguments.data_dir, arguments.output
    )
