"""Quality rules that reject documents whose text statistics are outliers for their language and source."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    col,
    greatest,
    isnull,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from shelfrank.llm.batches import unique_column_name
from shelfrank.llm.robust_covariance import (
    RobustCovarianceConfig,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from shelfrank.llm.text_statistics import COUNT_COLUMNS, with_statistics
from shelfrank.operators.lookup import skew_aware_join
from shelfrank.storage.scratch import materialize, release


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on length, repetition and robust Mahalanobis distance that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 5.0
    groups: Sequence[str] = ("lang", "source")
    concentration: RobustCovarianceConfig = RobustCovarianceConfig()


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), keep_text: bool = True
) -> DataFrame:
    """Add the ``text_statistics`` counts, ``base_failed``, ``distance`` and the ``kept`` flag.

    ``base_failed`` flags texts that are too short (including null and empty ones) or too repetitive. Each group's
    minimum covariance determinant estimate is fitted on the remaining texts, counting duplicates once.
    ``distance`` is the Mahalanobis distance under that estimate, or null if no text in the group passes. A null
    language or source forms its own group. Every row gets a ``kept`` value, and identical rows get the same one.

    Texts are never shuffled. They are scanned twice, or only once if ``keep_text`` is false.
    """
    group_col = unique_column_name(docs, "group")
    estimate_col = unique_column_name(docs, "estimate")
    group_key = xxhash64(*(struct(isnull(name), name) for name in rules.groups))
    stats_df = with_statistics(docs).withColumn(group_col, group_key)
    materialized_df = materialize(
        stats_df.select(group_col, *COUNT_COLUMNS)
        if keep_text
        else stats_df.drop("text")
    )

    n_words = col("n_words")
    vector = _transformed_statistics()
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    vectors = materialized_df.filter(~base_failed).select(
        col(group_col).alias("group"), array(*vector).alias("vector")
    )
    estimates = fit_robust_covariance(vectors, len(vector), rules.concentration)
    estimates = estimates.select(
        col("group").alias(group_col), struct("center", "precision").alias(estimate_col)
    )

    joined_df = skew_aware_join(
        stats_df if keep_text else materialized_df,
        estimates,
        [group_col],
        sample_from=materialized_df,
    )
    if keep_text:
        release(materialized_df)
    distance = sqrt(
        squared_mahalanobis_distance(
            vector, col(estimate_col)["center"], col(estimate_col)["precision"]
        )
    )
    return (
        joined_df.withColumns({"base_failed": base_failed, "distance": distance})
        .withColumn(
            "kept", ~col("base_failed") & (col("distance") <= rules.max_distance)
        )
        .drop(group_col, estimate_col)
    )


def _transformed_statistics() -> list[Column]:
    """Return variance-stabilized text statistics, each scaled by its smallest meaningful difference.

    Length is deliberately excluded so that long texts are not penalized.
    """

    def arcsine_ratio(numerator: Column | str, denominator: str) -> Column:
        return asin(sqrt(try_divide(numerator, greatest(denominator, lit(1)))))

    n_punctuation = (
        col("n_stops") + col("n_pauses") + col("n_exclamations") + col("n_other_marks")
    )
    return [
        log((col("word_chars") + 1) / (col("n_words") + 1)) / 0.08,
        arcsine_ratio("n_short_words", "n_words") / 0.06,
        arcsine_ratio("n_symbols", "word_chars") / 0.05,
        arcsine_ratio("n_capitals", "word_chars") / 0.08,
        arcsine_ratio("n_digits", "word_chars") / 0.10,
        arcsine_ratio(n_punctuation, "word_chars") / 0.05,
        arcsine_ratio("n_repeat_words", "n_words") / 0.15,
        arcsine_ratio("n_dup_lines", "n_lines") / 0.20,
    ]
