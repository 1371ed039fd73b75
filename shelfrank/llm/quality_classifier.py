"""Document quality classifier using gradient-boosted trees on text statistics."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shelfrank.llm.batches import with_batch_columns, as_utf8_text
from shelfrank.llm.boosted_trees import BoostingParams, TreeEnsemble, fit_boosted_trees
from shelfrank.llm.labelled import MAX_EXAMPLES, sample_labelled_docs
from shelfrank.llm.text_statistics import (
    COUNT_COLUMNS,
    compute_text_statistics,
    with_statistics,
)

_PER_CHARACTER_FEATURES = [
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_other_marks",
    "n_trailing_bytes",
]
_PER_WORD_FEATURES = [
    "word_chars",
    "n_distinct_words",
    "n_short_words",
    "n_long_words",
    "n_repeat_words",
    "n_lines",
    "n_stops",
    "n_pauses",
    "n_exclamations",
]


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    boosting_params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit a classifier that predicts the 0/1 ``label_col`` of ``labels`` from ``docs``, joined on ``doc_id``.

    Text statistics are computed on the executors, and at most ``max_examples`` rows are collected to the driver
    for training. Duplicates with the same label count once; null and conflicting labels are ignored. With no
    training examples, the model scores every text 0.5.
    """
    sample_df = with_statistics(
        sample_labelled_docs(docs, labels, label_col, max_examples)
    ).select(*COUNT_COLUMNS, "label")
    examples = (
        sample_df.distinct()
        .orderBy(xxhash64(*COUNT_COLUMNS), "label")
        .limit(max_examples)
        .toArrow()
    )
    counts = {name: examples[name].to_numpy() for name in COUNT_COLUMNS}
    return fit_boosted_trees(
        features(counts), examples["label"].to_numpy(), boosting_params
    )


def score_quality(
    docs: DataFrame, model: TreeEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Scoring uses only the full text and needs no shuffle, so identical texts get identical scores. Null text is
    treated as empty.
    """

    def score_batch(batch) -> dict:
        scores = model.predict(features(compute_text_statistics(batch["text"])))
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_batch_columns(
        docs, [as_utf8_text()], "score double, predicted int", lambda: score_batch
    )


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build the feature matrix, one row per text: the log word count, then the other counts normalized to rates."""
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    return np.column_stack(
        [
            np.log1p(counts["n_words"]),
            counts["n_dup_lines"] / n_lines,
            *(counts[name] / n_chars for name in _PER_CHARACTER_FEATURES),
            *(counts[name] / n_words for name in _PER_WORD_FEATURES),
        ]
    )
