"""Tests for the quality rules and classifier. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from shelfrank.arrays import to_lists
from shelfrank.llm import queries
from shelfrank.llm.boosted_trees import fit_boosted_trees, sigmoid
from shelfrank.llm.labelled import sample_labelled_docs
from shelfrank.llm.quality_classifier import fit_quality_classifier, score_quality
from shelfrank.llm.quality_rules import judge_quality
from shelfrank.llm.robust_covariance import (
    RobustCovarianceConfig,
    fit_robust_covariance,
)
from shelfrank.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import documents, generate_prose, read_stored_rows
from tests.llm.plain import compute_base_counts, is_held_out

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXT_FRAGMENTS = [
    *" \n\r\t\0\u00a0aAé😀#|",
    "a b c ",
    "a line\n",
    "w" * 8,
    "w" * 31,
    "a line of more than thirty-two bytes\n",
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_python_reference(texts):
    counts = compute_text_statistics(pa.array(texts))
    assert list(zip(*(counts[name] for name in BASE_COLUMNS))) == [
        compute_base_counts(text) for text in texts
    ]


def test_robust_covariance_ignores_outliers_and_duplicates(spark, many_partitions):
    rng = np.random.default_rng(0)
    distributions = {1: ([0, 0], [[4, 3], [3, 4]]), 2: ([9, -9], [[1, 0], [0, 9]])}
    tables = []
    for group, (center, covariance) in distributions.items():
        inliers = rng.multivariate_normal(center, covariance, 8000)
        samples = [inliers, rng.normal(40, 1, (800, 2)), np.full((9000, 2), 25.0)]
        tables.append(
            pa.table(
                {"group": [group] * 17_800, "vector": to_lists(np.concatenate(samples))}
            )
        )
    vectors = spark.createDataFrame(pa.concat_tables(tables))
    for group, center, precision in fit_robust_covariance(
        vectors, 2, RobustCovarianceConfig(ridge=0.001, tolerance=0.002)
    ).collect():
        assert np.allclose(center, distributions[group][0], atol=0.3)
        assert np.allclose(
            np.linalg.inv(np.reshape(precision, (2, 2))),
            distributions[group][1],
            rtol=0.3,
            atol=0.3,
        )


def test_robust_covariance_resists_masking_by_dense_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    inliers = rng.normal(0, 1, (2000, 8))
    outliers = rng.normal(0, 0.05, (1000, 8)) + 20 * np.eye(8)[0]
    vectors = spark.createDataFrame(
        pa.table(
            {"group": [1] * 3000, "vector": to_lists(np.vstack([inliers, outliers]))}
        )
    )
    [(_, center, precision)] = fit_robust_covariance(vectors, 8).collect()
    offset = outliers.mean(axis=0) - center
    assert (
        np.allclose(center, 0, atol=0.2)
        and offset @ np.reshape(precision, (8, 8)) @ offset > 10**2
    )


def test_rejects_large_cluster_of_similar_low_quality_documents(spark):
    clean = [(n, generate_prose(n, 60 + n % 40)) for n in range(400)]
    low_quality = [
        (1000 + n, f"{generate_prose(7, 900).upper()} {generate_prose(n, 9)}")
        for n in range(200)
    ]
    accepted = (
        judge_quality(documents(spark, clean + low_quality))
        .filter("kept")
        .select("doc_id")
        .collect()
    )
    assert sorted(doc_id for [doc_id] in accepted) == list(range(400))


def test_quality_is_evaluated_per_source(spark):
    def make_table_text(seed: int) -> str:
        return generate_prose(seed).replace(" ", "|| ")

    clean = [(n, generate_prose(n, 60 + 9 * n), "en", "web") for n in range(200)] + [
        (200, generate_prose(200), None, None)
    ]
    tabular = [(300 + n, make_table_text(n), "en", "tables") for n in range(100)]
    low_quality = [
        make_table_text(1),
        generate_prose(2).upper().replace(" ", "!! "),
        "spam " * 99,
        generate_prose(3, 49),
        None,
    ]
    rejected = [(500 + n, text, "en", "web") for n, text in enumerate(low_quality)] + [
        (600, low_quality[1], "xx", "alone")
    ]
    accepted = (
        judge_quality(documents(spark, clean + tabular + rejected))
        .filter("kept")
        .select("doc_id")
        .collect()
    )
    assert sorted(doc_id for [doc_id] in accepted) == [
        row[0] for row in clean + tabular
    ]


def test_quality_rules_match_reference_counts_and_labels(spark, shop_dir):
    texts = dict(read_stored_rows(shop_dir, "documents", "doc_id", "text"))
    labels = dict(read_stored_rows(shop_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_verdicts(spark, shop_dir).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: compute_base_counts(text) for doc_id, text in texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.97


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    examples = np.random.default_rng(0).uniform(size=(4000, 3))
    labels = ((examples[:, 0] > 0.3) ^ (examples[:, 1] > 0.6)).astype(int)
    model = fit_boosted_trees(examples[:3000], labels[:3000])
    assert ((model.predict(examples[3000:]) > 0.5) == labels[3000:]).mean() > 0.97

    def get_leaf_value(tree: int, example: np.ndarray, node: int = 0) -> float:
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        goes_right = example[model.features[tree, node]] > model.thresholds[tree, node]
        return get_leaf_value(tree, example, 2 * node + 1 + goes_right)

    logits = [
        model.base + sum(get_leaf_value(tree, x) for tree in range(len(model.leaves)))
        for x in examples[:20]
    ]
    assert np.allclose(model.predict(examples[:20]), sigmoid(np.array(logits)))


def test_sample_respects_limit_and_excludes_invalid_labels(spark):
    docs = documents(spark, ((n, generate_prose(n, 5)) for n in range(30)))
    labels = [
        (0, 0),
        (0, 1),
        (1, None),
        (None, 1),
        (2, 1),
        *((n, 1) for n in range(2, 30)),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    assert sorted(
        row.doc_id
        for row in sample_labelled_docs(docs, labels, "quality", 99).collect()
    ) == list(range(2, 30))
    assert sample_labelled_docs(docs, labels, "quality", 9).count() == 9
    assert {
        row.score
        for row in score_quality(
            docs, fit_quality_classifier(docs, labels.limit(0))
        ).collect()
    } == {0.5}


def test_sampling_large_label_set_selects_ids_with_lowest_hash(spark, many_partitions):
    docs = spark.range(60_000).selectExpr(
        "id as doc_id", "'text' as text", "int(id % 2) as quality"
    )
    expected = (
        docs.orderBy(xxhash64("doc_id")).limit(5000).select("text", "doc_id", "quality")
    )
    assert sorted(
        sample_labelled_docs(docs, docs, "quality", 5000).collect()
    ) == sorted(expected.collect())


def test_classifier_accuracy_on_held_out_documents(spark, shop_dir):
    labels = dict(read_stored_rows(shop_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, shop_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.97
    training_ids = {
        row.doc_id for row in queries.read_training_labels(spark, shop_dir).collect()
    }
    assert training_ids == {doc_id for doc_id in labels if not is_held_out(doc_id)}
