"""Test all operators and stages on nulls, empty and huge texts, duplicates, column name collisions and empty tables."""

import os

import pytest
from pyspark.sql.functions import col, concat, expr, lit

import corpus_pipeline
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.html_extraction import extract_main_text
from shelfrank.llm.latent_space import fit_latent_space
from shelfrank.llm.license_scan import scan_licenses
from shelfrank.llm.quality_classifier import fit_quality_classifier, score_quality
from shelfrank.llm.quality_rules import judge_quality
from shelfrank.llm.token_counts import Vocabulary, apply_edits, count_tokens
from shelfrank.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfrank.llm.url_filter import index_rules, classify_urls
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_extra_columns

INTERNAL_COLUMN_NAMES = "fields _fields group estimate key label node row_key stays earlier document identity a.b".split()


def edited_counts(docs):
    vocabulary = Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    return apply_edits(
        count_tokens(docs, vocabulary), expr("array(struct(3, 2, 'ab'))"), vocabulary
    )


def make_labels(docs):
    return docs.selectExpr(
        "doc_id", "nullif(doc_id % 3, 2) as quality", "nullif(doc_id % 3, 2) as toxic"
    )


def judged_urls(docs):
    rules = docs.selectExpr("source as host", "lang as path", "'block' as verdict")
    return classify_urls(
        docs.withColumn("url", concat(lit("http://web/"), "text")), index_rules(rules)
    )


OPERATORS = {
    "n_tokens": edited_counts,
    "n_chars": lambda docs: extract_main_text(docs.withColumn("html", col("text"))),
    "contaminated": lambda docs: find_contamination(
        docs,
        docs.selectExpr("doc_id as item_id", "left(text, 300) as text"),
        fit_latent_space(docs),
    ),
    "verdict": judged_urls,
    "score": lambda docs: score_quality(
        docs, fit_quality_classifier(docs, make_labels(docs))
    ),
    "kept": judge_quality,
    "predicted": lambda docs: score_toxicity(
        docs, fit_toxicity_model(docs, make_labels(docs))
    ),
    "n_words": scan_licenses,
}


@pytest.mark.parametrize("output", OPERATORS)
def test_operator_populates_every_row_and_preserves_other_columns(spark, output):
    docs = with_extra_columns(
        documents(spark, EDGE_CASE_ROWS), output.upper(), *INTERNAL_COLUMN_NAMES
    )
    rows = OPERATORS[output](docs).collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, 1, 2, 3, 4, 5, 6, 7, 7]
    assert all(row[output] not in (None, "extra") for row in rows)
    assert all(row[name] == "extra" for row in rows for name in INTERNAL_COLUMN_NAMES)
    first, second = (row for row in rows if row.doc_id == 7)
    null_result, empty_result = (row[output] for row in rows if row.doc_id in (1, 2))
    assert first == second and (null_result == empty_result or output == "verdict")


@pytest.mark.parametrize("output", OPERATORS)
def test_empty_input_returns_empty_result(spark, output):
    assert OPERATORS[output](documents(spark, [])).select(output).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_subset_of_input_rows(spark, shop_dir, name, stage):
    docs = with_extra_columns(
        documents(spark, EDGE_CASE_ROWS),
        "kept",
        "score",
        "contaminated",
        "count",
        *INTERNAL_COLUMN_NAMES
    )
    result = stage(spark, docs, shop_dir)
    assert result.columns == docs.columns + (
        ["rate", "copy", "shuffle_key"] if name == "mixing" else []
    )
    assert (
        set()
        < {row[: len(docs.columns)] for row in result.collect()}
        <= set(map(tuple, docs.collect()))
    )
    assert stage(spark, docs.limit(0), shop_dir).collect() == []
