"""Tests for toxicity scoring. The insults and threats are synthetic and do not target anyone."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm import queries
from shelfrank.llm.toxicity import fit_toxicity_model, score_toxicity, build_seed_model
from shelfrank.llm.toxicity_grammar import CLASSES, build_clause_grammar
from tests.llm.corpus import documents, generate_prose, read_stored_rows

GRAMMAR = build_clause_grammar()
GRAMMAR_TRANSITIONS = GRAMMAR.tabulate(CLASSES)


def collect_toxicity_scores(spark, texts: list[str], model=None) -> list:
    return (
        score_toxicity(documents(spark, enumerate(texts)), model or build_seed_model())
        .orderBy("doc_id")
        .collect()
    )


def test_prediction_depends_on_clause_context(spark):
    expected = {
        "You are an IDIOT!": (1, "aimed insult"),
        "No, you idiot.": (1, "aimed insult"),
        "It is not so. Du bist ein Trottel": (1, "aimed insult"),
        "I’ll kill you.": (1, "aimed threat"),
        "You're trash.": (1, "aimed slight"),
        "You aren't an idiot.": (0, "negated insult"),
        "The witness said you were called an idiot.": (0, "reported insult"),
        "As I said, you are an idiot.": (1, "aimed insult"),
        "Ich sagte, du bist ein Trottel.": (1, "aimed insult"),
        "I heard that the caller said: you idiot.": (0, "reported insult"),
        "I will never hurt you.": (0, None),
        "Kill the process. You can restart it.": (0, None),
        "Take out the trash.": (0, "slight"),
    }
    assert {
        row.text: (row.predicted, row.top_pattern)
        for row in collect_toxicity_scores(spark, list(expected))
    } == expected


def test_reports_threat_at_end_of_long_text(spark):
    [row] = collect_toxicity_scores(
        spark, [generate_prose(1, 200_000) + "\nWe will strangle you"]
    )
    assert (row.predicted, row.n_clauses, row.top_clause) == (
        1,
        1,
        "we will strangle you",
    )


@given(st.lists(st.sampled_from(CLASSES), max_size=15))
def test_transition_table_matches_composed_transducers(symbols):
    state, state_id = GRAMMAR.start, 0
    for symbol in symbols:
        state, *expected = GRAMMAR.step(state, symbol)
        state_id, *actual = GRAMMAR_TRANSITIONS[state_id][CLASSES.index(symbol)]
        assert actual == expected


def test_learned_insults_match_inflections_respect_negation_and_exclude_neutral_words(
    spark,
):
    toxic_texts = [
        f"{generate_prose(n, 20)} zorblat{'eiou'[n % 4]} {generate_prose(n + 99, 9)} wuxx"
        for n in range(40)
    ]
    toxic_texts += [f"bystander zorblate wuxx {n}" for n in range(4)]
    docs = documents(
        spark, enumerate(toxic_texts + [generate_prose(n) for n in range(200, 400)])
    )
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id < 44) as toxic")
    )
    texts = [
        "Zorblatissimo wuxx",
        "It is not wuxx, never zorblate",
        "bystander bystander",
        generate_prose(999),
    ]
    assert [row.predicted for row in collect_toxicity_scores(spark, texts, model)] == [
        1,
        0,
        0,
        0,
    ]


def test_recall_and_false_positive_rate_on_held_out_documents(spark, shop_dir):
    labels = dict(read_stored_rows(shop_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, shop_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    y_true, y_pred = np.array(
        [
            (labels[row.doc_id], row.predicted)
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.7 and y_pred[y_true == 0].mean() <= 0.03
