"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm import decontamination, queries
from shelfrank.llm.decontamination import compute_sequence_overlap, find_contamination
from shelfrank.llm.latent_space import LatentSpaceConfig, Passages, fit_latent_space
from shelfrank.llm.words import tokenize_normalized
from tests.llm.corpus import (
    documents,
    generate_prose,
    read_stored_rows,
    with_words_replaced,
)

BENCHMARK_ITEMS = [
    generate_prose(1000 + i, num_words)
    for i, num_words in enumerate([15, 40, 40, 40, 40, 60, 40])
]
ANSWER = "about seventeen kilometres"
HALF_REWORDED = with_words_replaced(
    BENCHMARK_ITEMS[4], {position for position in range(40) if position % 5 < 2}
)
CONTAMINATED_TEXTS = {
    0: BENCHMARK_ITEMS[0],
    1: BENCHMARK_ITEMS[1].upper().replace(".", " —").replace(" ", ",\n"),
    2: with_words_replaced(BENCHMARK_ITEMS[2], range(3, 40, 7)),
    3: re.sub(r"(\S+ ){5}", r"\g<0>indeed ", BENCHMARK_ITEMS[3]),
    4: f"{HALF_REWORDED} It is {ANSWER}.",
    5: " ".join(BENCHMARK_ITEMS[5].split()[12:36]),
}
CLEAN_TEXTS = [
    HALF_REWORDED,
    " ".join(BENCHMARK_ITEMS[6].split()[:8]),
    " ".join(reversed(BENCHMARK_ITEMS[6].split())),
]


@pytest.fixture(scope="module")
def planted(spark):
    passages = [*CONTAMINATED_TEXTS.values(), *CLEAN_TEXTS] + [""] * 300
    docs = documents(
        spark,
        (
            (n, f"{generate_prose(n, 50 + n)} {text} {generate_prose(-n - 2000)}")
            for n, text in enumerate(passages)
        ),
    )
    return docs, fit_latent_space(docs)


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000])
def test_detects_verbatim_reworded_and_partial_leaks_without_false_positives(
    spark, planted, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [
        (n, text, ANSWER if n == 4 else None)
        for n, text in enumerate([*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], "of the", None])
    ]
    benchmark, (docs, space) = (
        spark.createDataFrame(items, "item_id int, text string, answer string"),
        planted,
    )
    matches = {
        row.doc_id: row
        for row in find_contamination(docs, benchmark, space)
        .filter("contaminated")
        .collect()
    }
    assert {doc_id: row.item_id for doc_id, row in matches.items()} == {
        item_id: item_id for item_id in CONTAMINATED_TEXTS
    }
    assert [matches[doc_id].overlap for doc_id in (0, 1, 3)] == [1, 1, 1] and matches[
        3
    ].longest_run == 5
    assert (
        matches[4].answer_found
        and matches[4].overlap < 0.7
        and matches[5].longest_run >= 24
    )


def test_detects_leak_at_every_offset_and_at_end_of_long_text(spark, planted):
    texts = [
        f"{generate_prose(n, n)} {BENCHMARK_ITEMS[0]} {generate_prose(50 + n, n % 3 * 20)}"
        for n in range(30)
    ]
    docs = documents(
        spark, enumerate([*texts, f"{generate_prose(1, 150_000)} {BENCHMARK_ITEMS[0]}"])
    )
    benchmark = spark.createDataFrame([("q", BENCHMARK_ITEMS[0])], ["item_id", "text"])
    assert (
        find_contamination(docs, benchmark, planted[1]).filter("item_id = 'q'").count()
        == 31
    )


def test_detects_items_as_short_as_one_third_of_a_passage(spark, planted):
    items = [generate_prose(3000 + i, 8) for i in range(100)]
    docs = documents(
        spark,
        (
            (n, f"{generate_prose(n, 30 + n)} {item} {generate_prose(500 + n)}")
            for n, item in enumerate(items)
        ),
    )
    benchmark = spark.createDataFrame(enumerate(items), "item_id long, text string")
    assert (
        find_contamination(docs, benchmark, planted[1])
        .filter("item_id = doc_id")
        .count()
        >= 95
    )


def test_same_topic_passages_have_similar_embeddings_without_word_overlap(spark):
    rng = np.random.default_rng(0)
    topics = [[f"t{topic}w{word}" for word in range(48)] for topic in range(4)]
    docs = documents(
        spark, ((n, " ".join(rng.choice(topics[n % 4], 96))) for n in range(400))
    )
    space = fit_latent_space(docs, LatentSpaceConfig(rank=4, oversampling=12))
    passages = [
        " ".join(words[start : start + 24]) for words in topics for start in (0, 24)
    ]
    embeddings = space.embed(
        Passages(tokenize_normalized(pa.array(passages)), space.analysis)
    )
    assert np.allclose(
        embeddings @ embeddings.T, np.kron(np.eye(4), np.ones((2, 2))), atol=0.2
    )


@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=7)] * 2)
def test_weighted_common_subsequence_matches_brute_force(item, text):
    def is_subsequence(words: list) -> bool:
        remaining = iter(text)
        return all(word in remaining for word in words)

    subsequences = [
        [word for position, word in enumerate(item) if mask >> position & 1]
        for mask in range(2 ** len(item))
    ]
    max_weight = max(
        sum(words) + len(words) for words in subsequences if is_subsequence(words)
    )
    substrings = [
        item[start:end] for end in range(len(item) + 1) for start in range(end + 1)
    ]
    run_lengths = [
        len(substring) for substring in substrings if bytes(substring) in bytes(text)
    ]
    actual = compute_sequence_overlap(
        np.array(item), np.array(item) + 1.0, np.array(text)
    )
    assert actual == pytest.approx(
        (max_weight / (sum(item) + len(item)), max(run_lengths)), abs=1e-6
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, shop_dir):
    def normalize(text: str) -> str:
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = [
        normalize(text) for [text] in read_stored_rows(shop_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_stored_rows(shop_dir, "documents", "doc_id", "text")
    }
    expected = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = queries.benchmark_leaks(spark, shop_dir).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.contaminated} == expected != set()
    )
