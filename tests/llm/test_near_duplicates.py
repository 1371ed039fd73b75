import random

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import near_duplicates, queries, set_links
from shelfrank.llm.minhash import MinHash
from shelfrank.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    read_stored_rows,
    with_extra_columns,
    with_words_replaced,
)
from tests.llm.plain import expected_near_duplicate_rows
from tests.support import assert_same_rows, rows_of


def make_edge_case_texts() -> list[str]:
    """Build a loose cluster, a transitive chain, shared-prefix texts with some near-duplicates, and borderline pairs."""
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(300)]
    texts = [
        with_words_replaced(
            generate_prose(1, 150), rng.sample(range(150), rng.randint(1, 4)), n
        )
        for n in range(90)
    ]
    texts += [
        with_words_replaced(generate_prose(2, 200), range(0, 10 * step, 5))
        for step in range(15)
    ]
    shared_prefix_texts = [
        f"{generate_prose(3, 100)} {generate_prose(100 + n, 30)}" for n in range(60)
    ]
    texts += shared_prefix_texts + [
        text + " and more" for text in shared_prefix_texts[::7]
    ]
    texts += [
        " ".join(unique_words[start:end])
        for start, end in ((0, 104), (0, 84), (150, 254), (150, 233))
    ]
    texts += ["Two words", "two\n WORDS ", "two words more", "É", "é", "", None, "  "]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("cramped", [False, True])
def test_components_match_all_pairs_reference(spark, request, monkeypatch, cramped):
    if cramped:
        request.getfixturevalue("many_partitions")
        monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 5)
        monkeypatch.setattr(set_links, "BLOCK_SETS", 8)
    docs = list(enumerate(make_edge_case_texts()))
    assert rows_of(
        near_duplicate_groups(documents(spark, docs))
    ) == expected_near_duplicate_rows(docs, 5)


def test_sample_corpus_matches_all_pairs_reference(spark, shop_dir):
    docs = read_stored_rows(shop_dir, "documents", "doc_id", "text")
    assert rows_of(
        queries.near_duplicate_components(spark, shop_dir)
    ) == expected_near_duplicate_rows(docs, 4)


def test_lsh_collision_rate_matches_theoretical_probability():
    minhash, collisions = MinHash(shingle_words=1), []
    for trial in range(2000):
        texts = [
            " ".join(f"{trial}x{n}" for n in range(start, start + 70))
            for start in (0, 30)
        ]
        left_keys, right_keys = minhash.sign(pa.array(texts))["collections"].to_pylist()
        collisions.append(len(set(left_keys) & set(right_keys)) >= 2)
    assert np.mean(collisions) == pytest.approx(
        1 - minhash.miss_probability(0.4), abs=0.04
    )
    assert minhash.miss_probability(0.8) < 1e-6


def test_null_and_duplicate_ids_are_disambiguated_by_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, generate_prose(70)),
        (9, generate_prose(8) + " end"),
        (None, generate_prose(80)),
        (10, generate_prose(70)),
    ]
    docs = with_extra_columns(documents(spark, rows), "digest", "kept", "node")
    expected = [(n, n, True) for n in (1, 2, 3, 4, 5, 6, 7, 7, 7, 9, None)] + [
        (None, 9, False),
        (10, 7, False),
    ]
    assert_same_rows(rows_of(near_duplicate_groups(docs).drop("n_shingles")), expected)
    assert sorted(row.doc_id or 0 for row in drop_near_duplicates(docs).collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
    ]
