import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr, lit

from shelfrank.llm.segment_tree import SegmentTree
from shelfrank.llm.token_counts import (
    EDITS_SCHEMA,
    TokenCounter,
    Vocabulary,
    apply_edits,
    count_tokens,
)
from tests.llm.corpus import documents, generate_prose

TEXT_FRAGMENTS = [
    *" \n'ls😀中7!",
    "  ",
    "'ll",
    "re",
    "word",
    " é",
    "<|endoftext|>",
    " a b c d e f",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=150).map("".join)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def counter(vocabulary) -> TokenCounter:
    return TokenCounter(vocabulary)


@pytest.fixture(scope="module")
def encode(vocabulary):
    return vocabulary.encoding().encode_ordinary


@settings(max_examples=400, deadline=None)
@given(
    TEXT_STRATEGY,
    st.lists(
        st.tuples(
            st.floats(0, 1), st.sampled_from([0, 1, 2, 9, 60, 999]), TEXT_STRATEGY
        ),
        max_size=12,
    ),
)
def test_incremental_counts_match_full_reencoding(counter, encode, text, edits):
    tree = counter.tree_of(text)
    assert tree.tokens == len(encode(text))
    for relative_position, num_deleted, inserted in edits:
        start = round(relative_position * len(text))
        text, _ = counter.splice(
            tree, text, start, min(start + num_deleted, len(text)), inserted
        )
        tree = SegmentTree.from_bytes(tree.to_bytes())
        assert (tree.characters, tree.tokens) == (len(text), len(encode(text)))


@pytest.mark.parametrize(
    ("old", "inserted"), [("we'l", "l"), ("a\n\n", " "), ("a  ", "b"), ("x'", "re")]
)
def test_edit_retokenizes_across_preceding_leaf_boundary(
    counter, encode, old, inserted
):
    for num_prefix_words in range(30):
        text = " go" * num_prefix_words + old
        tree = counter.tree_of(text + "!" + " on" * 30)
        edited, _ = counter.splice(
            tree, text + "!" + " on" * 30, len(text), len(text), inserted
        )
        assert tree.tokens == len(encode(edited))


def test_stored_tree_edit_cost_is_independent_of_text_length(
    spark, vocabulary, encode, tmp_path
):
    texts = [generate_prose(1, 100), generate_prose(2, 50_000)]
    count_tokens(documents(spark, enumerate(texts)), vocabulary).write.parquet(
        str(tmp_path / "counted")
    )
    stored = spark.read.parquet(str(tmp_path / "counted"))
    assert sorted(row.n_tokens for row in stored.collect()) == [
        len(encode(text)) for text in texts
    ]
    edited = apply_edits(stored, expr("array(struct(400, 7, 'new words'))"), vocabulary)
    for row in apply_edits(
        edited, expr("array(struct(0, 1, ''))"), vocabulary
    ).collect():
        text = texts[row.doc_id]
        assert row.text == text[1:400] + "new words" + text[407:]
        assert row.n_tokens == len(encode(row.text)) and 0 < row.chars_encoded < 300


def test_invalid_edits_are_clamped_or_skipped(spark, vocabulary, encode):
    cases = [
        ("abc", None, "abc"),
        ("abc", [None, (None, 1, "x")], "abc"),
        ("abc", [(-5, 1, None), (99, 99, " d"), (1, None, "-"), (0, -3, "")], "b-c d"),
        (None, [(0, 0, "from nothing")], "from nothing"),
        ("all gone", [(0, 8, "")], ""),
    ]
    docs = spark.createDataFrame(
        cases, f"text string, edits {EDITS_SCHEMA}, expected string"
    )
    docs_without_trees = docs.withColumn("token_tree", lit(None).cast("binary"))
    for row in apply_edits(docs_without_trees, col("edits"), vocabulary).collect():
        assert (row.text, row.n_tokens) == (row.expected, len(encode(row.expected)))


def test_stale_token_tree_raises_error(spark, vocabulary):
    stale = count_tokens(documents(spark, [(1, "one text")]), vocabulary).withColumn(
        "text", lit("other")
    )
    with pytest.raises(PythonException, match="count them again"):
        apply_edits(stale, lit(None), vocabulary).collect()
