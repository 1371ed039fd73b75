"""Token counts that survive edits without encoding the whole text again.

A byte-level BPE tokenizer cuts a text into pre-tokens and encodes each on its own, so a count is a sum over
pre-tokens. :func:`count_tokens` keeps those sums in a segment tree per document, and :func:`apply_edits`
encodes only the leaves that an edit can reach.
"""

import base64
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfrank.llm.batches import with_batch_columns, as_utf8_text
from shelfrank.llm.segment_tree import SegmentTree

# The usual pre-token pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDITS_SCHEMA = "array<struct<start: long, deleted: long, inserted: string>>"
LEAF_PIECES = 12
# Where a pre-token ends can depend on the two after it, as when "'", "l" and a new "l" become "'ll". No leaf but
# the last holds fewer, so one leaf is always enough context.
_CONTEXT_PIECES = 2
_MAX_LEAF_PIECES = 4 * LEAF_PIECES
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Vocabulary:
    """BPE ranks, and a pattern without groups that covers every character and never looks behind."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a ``.tiktoken`` file, which only the submitting machine needs to have."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree``, a binary column to store with the text for :func:`apply_edits`.

    Null and empty texts have 0 tokens. The spellings of special tokens are ordinary text. Rows are counted
    one by one and never shuffled, so repeated rows stay repeated.
    """
    new_counter = _counter_factory(docs, vocabulary)

    def start() -> Callable:
        counter = new_counter()

        def count(batch: pa.RecordBatch) -> dict:
            trees = [counter.tree_of(text) for text in batch["text"].to_pylist()]
            return {
                "n_tokens": [x.tokens for x in trees],
                "token_tree": [x.to_bytes() for x in trees],
            }

        return count

    return with_batch_columns(
        docs, [as_utf8_text()], "n_tokens long, token_tree binary", start
    )


def apply_edits(counted: DataFrame, edits: Column, vocabulary: Vocabulary) -> DataFrame:
    """Edit the result of :func:`count_tokens`, bringing ``text``, ``n_tokens`` and ``token_tree`` up to date.

    ``edits`` gives each row a list of type ``EDITS``. They apply in order, each to the result of the last, at
    positions in code points that are clamped to the text. Null lists, edits and starts change nothing; a null
    ``deleted`` or ``inserted`` deletes or inserts nothing. A null text is edited as an empty one, and a row
    without a tree gets one. ``chars_encoded`` is added: how much text had to be encoded again.
    """
    new_counter = _counter_factory(counted, vocabulary)
    names = ["text", "n_tokens", "token_tree", "chars_encoded"]

    def start() -> Callable:
        counter = new_counter()

        def revise(
            text: str, stored: bytes | None, own_edits: list[dict] | None
        ) -> tuple:
            tree = (
                counter.tree_of(text)
                if stored is None
                else SegmentTree.from_bytes(stored)
            )
            if tree.characters != len(text):
                raise ValueError(
                    "a text was changed after its tokens were counted; count them again"
                )
            encoded = 0
            for edit in own_edits or []:
                if edit and edit["start"] is not None:
                    first = min(max(edit["start"], 0), len(text))
                    end = min(first + max(edit["deleted"] or 0, 0), len(text))
                    text, cost = counter.splice(
                        tree, text, first, end, edit["inserted"] or ""
                    )
                    encoded += cost
            return text, tree.tokens, tree.to_bytes(), encoded

        return lambda batch: dict(
            zip(names, zip(*map(revise, *batch.to_pydict().values())))
        )

    inputs = [
        as_utf8_text(),
        col("token_tree"),
        edits.cast(EDITS_SCHEMA).alias("edits"),
    ]
    return with_batch_columns(
        counted,
        inputs,
        "text string, n_tokens long, token_tree binary, chars_encoded long",
        start,
    )


class TokenCounter:
    """Builds and edits trees inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._encoding = vocabulary.encoding()
        self._piece = regex.compile(vocabulary.pattern)
        self._leaf = regex.compile(f"(?:{vocabulary.pattern}){{1,{LEAF_PIECES}}}")
        self._characters_begun = np.zeros(self._encoding.n_vocab, np.int64)
        for token, rank in vocabulary.ranks.items():
            self._characters_begun[rank] = len(
                token.translate(None, _UTF8_CONTINUATION_BYTES)
            )

    def tree_of(self, text: str) -> SegmentTree:
        lengths = list(map(len, self._leaf.findall(text, concurrent=False)))
        token_ends = self._characters_begun.take(
            self._encoding.encode_to_numpy(text, disallowed_special=())
        ).cumsum()
        tokens_before = token_ends.searchsorted(
            list(accumulate(lengths, initial=0)), "right"
        )
        return SegmentTree.over(
            lengths, (tokens_before[1:] - tokens_before[:-1]).tolist()
        )

    def splice(
        self, tree: SegmentTree, text: str, start: int, end: int, inserted: str
    ) -> tuple[str, int]:
        """Replace ``text[start:end]`` and update ``tree``; return the new text and the characters encoded.

        Cutting starts one leaf before the edit. It stops as soon as a cut behind the edit falls on an old
        leaf boundary, because from there on the pattern sees what it saw before.
        """
        edited = text[:start] + inserted + text[end:]
        shift = len(inserted) - (end - start)
        first_leaf, boundary = tree.locate(tree.locate(start - 1)[1] - 1)
        end_leaf, pieces = first_leaf, []
        for match in self._piece.finditer(edited, boundary, concurrent=False):
            pieces.append(match[0])
            cut = match.end() - shift
            if end < cut < len(text) and len(pieces) >= _CONTEXT_PIECES:
                while boundary < cut:
                    boundary += tree.length_of(end_leaf)
                    end_leaf += 1
                if boundary == cut:
                    break
        else:
            end_leaf = tree.locate(len(text) - 1)[0] + 1
        leaves = _split_into_leaves(pieces, end_leaf - first_leaf)
        lengths = [sum(map(len, leaf)) for leaf in leaves]
        tokens = [
            sum(map(len, map(self._encoding.encode_ordinary, leaf))) for leaf in leaves
        ]
        tree.replace(first_leaf, end_leaf, lengths, tokens)
        return edited, sum(lengths)


def _split_into_leaves(pieces: list[str], places: int) -> list[list[str]]:
    """Cut ``pieces`` into as many leaves as there are places, unless that makes them too thin or too crowded."""
    count = max(
        min(places, len(pieces) // _CONTEXT_PIECES),
        math.ceil(len(pieces) / _MAX_LEAF_PIECES),
    )
    return [
        pieces[leaf * len(pieces) // count : (leaf + 1) * len(pieces) // count]
        for leaf in range(count)
    ]


def _counter_factory(
    rows: DataFrame, vocabulary: Vocabulary
) -> Callable[[], TokenCounter]:
    shared = rows.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.pattern)
    )
    return lambda: TokenCounter(Vocabulary(*shared.value))
