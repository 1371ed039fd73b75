"""Document-level text statistics shared by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.batches import with_batch_columns, as_utf8_text
from shelfrank.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    build_translation_table,
    hash_spans,
    salt_hashes,
)

REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 25

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".?",
    "n_pauses": b",;:",
    "n_exclamations": b"!",
    "n_other_marks": b"\"'()+-/=@[\\]^_`{}~",
    "n_trailing_bytes": bytes(range(0x80, 0xC0)),
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHARACTER_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_ALPHABET = build_translation_table(WHITE_SPACE, fold_case=False)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_short_words",
    "n_long_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` as long columns computed from ``text``. All counts are 0 for null or empty text."""
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_batch_columns(
        docs,
        [as_utf8_text()],
        schema,
        lambda: lambda batch: compute_text_statistics(batch["text"]),
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for each text. Words are split on ASCII whitespace and are case-sensitive.

    ``word_chars`` counts code points. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a repeated trigram,
    including its first occurrence.
    """
    words = TokenizedTexts(texts, _ALPHABET)
    text_indices = words.owners()
    lengths = words.ends - words.starts

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[words.offsets])

    char_counts = _count_characters(words)
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(lengths) - char_counts["n_trailing_bytes"],
        "n_distinct_words": _count_distinct(words.hashes, words.offsets),
        "n_short_words": sum_per_text(lengths <= SHORT_WORD_BYTES),
        "n_long_words": sum_per_text(lengths >= LONG_WORD_BYTES),
        "n_repeat_words": sum_per_text(_in_repeated_window(words, text_indices)),
        **_count_lines(words),
        **char_counts,
    }


def _count_characters(words: TokenizedTexts) -> dict[str, np.ndarray]:
    class_ids = np.frombuffer(words.raw.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    positions = np.flatnonzero(class_ids != 0)
    n_texts = len(words.counts)
    n_classes = len(_CHARACTER_CLASSES) + 1
    row_offsets = np.repeat(
        np.arange(n_texts) * n_classes,
        np.diff(np.searchsorted(positions, words.text_starts)),
    )
    counts = np.bincount(
        row_offsets + class_ids[positions], minlength=n_texts * n_classes
    ).reshape(n_texts, n_classes)
    return dict(zip(_CHARACTER_CLASSES, counts.T[1:].copy()))


def _count_lines(words: TokenizedTexts) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.raw == ord("\n"))
    starts = np.concatenate([[0], ends + 1])
    has_words = np.diff(np.searchsorted(words.starts, starts)) > 0
    starts = starts[:-1][has_words]
    ends = ends[has_words]
    offsets = np.searchsorted(starts, words.text_starts)
    n_lines = np.diff(offsets)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _count_distinct(hash_spans(words.raw, starts, ends), offsets),
    }


def _count_distinct(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(offsets) - 1, np.int64)
    for text_index in np.flatnonzero(np.diff(offsets)):
        sorted_hashes = np.sort(hashes[offsets[text_index] : offsets[text_index + 1]])
        counts[text_index] = 1 + np.count_nonzero(
            sorted_hashes[1:] != sorted_hashes[:-1]
        )
    return counts


def _in_repeated_window(words: TokenizedTexts, text_indices: np.ndarray) -> np.ndarray:
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    keys = salt_hashes(hashes, text_indices[window_starts])
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = window_starts[order[np.concatenate([duplicates, duplicates + 1])]]
    covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return covered
