"""Pure Python reference implementations of the corpus operators, processing one text or pair at a time."""

import re
import zlib
from collections import Counter, defaultdict


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def compute_base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines, and words covered by repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(lower_ascii(text))
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def expected_near_duplicate_rows(
    docs: list[tuple[int, str | None]], shingle_size: int
) -> list[tuple]:
    """Return (doc ID, shingle count, component's minimum ID, is minimum) rows, linking pairs with Jaccard >= 0.8."""
    shingle_sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    parents = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted([find_root(doc_id), find_root(other_id)])
                parents[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            find_root(doc_id),
            find_root(doc_id) == doc_id,
        )
        for doc_id, _ in docs
    )


def scan_base_licenses(text: str | None) -> tuple:
    """Scan for the three base phrases and return the word count, match count, first and last offsets, and labels."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    matches = [
        (start, label)
        for label, phrase in phrases.items()
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def match_longest_rule(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    """Return the URL's host and path, the longest matching rule, and that rule's verdict."""
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    longest = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0])),
        default=None,
    )
    return host, path, longest and longest[0] + longest[1], longest and longest[2]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2
