"""License detection with prioritised signature rules, using only built-in Spark functions and no shuffle.

A keyword prefilter selects the candidate signatures for each document, and only those are evaluated. Their
regexes run on the words interleaved with word indices, as in ``<0>mit<1>license<2>``, so each match includes
its position.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    lower,
    map_keys,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from shelfrank.llm.batches import with_struct_fields
from shelfrank.llm.license_signatures import SIGNATURES, Signature

# Matches anything except ASCII control characters, spaces and punctuation. Assumes lowercase text.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PATTERN_MACROS = {"V": "((version|ver|v) |v)?", "_": "[^<]+", " ": r"(?:<\d+>)"}
_RULES_SCHEMA = "array<struct<label: string, pattern: string, confidence: double>>"
_DETECTIONS_SCHEMA = "array<struct<first_word: long, last_word: long, rule: int, label: string, confidence: double>>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan the full ``text`` and add ``n_words``, ``matches``, ``detections``, ``licenses`` and ``score``.

    ``matches`` lists every signature match in text order, with its zero-based first and last word indices and the
    signature's index, label and confidence. ``detections`` keeps the first match per signature after overlap
    resolution: nested matches are suppressed, and for identical or partly overlapping spans the earlier signature
    takes priority. ``licenses`` holds the detections' sorted distinct labels, and ``score`` their highest confidence.

    Texts with no match, including null and empty ones, get empty arrays and a score of 0. Rows are scanned
    independently, so duplicate rows are preserved.
    """
    rule_ids_by_keyword = defaultdict(list)
    for rule_id, signature in enumerate(signatures):
        for keyword in signature.keywords:
            rule_ids_by_keyword[keyword].append(rule_id)
    keyword_index = _typed_literal(rule_ids_by_keyword, "map<string, array<int>>")
    rules = _typed_literal(
        [
            x._asdict() | {"pattern": build_indexed_pattern(x.pattern)}
            for x in signatures
        ],
        _RULES_SCHEMA,
    )

    def find_matches(words: Column) -> Column:
        matched_keywords = array_intersect(words, map_keys(keyword_index))
        candidates = array_distinct(
            flatten(transform(matched_keywords, lambda keyword: keyword_index[keyword]))
        )
        indexed = array_join(
            transform(words, lambda word, i: concat(word, lit("<"), i + 1, lit(">"))),
            "",
        )

        def apply_rules(rule_ids: Column) -> Column:
            matches = _let(
                concat(lit("<0>"), indexed),
                lambda text: flatten(
                    transform(
                        rule_ids, lambda rule_id: _places(text, rule_id, rules[rule_id])
                    )
                ),
            )
            return when(size(rule_ids) > 0, _sort_matches(matches)).otherwise(
                array().cast(_DETECTIONS_SCHEMA)
            )

        return _let(candidates, apply_rules)

    def build_result(words: Column, matches: Column, detections: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            matches.alias("matches"),
            detections.alias("detections"),
            array_sort(array_distinct(detections.label)).alias("licenses"),
            coalesce(array_max(detections.confidence), lit(0.0)).alias("score"),
        )

    def scan(words: Column) -> Column:
        return _let(
            find_matches(words),
            lambda matches: _let(
                _resolve_overlaps(matches),
                lambda detections: build_result(words, matches, detections),
            ),
        )

    return with_struct_fields(
        docs,
        _let(regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD), 0), scan),
    )


def build_indexed_pattern(pattern: str) -> str:
    """Convert a signature pattern to a regex for indexed text that matches whole words and the leading index."""
    for macro, expansion in _PATTERN_MACROS.items():
        pattern = pattern.replace(macro, expansion)
    return rf"<\d+>(?:{pattern})(?=<)"


def _places(text: Column, rule_id: Column, rule: Column) -> Column:
    def parse_match(match: Column) -> Column:
        first_word = substring_index(substring_index(match, ">", 1), "<", -1)
        last_word = substring_index(substring_index(match, "<", -1), ">", 1)
        return struct(
            first_word.cast("long"),
            last_word.cast("long"),
            rule_id,
            rule.label,
            rule.confidence,
        )

    return transform(regexp_extract_all(text, rule.pattern, 0), parse_match).cast(
        _DETECTIONS_SCHEMA
    )


def _sort_matches(matches: Column) -> Column:
    """Sort by start position, then longest first so enclosing matches precede nested ones, then by rule priority."""
    keyed = transform(
        matches, lambda x: struct(x.first_word, -x.last_word, x.rule, x.alias("match"))
    )
    return sort_array(keyed)["match"]


def _resolve_overlaps(matches: Column) -> Column:
    """Resolve overlaps in one pass. A match is pending until a later one starts past its end or replaces it."""

    def flush_pending(state: Column) -> Column:
        is_new = state.open.isNotNull() & ~array_contains(
            state.kept.rule, state.open.rule
        )
        return when(is_new, concat(state.kept, array(state.open))).otherwise(state.kept)

    def make_state(detections: Column, pending_match: Column) -> Column:
        return struct(detections.alias("kept"), pending_match.alias("open"))

    def merge(state: Column, match: Column) -> Column:
        replaces_pending = (match.last_word > state.open.last_word) & (
            match.rule < state.open.rule
        )
        return (
            when(
                match.first_word > state.open.last_word,
                make_state(flush_pending(state), match),
            )
            .when(replaces_pending, make_state(state.kept, match))
            .otherwise(state)
        )

    return aggregate(
        matches,
        make_state(array().cast(_DETECTIONS_SCHEMA), get(matches, 0)),
        merge,
        flush_pending,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` references it."""
    return transform(array(value), body)[0]


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
