"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon maps words to classes, ``toxicity_grammar`` assigns each clause a weight, and a logistic model converts
a text's clause weights into a score. Training on labelled texts adds insults to the lexicon and calibrates the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, inline, xxhash64

from shelfrank.llm.batches import with_batch_columns, slices, as_utf8_text
from shelfrank.llm.boosted_trees import sigmoid
from shelfrank.llm.labelled import MAX_EXAMPLES, sample_labelled_docs
from shelfrank.llm.toxicity_grammar import (
    CLASSES,
    HOSTILE,
    SEED_WORDS,
    build_clause_grammar,
)
from shelfrank.llm.words import (
    TokenizedTexts,
    find_sorted,
    sizes_to_offsets,
    tokenize_normalized,
)
from shelfrank.storage.scratch import materialize, release

# The lexicon stores fixed-length prefixes (stems) as well as whole words, so inflected forms of an insult also match.
STEM_BYTES = (5, 7)
MAX_CANDIDATES = 20_000
_MIN_TOXIC_TEXTS = 2
_MIN_PRECISION = 0.6
_MIN_GAIN = 1.5
_MAX_TERM_FREQUENCY = 4
_CLEAN_OCCURRENCE_PENALTY = 2.0
_COVERAGE_DECAY = 0.4
# Log-odds coefficients: intercept, total weight, weight per 100 words and maximum clause weight.
_PRIOR_COEFFICIENTS = (-4.5, 1.5, 1.5, 1.0)
_PRIOR_STRENGTH = 1.0
_PAUSE = CLASSES.index("pause")
_INSULT = CLASSES.index("insult")
_MATCHES_SCHEMA = "n_words long, n_clauses long, weight double, top_weight double, top_pattern string, top_clause string"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the lexicon's words and stems, their classes, and the logistic coefficients."""

    terms: np.ndarray
    classes: np.ndarray
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def with_terms(self, terms: np.ndarray, word_class: int) -> "ToxicityModel":
        """Return a copy with ``terms`` assigned to ``word_class``, overriding any previous class."""
        merged, first_indices = np.unique(
            np.concatenate([terms, self.terms]), return_index=True
        )
        classes = np.concatenate(
            [np.full(len(terms), word_class, np.uint8), self.classes]
        )
        return replace(self, terms=merged, classes=classes[first_indices])


def build_seed_model() -> ToxicityModel:
    """Build an untrained model from the seed lexicon and the prior coefficients."""
    model = ToxicityModel(np.empty(0, np.uint64), np.empty(0, np.uint8))
    for name, words in SEED_WORDS.items():
        model = model.with_terms(
            tokenize_normalized(pa.array([words])).hashes, CLASSES.index(name)
        )
    return model


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model to the 0/1 column ``label`` of ``labels``, using up to ``max_examples`` docs joined on ``doc_id``.

    Duplicates count once; null and conflicting labels are ignored. Returns the seed model if there are no examples.
    """
    sample = materialize(
        sample_labelled_docs(docs, labels, label, max_examples)
        .drop("doc_id")
        .distinct()
    )
    model = build_seed_model().with_terms(_learn_insults(sample, max_examples), _INSULT)
    training_columns = ["n_words", "weight", "top_weight", "label"]
    scored = score_toxicity(sample, model).select(*training_columns)
    examples = scored.orderBy(xxhash64(*training_columns)).limit(max_examples).toArrow()
    release(sample)
    matches = {name: examples[name].to_numpy() for name in training_columns}
    return replace(
        model, curve=_fit_calibration_curve(_evidence(matches), matches["label"])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``predicted`` (1 if ``score >= threshold``, else 0).

    Also adds the match details: ``n_words``, the count and total weight of matched clauses (``n_clauses``,
    ``weight``) and the highest-weighted clause (``top_weight``, ``top_pattern`` and the lowercased ``top_clause``;
    ties go to the first). Scoring uses only the text, without truncation or a shuffle. Null or empty text has no
    matches and gets the same score as any other unmatched text.
    """
    transitions = build_clause_grammar().tabulate(CLASSES)

    def score_batch(batch: pa.RecordBatch) -> dict:
        matches = _match_clauses(tokenize_normalized(batch["text"]), model, transitions)
        scores = sigmoid((_evidence(matches) * model.curve).sum(axis=1))
        return matches | {
            "score": scores,
            "predicted": (scores >= threshold).astype(np.int32),
        }

    return with_batch_columns(
        docs,
        [as_utf8_text()],
        f"score double, predicted int, {_MATCHES_SCHEMA}",
        lambda: score_batch,
    )


def _match_clauses(
    words: TokenizedTexts, model: ToxicityModel, transitions: list
) -> dict:
    """Run the grammar on each clause that contains a hostile word. All other clauses have zero weight."""
    classes = np.zeros(len(words.hashes), np.uint8)
    for word_indices, terms in _extract_terms(words):
        found, term_indices = find_sorted(model.terms, terms)
        classes[word_indices[found]] = model.classes[term_indices]
    clause_starts = np.union1d(words.following(b".!?;\n"), [0])
    after_pause = np.zeros(len(classes) + 1, bool)
    after_pause[words.following(b",:")] = True
    hostile_indices = np.flatnonzero(
        np.isin(classes, [CLASSES.index(name) for name in HOSTILE])
    )
    clauses = np.unique(np.searchsorted(clause_starts, hostile_indices, "right") - 1)
    starts = clause_starts[clauses]
    ends = clause_starts[clauses + 1]

    n_texts = len(words.counts)
    counts = np.zeros(n_texts, np.int64)
    weights = np.zeros(n_texts)
    top_weights = np.zeros(n_texts)
    top_patterns = [None] * n_texts
    top_clauses = [None] * n_texts
    for text_index, start, end in zip(
        np.searchsorted(words.offsets, starts, "right") - 1, starts, ends
    ):
        weight, pattern = _score_clause(
            transitions, classes[start:end].tolist(), after_pause[start:end].tolist()
        )
        counts[text_index] += weight > 0
        weights[text_index] += weight
        if weight > top_weights[text_index]:
            top_weights[text_index], top_patterns[text_index] = weight, pattern
            top_clauses[text_index] = (
                words.raw[words.starts[start] : words.ends[end - 1]].tobytes().decode()
            )
    return {
        "n_words": words.counts,
        "n_clauses": counts,
        "weight": weights,
        "top_weight": top_weights,
        "top_pattern": top_patterns,
        "top_clause": top_clauses,
    }


def _score_clause(
    transitions: list, classes: list[int], after_pause: list[bool]
) -> tuple[float, str | None]:
    """Return a clause's total path weight and the output symbol of its highest-weighted transition."""
    state = 0
    total = 0.0
    max_weight = 0.0
    pattern = None
    for word_class, follows_pause in zip(classes, after_pause):
        if follows_pause:
            state = transitions[state][_PAUSE][0]
        state, output, weight = transitions[state][word_class]
        total += weight
        if weight > max_weight:
            max_weight, pattern = weight, output
    return total, pattern


def _extract_terms(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hashes for each stem length, shortest first, and then for whole words."""
    for length in STEM_BYTES:
        yield words.stems(length)
    yield np.arange(len(words.hashes)), words.hashes


def _count_terms_per_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct terms with their capped term frequency (``uses``).

    Frequency matters because toxic texts repeat abusive terms, while clean texts use them only incidentally.
    """
    for batch in slices(batches):
        words = tokenize_normalized(batch["text"])
        terms_by_type = [
            np.split(terms, np.searchsorted(indices, words.offsets[1:-1]))
            for indices, terms in _extract_terms(words)
        ]
        terms, counts = zip(
            *(
                np.unique(np.concatenate(arrays), return_counts=True)
                for arrays in zip(*terms_by_type)
            )
        )
        offsets = sizes_to_offsets([len(text_terms) for text_terms in terms]).astype(
            np.int32
        )
        columns = [
            np.concatenate(terms).view(np.int64),
            np.minimum(np.concatenate(counts), _MAX_TERM_FREQUENCY),
        ]
        entries = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, ["term", "uses"])
        )
        yield pa.record_batch({"terms": entries, "label": batch["label"]})


def _learn_insults(sample: DataFrame, max_examples: int) -> np.ndarray:
    """Select terms that are rare in clean texts and together cover the toxic ones."""
    counts = (
        sample.mapInArrow(
            _count_terms_per_text,
            "terms array<struct<term: long, uses: long>>, label int",
        )
        .select(inline("terms"), "label")
        .groupBy("term")
        .agg(
            *map(
                expr,
                [
                    "sum(label) AS texts",
                    "sum(uses * label) AS toxic",
                    "sum(uses * (1 - label)) AS clean",
                ],
            )
        )
        .filter(
            f"texts >= {_MIN_TOXIC_TEXTS} AND toxic >= {_MIN_PRECISION} * (toxic + clean)"
        )
    )
    candidates = (
        counts.orderBy(desc("toxic"), "term")
        .limit(MAX_CANDIDATES)
        .toArrow()
        .sort_by("term")
    )
    terms = candidates["term"].to_numpy()

    def find_candidate_occurrences(entries: pa.StructArray) -> np.ndarray:
        found, term_indices = find_sorted(terms, entries.field("term").to_numpy())
        return np.repeat(term_indices, entries.field("uses").to_numpy()[found]).astype(
            np.int32
        )

    def match_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _count_terms_per_text(batches):
            yield pa.record_batch(
                {
                    "found": [
                        find_candidate_occurrences(entries.values)
                        for entries in batch["terms"]
                    ]
                }
            )

    matches = sample.filter("label = 1").mapInArrow(
        match_candidates, "found array<int>"
    )
    matches = (
        matches.orderBy(xxhash64("found"))
        .limit(max_examples)
        .toArrow()["found"]
        .combine_chunks()
    )
    text_indices = pc.list_parent_indices(matches).to_numpy()
    term_indices = pc.list_flatten(matches).to_numpy()
    return terms[
        _greedy_set_cover(text_indices, term_indices, candidates["clean"].to_numpy())
    ].view(np.uint64)


def _greedy_set_cover(
    text_indices: np.ndarray, term_indices: np.ndarray, clean_counts: np.ndarray
) -> list[int]:
    """Greedily select terms by their occurrences in toxic texts, penalized by their occurrences in clean texts.

    A text's weight decays each time it is covered. This excludes words that only happen to occur
    in one toxic text and its near-duplicates.
    """
    weights = np.ones(text_indices.max(initial=0) + 1)
    costs = _CLEAN_OCCURRENCE_PENALTY * clean_counts
    selected = []
    while (
        gains := np.bincount(term_indices, weights[text_indices], len(costs)) - costs
    ).max(initial=0) >= _MIN_GAIN:
        selected.append(int(gains.argmax()))
        costs[selected[-1]] = np.inf
        np.multiply.at(
            weights, text_indices[term_indices == selected[-1]], _COVERAGE_DECAY
        )
    return selected


def _evidence(matches: dict) -> np.ndarray:
    weight = matches["weight"]
    density = 100 * weight / (matches["n_words"] + 100)
    return np.column_stack(
        [
            np.ones(len(weight)),
            np.log1p(weight),
            np.log1p(density),
            matches["top_weight"],
        ]
    )


def _fit_calibration_curve(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression regularized towards the prior, with non-negative slopes to keep scores monotonic."""
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefs = prior.copy()
    lower_bounds = [-np.inf, 0, 0, 0]
    # Upper bounds on the loss curvature per coefficient, so a step size of 1 / curvature never overshoots.
    curvatures = (features**2).sum(axis=0) / 4 + _PRIOR_STRENGTH
    for _ in range(200):
        for i, values in enumerate(features.T):
            gradient = values @ (
                sigmoid(features @ coefs) - labels
            ) + _PRIOR_STRENGTH * (coefs[i] - prior[i])
            coefs[i] = max(coefs[i] - gradient / curvatures[i], lower_bounds[i])
    return tuple(coefs.tolist())
