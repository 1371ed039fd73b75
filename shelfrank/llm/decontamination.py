"""Detect documents that contain a benchmark item, verbatim or paraphrased.

Document passages are compared with benchmark passages by cosine similarity in a latent space. Each candidate is
verified by aligning the item with the surrounding text (longest common subsequence) and searching for its answer.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct, when

from shelfrank.functions.draws import hash_bucket
from shelfrank.llm.batches import (
    with_batch_columns,
    as_utf8_text,
    unique_column_name,
    with_struct_fields,
)
from shelfrank.llm.latent_space import LatentSpace, Passages
from shelfrank.llm.words import TokenizedTexts, tokenize_normalized
from shelfrank.storage.scratch import materialize, release

BLOCK_BYTES = 2 << 20
_COSINES_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for selecting candidates and flagging them as contaminated.

    A candidate passage pair needs a latent cosine similarity of at least ``min_cosine`` and a TF-IDF one of at least
    ``min_term_cosine``. Overlap is the IDF-weighted fraction of an item in its longest common subsequence with the
    document. A candidate is flagged if it reaches ``min_overlap``, reaches ``min_overlap_with_answer`` and contains
    ``answer_share`` of the answer in any order, or matches ``min_run`` consecutive words. Items shorter than
    ``min_item_words`` are skipped because they can match by chance.
    """

    min_cosine: float = 0.45
    min_term_cosine: float = 0.3
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.45
    answer_share: float = 0.8
    min_run: int = 13
    min_item_words: int = 6


class Match(NamedTuple):
    contaminated: bool = False
    overlap: float = 0.0
    longest_run: int = 0
    answer_found: bool = False
    item_id: object = None
    cosine: float | None = None


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    space: LatentSpace,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Add a ``contaminated`` flag and match details for the item that each document overlaps most.

    The details are ``overlap``, ``longest_run``, ``answer_found``, ``item_id`` and the candidate's ``cosine``.
    They are zero or null for clean documents, including null and empty ones. Ties go to the lowest item ID.
    Case and punctuation are ignored, and duplicate rows get the same result.

    ``benchmark_df`` must have ``item_id`` and ``text``. If the optional ``answer`` column is missing or has no
    words, the last quarter of the item's text is used as its answer. The benchmark is broadcast in blocks of about
    ``BLOCK_BYTES``. Each block costs one pass over the documents, which are never shuffled.
    """
    answer_col = as_utf8_text("answer") if "answer" in benchmark_df.columns else lit("")
    items_df = benchmark_df.select(
        "item_id", as_utf8_text(), answer_col.alias("answer")
    ).distinct()
    total_bytes = (
        items_df.select(
            F.sum(octet_length("text") + octet_length("answer") + 16)
        ).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    schema = (
        "contaminated boolean, overlap double, longest_run long, answer_found boolean, "
        f"item_id {items_df.schema['item_id'].dataType.simpleString()}, cosine double"
    )

    def match_block(df: DataFrame, block_id: int) -> DataFrame:
        block_items = (
            items_df.filter(hash_bucket(struct("*"), num_blocks) == block_id)
            .toArrow()
            .sort_by("item_id")
        )
        block_broadcast = docs_df.sparkSession.sparkContext.broadcast(
            (block_items, space.idf, space.coordinates)
        )
        analysis = space.analysis

        def create_kernel():
            table, idf, coordinates = block_broadcast.value
            index = _BenchmarkIndex(
                table, LatentSpace(analysis, idf, coordinates), thresholds
            )
            return lambda batch: dict(
                zip(Match._fields, zip(*index.best_matches(batch["text"])))
            )

        return with_batch_columns(df, [as_utf8_text()], schema, create_kernel)

    result_df = match_block(docs_df, 0)
    materialized_dfs = []
    previous_col = unique_column_name(docs_df, "earlier")
    for block_id in range(1, num_blocks):
        materialized_dfs.append(
            materialize(result_df.withColumn(previous_col, struct(*Match._fields)))
        )
        release(*materialized_dfs[:-1])
        old = col(previous_col)
        new = struct(*Match._fields)
        is_better = (new.overlap > old.overlap) | (new.overlap == old.overlap) & (
            new.item_id < old.item_id
        )
        result_df = with_struct_fields(
            match_block(materialized_dfs[-1], block_id),
            when(is_better, new).otherwise(old),
        ).drop(previous_col)
    return result_df


class _BenchmarkIndex:
    """A per-task embedding index over one block of the benchmark."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, thresholds: ContaminationThresholds
    ):
        self._space = space
        self._evidence = thresholds
        self._ids = items["item_id"].to_pylist()
        self._words, self._answers = (
            tokenize_normalized(items[name].combine_chunks())
            for name in ("text", "answer")
        )
        self._passages = Passages(self._words, space.analysis)
        self._vectors = space.embed(self._passages).T.copy()
        # Lower the threshold for items shorter than a document passage, which cannot reach the same similarity.
        lengths = self._words.counts[self._passages.texts]
        min_cosines = thresholds.min_cosine * np.sqrt(
            np.minimum(lengths / (1.5 * space.analysis.half_words), 1)
        )
        self._floors = np.where(
            lengths >= thresholds.min_item_words, min_cosines, np.inf
        ).astype(np.float32)

    def best_matches(self, texts: pa.Array) -> list[Match]:
        tokens = tokenize_normalized(texts)
        passages = Passages(tokens, self._space.analysis)
        half_words = self._space.analysis.half_words
        alignments = {}
        for doc_passage, item_passage, cosine in self._candidates(passages):
            start = (
                passages.positions[doc_passage] - self._passages.positions[item_passage]
            )
            key = (
                passages.texts[doc_passage],
                self._passages.texts[item_passage],
                start // (2 * half_words),
            )
            alignments[key] = max(alignments.get(key, (0, 0)), (cosine, start))
        best = [Match()] * len(texts)
        for (doc_idx, item_idx, _), (cosine, start) in sorted(
            alignments.items(), key=lambda x: (x[0][:2], -x[1][0])
        ):
            if best[doc_idx].overlap < 1:
                match = self._check(_get_word_hashes(tokens, doc_idx), item_idx, start)
                if match.contaminated and match.overlap > best[doc_idx].overlap:
                    best[doc_idx] = match._replace(
                        item_id=self._ids[item_idx], cosine=round(cosine, 3)
                    )
        return best

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield the document passage index, item passage index and latent cosine similarity of each candidate."""
        vectors = self._space.embed(passages)
        num_indexed = max(self._vectors.shape[1], 1)
        batch_size = max(_COSINES_AT_ONCE // num_indexed, 64)
        for offset in range(0, len(vectors), batch_size):
            cosines = vectors[offset : offset + batch_size] @ self._vectors
            hits = np.flatnonzero(cosines >= self._floors)
            doc_passages = offset + hits // num_indexed
            item_passages = hits % num_indexed
            term_cosines = _tfidf_cosine_similarities(
                passages.terms_of(doc_passages),
                self._passages.terms_of(item_passages),
                self._space.idf,
            )
            mask = term_cosines >= self._evidence.min_term_cosine
            yield from zip(
                doc_passages[mask].tolist(),
                item_passages[mask].tolist(),
                cosines.take(hits[mask]).tolist(),
            )

    def _check(self, document: np.ndarray, item: int, start: int) -> Match:
        """Verify an item against the document window around its estimated offset ``start``."""
        question = _get_word_hashes(self._words, item)
        answer = _get_word_hashes(self._answers, item)
        thresholds = self._evidence
        margin = 2 * self._space.analysis.half_words + len(question) // 4 + len(answer)
        window = document[max(start - margin, 0) : start + len(question) + margin]
        answer = answer if len(answer) else question[3 * len(question) // 4 :]
        overlap, longest_run = compute_sequence_overlap(
            question, self._weights(question), window
        )
        answer_found = bool(
            np.average(np.isin(answer, window), weights=self._weights(answer))
            >= thresholds.answer_share
        )
        min_overlap = (
            thresholds.min_overlap_with_answer
            if answer_found
            else thresholds.min_overlap
        )
        return Match(
            overlap >= min_overlap or longest_run >= thresholds.min_run,
            overlap,
            longest_run,
            answer_found,
        )

    def _weights(self, hashes: np.ndarray) -> np.ndarray:
        return self._space.idf[self._space.analysis.term_of(hashes)].astype(np.float64)


def compute_sequence_overlap(
    item: np.ndarray, weights: np.ndarray, text: np.ndarray
) -> tuple[float, int]:
    """Return the weighted overlap of ``item`` with ``text`` and the length of their longest contiguous match.

    Overlap is the fraction of ``weights`` covered by the maximum-weight common subsequence.
    """
    lcs_weights = np.zeros(len(text) + 1)
    run_lengths = np.zeros(len(text) + 1, np.int64)
    longest_run = 0
    for word, weight in zip(item, weights):
        is_match = text == word
        lcs_weights[1:] = np.maximum.accumulate(
            np.maximum(lcs_weights[1:], lcs_weights[:-1] + weight * is_match)
        )
        run_lengths[1:] = (run_lengths[:-1] + 1) * is_match
        longest_run = max(longest_run, int(run_lengths.max()))
    return round(float(lcs_weights[-1] / weights.sum()), 6), longest_run


def _get_word_hashes(tokens: TokenizedTexts, text: int) -> np.ndarray:
    return tokens.hashes[tokens.offsets[text] : tokens.offsets[text + 1]]


def _tfidf_cosine_similarities(
    doc_terms: np.ndarray, item_terms: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    doc_idf_sq = idf[doc_terms] ** 2
    item_idf_sq = idf[item_terms] ** 2
    is_shared = (
        (item_terms.T[:, None, :] == np.ascontiguousarray(doc_terms.T)).any(axis=1).T
    )
    return (item_idf_sq * is_shared).sum(axis=1) / np.sqrt(
        doc_idf_sq.sum(axis=1) * item_idf_sq.sum(axis=1)
    )
