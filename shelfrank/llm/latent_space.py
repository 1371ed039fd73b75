"""Latent semantic analysis of all passages in a corpus, using randomised SVD (Halko, Martinsson and Tropp, 2011).

The TF-IDF matrix ``A`` has one row per passage and one column per hashed term, and is never built explicitly.
The first pass multiplies ``A'A`` by random vectors to get an approximate basis for the top singular vectors;
the second projects ``A`` onto that basis. Tasks return only fixed-size partial sums.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.batches import with_batch_columns, sum_over_batches, as_utf8_text
from shelfrank.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    tokenize_normalized,
    concat_ranges,
)
from shelfrank.storage.scratch import materialize, release

_GATHER_BATCH_SIZE = 128


@dataclass(frozen=True)
class LatentSpaceConfig:
    """LSA settings. A passage is two adjacent halves of ``half_words`` words, with terms deduplicated per half."""

    half_words: int = 12
    terms: int = 4096
    rank: int = 120
    oversampling: int = 8
    seed: int = 0

    @property
    def term_type(self) -> np.dtype:
        return np.promote_types(np.min_scalar_type(self.terms), np.uint16)

    def term_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.terms >> 32).astype(self.term_type)


class Passages:
    """Texts encoded as rows of term ids, one row per half passage, with ``config.terms`` as the padding id.

    Each text has an even number of halves, starting at its entry in ``offsets``. Passages overlap by one half:
    passage ``p`` starts at half ``firsts[p]``, which is word ``positions[p]`` of text ``texts[p]``.
    """

    def __init__(self, tokens: TokenizedTexts, config: LatentSpaceConfig):
        width, pad_id = config.half_words, config.terms
        half_counts = -(-tokens.counts // width)
        self.offsets = sizes_to_offsets(half_counts + half_counts % 2)
        self.halves = np.full((self.offsets[-1], width), pad_id, config.term_type)
        self.halves.ravel()[concat_ranges(self.offsets[:-1] * width, tokens.counts)] = (
            config.term_of(tokens.hashes)
        )
        columns = self.halves.T.copy()
        for i in range(1, width):
            self.halves[(columns[:i] == columns[i]).any(axis=0), i] = pad_id

        passage_counts = np.where(half_counts > 1, half_counts - 1, half_counts)
        self.firsts = concat_ranges(self.offsets[:-1], passage_counts)
        self.texts = np.repeat(np.arange(len(passage_counts)), passage_counts)
        self.positions = (self.firsts - self.offsets[self.texts]) * width

    def terms_of(self, passage_ids: np.ndarray) -> np.ndarray:
        return np.hstack(
            [self.halves[self.firsts[passage_ids] + half] for half in (0, 1)]
        )


@dataclass(frozen=True)
class LatentSpace:
    """Fitted LSA model: each term's passage-level IDF and weighted coordinates. The last row is for padding."""

    analysis: LatentSpaceConfig
    idf: np.ndarray
    coordinates: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return an L2-normalised embedding for each passage."""
        half_vectors = _project(passages.halves, self.coordinates)
        vectors = (
            half_vectors[passages.firsts] + half_vectors[passages.firsts + 1]
        ).astype(np.float32)
        vectors /= np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1))[
            :, None
        ]
        return vectors


def fit_latent_space(
    docs: DataFrame, config: LatentSpaceConfig = LatentSpaceConfig()
) -> LatentSpace:
    """Fit the LSA model on the full ``text`` of every document. An empty corpus yields a random projection."""
    width = 2 * config.half_words
    num_columns = config.terms + 1
    sketch_size = config.rank + config.oversampling

    def encode(batch: pa.RecordBatch) -> dict:
        passages = Passages(tokenize_normalized(batch["text"]), config)
        return {
            "terms": [
                halves.tobytes()
                for halves in np.split(passages.halves, passages.offsets[1:-1])
            ]
        }

    def decode(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(
            b"".join(batch["terms"].to_pylist()), config.term_type
        ).reshape(-1, width)

    terms_df = materialize(
        with_batch_columns(
            docs.select("text"), [as_utf8_text()], "terms binary", lambda: encode
        ).select("terms")
    )
    counts = sum_over_batches(
        terms_df,
        (num_columns,),
        lambda batch: np.bincount(decode(batch).ravel(), minlength=num_columns),
    )
    # Add-one smoothing (one extra half per term) keeps the weights positive for any corpus size.
    idf = np.log((counts.sum() / config.half_words + config.terms) / (counts + 1))
    idf[config.terms] = 0

    probes = np.random.default_rng(config.seed).standard_normal(
        (num_columns, sketch_size)
    )
    weighted_probes, scale = _quantize(idf[:, None] * probes, width)
    sketch = sum_over_batches(
        terms_df,
        (num_columns, sketch_size),
        lambda batch: _sketch(decode(batch), weighted_probes),
    )
    # Adding the identity to A'A preserves its singular vectors and ensures full rank for a tiny corpus.
    basis = np.linalg.qr(idf[:, None] * sketch / scale + probes)[0]

    weighted_basis, scale = _quantize(idf[:, None] * basis, width)
    gram = sum_over_batches(
        terms_df,
        (sketch_size, sketch_size),
        lambda batch: _gram(decode(batch), weighted_basis),
    )
    release(terms_df)
    eigenvalues, eigenvectors = np.linalg.eigh(gram / scale**2)
    eigenvalues = eigenvalues[-config.rank :]
    eigenvectors = eigenvectors[:, -config.rank :]
    # LSA fold-in divides by the singular values, so clamp the smallest ones, which are only noise.
    singular_values = np.sqrt(np.maximum(eigenvalues, eigenvalues.mean() / 4 + 1))
    coordinates = idf[:, None] * (basis @ eigenvectors) / singular_values
    return LatentSpace(config, idf.astype(np.float32), _quantize(coordinates, width)[0])


def _quantize(weights: np.ndarray, num_summands: int) -> tuple[np.ndarray, float]:
    """Return ``weights`` as int16, which halves memory traffic, and the scale factor chosen so no sum overflows."""
    scale = (np.iinfo(np.int16).max // num_summands) / np.abs(weights).max()
    return np.rint(weights * scale).astype(np.int16), scale


def _project(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row of term ids, sum the corresponding rows of ``weights``."""
    sums = np.empty((len(rows), weights.shape[1]), weights.dtype)
    for start in range(0, len(rows), _GATHER_BATCH_SIZE):
        chunk = slice(start, start + _GATHER_BATCH_SIZE)
        weights.take(rows[chunk].T, axis=0).sum(
            axis=0, dtype=weights.dtype, out=sums[chunk]
        )
    return sums


def _sketch(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each term, sum the projections of the rows that contain it."""
    projected = _project(rows, weights).astype(np.float32)
    term_ids = rows.ravel()
    row_indices = np.argsort(term_ids, kind="stable") // rows.shape[1]
    offsets = sizes_to_offsets(np.bincount(term_ids, minlength=len(weights))).tolist()
    sums = np.zeros(weights.shape, np.float32)
    ones = np.ones(2 * len(rows), np.float32)
    for term_sum, start, end in zip(sums[:-1], offsets, offsets[1:]):
        np.dot(
            ones[: end - start],
            projected.take(row_indices[start:end], axis=0),
            out=term_sum,
        )
    return sums


def _gram(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    projected = _project(rows, weights).astype(np.float32)
    return projected.T @ projected
