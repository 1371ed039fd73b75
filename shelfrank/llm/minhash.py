"""Shingle sets and tensored MinHash LSH keys (Andoni and Indyk, 2006).

Standard LSH banding computes independent minhashes for every hash table. Here each text gets a few small
collections of minhashes, and each pair of collections forms the key of one table. The default 24 collections
of 3 yield 276 tables with 6-minhash keys from only 72 minhashes, whereas standard banding would need 1,656.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, transform, xxhash64

from shelfrank.arrays import to_lists
from shelfrank.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    build_translation_table,
    hash_ngrams,
    sizes_to_offsets,
    mix64,
)

_ALPHABET = build_translation_table(WHITE_SPACE, fold_case=True)


@dataclass(frozen=True)
class MinHash:
    """MinHash signature generator. Near duplicates have a shingle Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80
    collections: int = 24
    collection_size: int = 3
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two texts share no LSH key, i.e. that fewer than two collections match."""
        match_prob = similarity**self.collection_size
        return (1 - match_prob) ** (self.collections - 1) * (
            1 - match_prob + self.collections * match_prob
        )

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's sorted, distinct shingle hashes. A text shorter than ``shingle_words`` is one shingle."""
        words = TokenizedTexts(texts, _ALPHABET)
        ngram_hashes = hash_ngrams(words.hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(ngram_hashes[start : end - self.shingle_words + 1])
                sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
            else:
                sets.append(~hash_ngrams(words.hashes[start:end], max(end - start, 1)))
        offsets = sizes_to_offsets([len(shingles) for shingles in sets]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    def sign(self, texts: pa.Array) -> dict:
        """Compute each text's signature: ``n_shingles``, a 128-bit set ``digest`` and the ``collections`` hashes."""
        sets = self.shingle_sets(texts)
        shingles = sets.values.to_numpy()
        offsets = sets.offsets.to_numpy()
        sizes = np.diff(offsets)
        num_perm = self.collections * self.collection_size
        coeffs = mix64(
            np.arange(1, 2 * num_perm + 1, dtype=np.uint64) + np.uint64(self.seed << 32)
        ).astype(np.uint32)
        shingles32 = shingles.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        permuted = np.empty_like(shingles32)
        minhashes = np.zeros((num_perm, len(texts)), np.uint64)
        for minhash_row, multiplier, shift in zip(
            minhashes, coeffs[:num_perm] | 1, coeffs[num_perm:]
        ):
            np.multiply(
                np.add(shingles32, shift, out=permuted), multiplier, out=permuted
            )
            minhash_row[sizes > 0] = np.minimum.reduceat(permuted, starts)
        hashes = mix64(np.arange(1, self.collections + 1, dtype=np.uint64))[:, None]
        for minhash_slice in minhashes.reshape(
            self.collection_size, self.collections, -1
        ):
            hashes = mix64(hashes ^ minhash_slice)
        return {
            "n_shingles": sizes.astype(np.int64),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            "collections": to_lists(hashes.T.view(np.int64)),
        }


def lsh_table_keys(collections: Column) -> Column:
    """Return one LSH key for each unordered pair of a text's collection hashes."""
    return flatten(
        transform(
            collections,
            lambda low: transform(
                F.filter(collections, lambda x: x > low),
                lambda high: xxhash64(low, high),
            ),
        )
    )
