"""Vectorized tokenization of text batches into NumPy arrays of byte offsets and 64-bit hashes."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Non-ASCII separators: Latin-1 symbols, general punctuation and spaces, and their CJK equivalents.
_UNICODE_PUNCTUATION = (
    r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}]"
)
_SPACE = ord(" ")
_LANE_BYTES = 8
_MAX_LANE_HASH_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(_LANE_BYTES + 1)], np.uint64
)
# SplitMix64 constants (Steele, Lea and Flood, 2014).
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that maps ``separators`` to spaces and optionally lowercases ASCII."""
    upper = string.ascii_uppercase.encode() if fold_case else b""
    return bytes.maketrans(separators + upper, b" " * len(separators) + upper.lower())


class TokenizedTexts:
    """The separator-delimited tokens of a non-null text column.

    ``raw`` holds the newline-terminated texts, which begin at the byte offsets in ``text_starts``. Token
    ``i`` is ``raw[starts[i]:ends[i]]``, and text ``t`` contains tokens ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, table: bytes):
        joined = b"\n".join(
            [*texts.cast(pa.large_binary()).to_pylist(), b" " * _LANE_BYTES]
        )
        normalized = np.frombuffer(joined.translate(table), np.uint8)
        boundaries = np.flatnonzero(np.diff(normalized != _SPACE, prepend=False))
        self.raw = np.frombuffer(joined, np.uint8)
        self.text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.hashes = hash_spans(normalized, self.starts, self.ends)
        self._folded = normalized

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and hash of every n-gram that lies within a single text."""
        ngram_starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )
        return ngram_starts, hash_ngrams(self.hashes, ngram_size)[ngram_starts]

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of tokens longer than ``length`` bytes.

        The hashes are bit-inverted to distinguish them from whole-token hashes.
        """
        long_idx = np.flatnonzero(self.ends - self.starts > length)
        return long_idx, ~hash_spans(
            self._folded, self.starts[long_idx], self.starts[long_idx] + length
        )

    def following(self, delimiters: bytes) -> np.ndarray:
        """Return the index of the first token after each occurrence of a byte in ``delimiters``."""
        is_delimiter = self.raw.tobytes().translate(
            bytes(byte in delimiters for byte in range(256))
        )
        return np.searchsorted(
            self.starts, np.flatnonzero(np.frombuffer(is_delimiter, bool))
        )


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Lowercase and tokenize texts, treating punctuation as whitespace."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    return TokenizedTexts(
        normalized, build_translation_table(_NOT_ALPHANUMERIC, fold_case=False)
    )


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in ``sorted_values`` and the position of each first match."""
    if len(sorted_values) == 0:
        return np.empty(0, np.intp), np.empty(0, np.intp)
    positions = np.searchsorted(sorted_values, queries)
    matched_idx = np.flatnonzero(sorted_values.take(positions, mode="clip") == queries)
    return matched_idx, positions[matched_idx]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Salt hashes so that, barring collisions, they match only when both hash and salt match."""
    return hashes + salts.astype(np.uint64) * _GOLDEN


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of every window of ``ngram_size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _GOLDEN
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte lanes. ``data`` must have eight bytes of padding after the last span."""
    lanes = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        salt_hashes(lanes[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"), lengths)
    )
    long_idx = np.flatnonzero(lengths > _LANE_BYTES)
    for offset in range(_LANE_BYTES, _MAX_LANE_HASH_BYTES, _LANE_BYTES):
        remaining = lengths[long_idx] - offset
        lane = lanes[starts[long_idx] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[long_idx] = mix64(hashes[long_idx] ^ lane)
        long_idx = long_idx[remaining > _LANE_BYTES]
    view = data.data
    spans = zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    hashes[long_idx] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans), np.uint64
    )
    return hashes
