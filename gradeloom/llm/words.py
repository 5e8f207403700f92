"""Vectorized word tokenization and hashing for batches of texts, using NumPy."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

_SPACE = ord(" ")
_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_LANE_BYTES + 1)], np.uint64
)
_SHORT_WORD_BYTES = 4 * _LANE_BYTES

# The odd constants of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _build_normalization_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


SPLIT_ON_WHITESPACE = _build_normalization_table(string.whitespace.encode())
SPLIT_ON_PUNCTUATION = _build_normalization_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def pack_leading_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to eight bytes from each start offset into a uint64. Eight bytes must be readable at every offset."""
    lanes = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=(1,))
    return lanes[starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each n-gram of ``width`` consecutive word hashes, indexed by its first word."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, width):
        ngrams *= _GOLDEN
        ngrams += hashes[offset : offset + count]
    return ngrams


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def concat_or_empty(arrays: Sequence[np.ndarray], dtype: type) -> np.ndarray:
    """Concatenate the arrays, returning an empty array if there are none."""
    return np.concatenate(arrays, dtype=dtype) if arrays else np.empty(0, dtype)


class TokenizedTexts:
    """UTF-8 texts, ASCII-lowercased and split into words by ``SPLIT_ON_WHITESPACE`` or ``SPLIT_ON_PUNCTUATION``.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``data[text_starts[t]]`` and contains the
    words from ``bounds[t]`` up to, but not including, ``bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], normalization_table: bytes):
        self.data = b" ".join([b"", *texts, b" " * _LANE_BYTES]).translate(
            normalization_table
        )
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        self.starts, self.ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = mix64(
            pack_leading_bytes(self.data, self.starts, lengths)
            + lengths.view(np.uint64) * _GOLDEN
        )
        long_words = np.flatnonzero(lengths > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _SHORT_WORD_BYTES, _LANE_BYTES):
            lane = pack_leading_bytes(
                self.data,
                self.starts[long_words] + offset,
                lengths[long_words] - offset,
            )
            hashes[long_words] = mix64(hashes[long_words] ^ lane)
            long_words = long_words[lengths[long_words] > offset + _LANE_BYTES]
        for word_idx in long_words:
            hashes[word_idx] = xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


class HashSet(NamedTuple):
    """Sorted 64-bit hashes with a prefilter on their high bits, which rejects most misses before the binary search."""

    keys: np.ndarray
    occupied: np.ndarray
    shift: int

    @classmethod
    def of(cls, sorted_keys: np.ndarray) -> "HashSet":
        prefix_bits = min(len(sorted_keys).bit_length() + 5, 25)
        occupied = np.zeros(1 << prefix_bits, bool)
        occupied[sorted_keys >> (64 - prefix_bits)] = True
        return cls(sorted_keys, occupied, 64 - prefix_bits)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found in the set, and the index of each one's first match in ``keys``."""
        candidate_idx = np.flatnonzero(
            self.occupied[(hashes >> self.shift).view(np.int64)]
        )
        key_idx = np.minimum(
            np.searchsorted(self.keys, hashes[candidate_idx]), len(self.keys) - 1
        )
        is_match = self.keys[key_idx] == hashes[candidate_idx]
        return candidate_idx[is_match], key_idx[is_match]
