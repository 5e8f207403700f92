"""Word shingle sets and the filtering bounds implied by a Jaccard threshold. This code runs on executors."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
from xxhash import xxh3_128_digest

from gradeloom.llm.words import (
    SPLIT_ON_WHITESPACE,
    TokenizedTexts,
    distinct,
    is_run_start,
    ngram_hashes,
)

# For every this many shingles in a set, its prefix grows by one shingle and one more match is required.
# This stops a few common phrases from making long documents candidate pairs.
_SHINGLES_PER_EXTRA_MATCH = 32

_COLUMNS_PER_PRODUCT = 4096


class ShingleSimilarity:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``width`` words has one
    shingle, and a text without words has none. Shingles are stored as 64-bit hashes, and threshold checks
    use integer arithmetic.
    """

    def __init__(self, width: int = 5, threshold: float = 0.75):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie above 0 and up to 1"
            )
        self.width = width
        self.shared, self.out_of = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = TokenizedTexts(texts, SPLIT_ON_WHITESPACE)
        word_hashes = words.hashes()
        shingle_hashes = ngram_hashes(word_hashes, self.width)
        return [
            (
                distinct(shingle_hashes[start : stop - self.width + 1])
                if stop - start >= self.width
                else ngram_hashes(word_hashes[start:stop], stop - start)
            )
            for start, stop in pairwise(words.bounds.tolist())
        ]

    def distinct_sets(
        self, ids: Sequence[int | None], texts: Sequence[bytes]
    ) -> list[tuple[int, np.ndarray]]:
        """Deduplicate the documents' non-empty shingle sets, keeping the smallest id for each. Null ids are skipped."""
        doc_sets = [
            (doc_id, shingles)
            for doc_id, shingles in zip(ids, self.sets(texts))
            if doc_id is not None
        ]
        doc_sets.sort(key=lambda pair: pair[0], reverse=True)
        return list(
            {
                xxh3_128_digest(pair[1]): pair for pair in doc_sets if len(pair[1])
            }.values()
        )

    def links(self, overlap, size, other_size):
        """Return whether sets with these sizes and this overlap meet the threshold. Accepts scalars or arrays."""
        return overlap * self.out_of >= (size + other_size - overlap) * self.shared

    def least_overlap(self, size: int) -> int:
        """Return a set's minimum overlap with any matching set, which is also that set's minimum size."""
        return -(-size * self.shared // self.out_of)

    def prefix_length(self, size: int, matches: int) -> int:
        """Return the prefix length that covers the first ``matches`` shingles shared with any matching set."""
        return min(size, size - self.least_overlap(size) + matches)

    def index_length(self, size: int, matches: int) -> int:
        """Return the prefix length for matching sets of equal or greater size. This applies to one side of every pair."""
        return size + matches + (-2 * size * self.shared // (self.shared + self.out_of))

    @staticmethod
    def list_matches(size: int) -> int:
        """Return how many posting lists two sets of at least this size must share to be a candidate pair."""
        return 1 + size // _SHINGLES_PER_EXTRA_MATCH

    def link_matrix(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the pairwise match matrix from exact overlaps. Intended for up to a few hundred sets."""
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = np.zeros((len(sets), len(sets)), np.int64)
        for incidence in _iter_incidence_blocks(sets, sizes):
            overlaps += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(overlaps, sizes)
        return self.links(overlaps, sizes[:, None], sizes)


def _iter_incidence_blocks(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the binary incidence matrix of sets by shared shingles, in column blocks of bounded width."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    n_columns = columns[-1] + 1 if len(columns) else 0
    for block_start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        entries = slice(
            *columns.searchsorted([block_start, block_start + _COLUMNS_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_PRODUCT, n_columns - block_start)), np.float32
        )
        incidence[rows[entries], columns[entries] - block_start] = 1
        yield incidence
