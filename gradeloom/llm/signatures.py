"""Size-aware signature generation for the Jaccard similarity join (based on Deng, Tao and Li, 2018).

Shingles are ranked rarest first, and matching sets must share shingles in a prefix of that order.

* A **light** set (size up to the boundary) enumerates all subsets of ``SUBSET_SIZE`` shingles of its
  prefix. Two light sets are a candidate pair if they have a subset in common.
* A **heavy** set would have too many subsets. It scans the posting list of each shingle in its prefix
  and counts matches per set. Light sets large enough to match a heavy set are added to those lists too.

Subsets produce more rows but avoid scanning long posting lists; the boundary is chosen to minimise the
total cost. The ranking and the boundary only affect performance. Any choice of them finds every match.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, combinations, count, takewhile

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, when
from xxhash import xxh3_128_digest

from gradeloom.llm.batches import map_text_slices
from gradeloom.llm.shingles import ShingleSimilarity
from gradeloom.llm.words import HashSet, concat_or_empty, mix64, is_run_start
from gradeloom.sources.folders import Stage

SUBSET_SIZE = 2

# A set with more subsets or shingles than this is always heavy, regardless of its posting list cost.
MAX_SUBSETS = 512

# Up to this many of the most frequent shingles are broadcast and ranked last. The rest are ordered by hash.
RANKED_SHINGLES = 1 << 19

# Shuffling one signature costs about as much as scanning this many posting list entries.
_SIGNATURE_COST = 16

_PROFILES_SCHEMA = "doc_id long, size long, fingerprint binary, list_entries long"
_POSTINGS_SCHEMA = "signature long, doc_id long, size int, place int, indexed boolean, needed int, seen_in_slice byte"

# A signature's status within its slice: only occurrence, first of several, or subsequent occurrence.
_ALONE, _RECURS, _CAME_BEFORE = range(3)


class ShingleRanking:
    """A rarest-first ordering of shingles, with frequencies estimated from repeats within each corpus slice."""

    def __init__(self, docs: DataFrame, similarity: ShingleSimilarity, stage: Stage):
        def count_repeated_shingles(ids: pa.Array, texts: list[bytes]) -> list:
            sets = [
                shingles
                for _, shingles in similarity.distinct_sets(ids.to_pylist(), texts)
            ]
            shingles, counts = np.unique(
                concat_or_empty(sets, np.uint64), return_counts=True
            )
            return [shingles[counts > 1].view(np.int64), counts[counts > 1]]

        slice_counts = map_text_slices(
            docs, col("doc_id"), count_repeated_shingles, "shingle long, n long"
        )
        shingle_counts = stage(
            slice_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
        )
        # Four buckets per power of two keep the histogram under 256 rows.
        bucket = floor(4 * log2("n"))
        histogram = sorted(
            shingle_counts.groupBy(bucket).count().collect(), reverse=True
        )
        running_totals = accumulate(size for _, size in histogram)
        cutoff_bucket = next(
            (
                row[0]
                for row, total in zip(histogram, running_totals)
                if total > RANKED_SHINGLES
            ),
            0,
        )
        frequent = shingle_counts.filter(bucket > cutoff_bucket).toArrow()
        shingles = frequent["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingles)
        lookup_table = (
            tuple(HashSet.of(shingles[order])),
            frequent["n"].to_numpy()[order],
        )
        self._shared: Broadcast = docs.sparkSession.sparkContext.broadcast(lookup_table)

    def rarest_first(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reorder a sorted shingle set by ascending frequency, and return the shingles and their counts."""
        frequent_shingles, frequent_counts = self._shared.value
        positions, lookup_indices = HashSet(*frequent_shingles).find(shingles)
        counts = np.zeros(len(shingles), np.int64)
        counts[positions] = frequent_counts[lookup_indices]
        order = counts.argsort(kind="stable")
        return shingles[order], counts[order]


def compute_set_profiles(
    docs: DataFrame, similarity: ShingleSimilarity, ranking: ShingleRanking
) -> DataFrame:
    """Compute each row's set ``size``, ``fingerprint`` and, if it could be light, the ``list_entries`` it would scan."""
    max_light_size = _max_light_set_size(similarity)

    def estimate_list_entries(shingles: np.ndarray) -> int:
        size = len(shingles)
        if size > max_light_size:
            return 0
        return ranking.rarest_first(shingles)[1][
            : _count_posting_lists(size, similarity)
        ].sum()

    def profile_slice(ids: pa.Array, texts: list[bytes]) -> list:
        sets = similarity.sets(texts)
        return [
            ids,
            *(
                [func(shingles) for shingles in sets]
                for func in (len, xxh3_128_digest, estimate_list_entries)
            ),
        ]

    return map_text_slices(docs, col("doc_id"), profile_slice, _PROFILES_SCHEMA)


def choose_size_boundary(profiles: DataFrame, similarity: ShingleSimilarity) -> int:
    """Return the maximum light set size with the lowest estimated cost, given one profile per distinct set."""
    max_light_size = _max_light_set_size(similarity)
    light_candidates = profiles.filter(col("size") <= max_light_size)
    stats_by_size = (
        light_candidates.groupBy("size")
        .agg(F.count("*"), F.sum("list_entries"))
        .collect()
    )

    def estimate_cost(boundary: int) -> int:
        total = 0
        for size, n_sets, list_entries in stats_by_size:
            if size <= boundary:
                total += n_sets * _count_subsets(size, similarity) * _SIGNATURE_COST
            if _needs_posting_lists(size, boundary, similarity):
                total += (
                    n_sets * _count_posting_lists(size, similarity) * _SIGNATURE_COST
                    + list_entries
                )
        return total

    return min(range(max_light_size + 1), key=estimate_cost)


def find_shared_signatures(
    docs: DataFrame,
    similarity: ShingleSimilarity,
    ranking: ShingleRanking,
    boundary: int,
) -> DataFrame:
    """Return the signatures shared by more than one document, which are a small fraction of the total.

    Each row has the ``signature``, the ``doc_id`` and ``size`` of its set, its position in the ranked set
    (``place``), whether it is ``indexed`` for sets of equal or greater size, and how many shared signatures
    are ``needed`` to form a candidate pair. Among identical sets, at least the smallest id is included. Only
    one row per signature and slice goes to that signature's window, so frequent signatures do not cause skew.
    """

    def build_postings(ids: pa.Array, texts: list[bytes]) -> list:
        signature_groups = [
            (
                signatures,
                positions,
                doc_id,
                len(shingles),
                index_length,
                required_matches,
            )
            for doc_id, shingles in similarity.distinct_sets(ids.to_pylist(), texts)
            for signatures, positions, index_length, required_matches in _generate_signatures(
                shingles, similarity, ranking, boundary
            )
        ]
        signatures, positions = (
            concat_or_empty([row[i] for row in signature_groups], dtype)
            for i, dtype in enumerate((np.uint64, np.int32))
        )
        group_metadata = np.array(
            [row[2:] for row in signature_groups], np.int64
        ).reshape(-1, 4)
        doc_ids, sizes, index_lengths, required_matches = np.repeat(
            group_metadata.T, [len(row[0]) for row in signature_groups], axis=1
        )
        is_indexed = positions < index_lengths
        return [
            signatures.view(np.int64),
            doc_ids,
            sizes,
            positions,
            is_indexed,
            required_matches,
            _flag_seen_in_slice(signatures),
        ]

    slice_status = col("seen_in_slice")
    signature_window = Window.partitionBy(
        "signature", when(slice_status == _CAME_BEFORE, col("doc_id"))
    )
    is_shared = (slice_status != _ALONE) | (F.count("*").over(signature_window) > 1)
    postings = map_text_slices(docs, col("doc_id"), build_postings, _POSTINGS_SCHEMA)
    return (
        postings.withColumn("is_shared", is_shared)
        .filter("is_shared")
        .drop("is_shared", "seen_in_slice")
    )


def _generate_signatures(
    shingles: np.ndarray,
    similarity: ShingleSimilarity,
    ranking: ShingleRanking,
    boundary: int,
) -> Iterator[tuple]:
    """Yield (signatures, positions, index length, required matches) for each signature type that the set needs."""
    ranked = ranking.rarest_first(shingles)[0]
    size = len(shingles)
    if SUBSET_SIZE <= size <= boundary:
        subsets = np.array(
            list(
                combinations(
                    range(similarity.prefix_length(size, SUBSET_SIZE)), SUBSET_SIZE
                )
            )
        )
        yield mix64(ranked)[subsets].sum(axis=1), subsets[
            :, -1
        ], similarity.index_length(size, SUBSET_SIZE), 1
    if _needs_posting_lists(size, boundary, similarity):
        prefix = ranked[: _count_posting_lists(size, similarity)]
        required_matches = similarity.list_matches(similarity.least_overlap(size))
        yield prefix, np.arange(len(prefix)), similarity.index_length(
            size, similarity.list_matches(size)
        ), required_matches


def _flag_seen_in_slice(signatures: np.ndarray) -> np.ndarray:
    order = np.argsort(signatures)
    is_first = is_run_start(signatures[order])
    slice_status = np.empty(len(signatures), np.int8)
    slice_status[order] = np.where(
        is_first, np.where(np.roll(is_first, -1), _ALONE, _RECURS), _CAME_BEFORE
    )
    return slice_status


def _needs_posting_lists(
    size: int, boundary: int, similarity: ShingleSimilarity
) -> bool:
    """Return whether a set could match a heavy set, or match with an overlap smaller than ``SUBSET_SIZE``."""
    return (
        size >= similarity.least_overlap(boundary + 1)
        or similarity.least_overlap(size) < SUBSET_SIZE
    )


def _count_subsets(size: int, similarity: ShingleSimilarity) -> int:
    return math.comb(similarity.prefix_length(size, SUBSET_SIZE), SUBSET_SIZE)


def _count_posting_lists(size: int, similarity: ShingleSimilarity) -> int:
    return similarity.prefix_length(size, similarity.list_matches(size))


def _max_light_set_size(similarity: ShingleSimilarity) -> int:
    return max(
        takewhile(
            lambda size: max(size, _count_subsets(size, similarity)) <= MAX_SUBSETS,
            count(),
        )
    )
