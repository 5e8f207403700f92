"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Small sets use their subsets as signatures and large sets use their shingles (see ``signatures``). Sets
   that share too few signatures with other sets, which is most of them, are pruned.
3. Each remaining set is assigned to the candidate cluster (the ``camp`` column) of the set that leads most
   of its posting lists. Posting lists are then scanned per cluster, so a thousand near duplicates form one
   entry and candidate document pairs are never enumerated.
4. Clusters are split into blocks of bounded size. For each pair of blocks with candidates, the sets are
   shuffled once to a single task, which computes the exact overlaps.

When only the connected components are needed, each set is first compared with its leader. Sets that match
the leader are already connected and are not compared with each other, so the cost of a group of near
duplicates is linear in its size. Similar sets that fall below the threshold are compared block by block.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gradeloom.llm import signatures
from gradeloom.llm.batches import apply_text_udf
from gradeloom.llm.columns import hint_build_side, unique_column_name
from gradeloom.llm.components import connected_components
from gradeloom.llm.shingles import ShingleSimilarity
from gradeloom.operators.joins import lookup_join
from gradeloom.sources.folders import Stage, scratch_tables, staged

# Approximate limits on the number of sets and shingles per block; whichever is reached first applies.
BLOCK_SETS = 512
SHINGLES_PER_BLOCK = 1 << 19


class SimilarPairs(NamedTuple):
    """Result of the similarity join. Pairs of documents with identical shingle sets are not enumerated.

    Attributes:
        members: One row per input row: ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same set.
        pairs: ``set_id`` and a larger ``other_id`` for each pair of distinct sets that meets the threshold.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other rows each row matches, including duplicates.

        Duplicates are counted without enumerating their pairs. Distinct sets that share a ``set_id``, which
        can happen with duplicate ids, count as one set.
        """
        eligible = self.members.filter("n_shingles > 0 AND set_id IS NOT NULL")
        member_counts = eligible.groupBy("set_id").agg(count("*").alias("n_links"))
        symmetric_pairs = self.pairs.union(self.pairs.select("other_id", "set_id"))
        neighbor_counts = lookup_join(
            symmetric_pairs, member_counts, ["set_id"], "inner"
        ).select("other_id", "n_links")
        totals = (
            member_counts.union(neighbor_counts)
            .groupBy("set_id")
            .agg((F.sum("n_links") - 1).alias("n_links"))
        )
        n_links = coalesce(when(col("n_shingles") > 0, col("n_links")), lit(0))
        return lookup_join(self.members, totals, ["set_id"]).withColumn(
            "n_links", n_links
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    *,
    boundary: int | None = None
) -> SimilarPairs:
    """Find all pairs of similar documents. Edge cases are handled as in ``cluster_near_duplicates``."""
    with scratch_tables(docs.sparkSession) as stage:
        members, postings, sets = _generate_candidates(
            docs, similarity, boundary, stage
        )
        assignments = sets.select(
            "doc_id", "size", "leader", lit(False).alias("linked")
        )
        pairs = _compare_blocks(
            stage(_assign_blocks(assignments)), postings, sets, similarity, _all_edges
        )
        return SimilarPairs(
            staged(members), staged(pairs.filter("set_id != other_id").distinct())
        )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    *,
    boundary: int | None = None
) -> DataFrame:
    """Cluster documents into the connected components of the similarity graph.

    Texts are compared in full, without truncation. A null or blank text matches nothing. A row with a null id
    also matches nothing and gets a null component. Rows with the same id form one document with the edges of
    all its texts, but each still gets an output row. Other columns are ignored, and empty input produces no
    clusters.

    Args:
        boundary: Maximum set size for subset signatures; defaults to the lowest-cost value. Never affects the result.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, and ``component_id``, the smallest id in its component.
    """
    with scratch_tables(docs.sparkSession) as stage:
        members, postings, sets = _generate_candidates(
            docs, similarity, boundary, stage
        )
        assignments = stage(_compare_with_leaders(sets, similarity))
        block_edges = _compare_blocks(
            stage(_assign_blocks(assignments)),
            postings,
            sets,
            similarity,
            _spanning_edges,
        )
        leader_edges = assignments.filter("linked").select("doc_id", "leader")
        edges = block_edges.union(leader_edges).union(
            members.select("doc_id", "set_id")
        )
        roots = connected_components(edges, stage).toDF("doc_id", "root")
        component_id = coalesce("root", "doc_id").alias("component_id")
        return staged(
            members.join(roots, "doc_id", "left").select(
                "doc_id", "n_shingles", component_id
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the full row with the smallest id in each cluster from ``cluster_near_duplicates``.

    Ties on id are broken by the smallest text. Rows with a null id are always kept.
    """
    clusters = cluster_near_duplicates(docs, similarity)
    other_id_col = unique_column_name(docs, "other_id")
    join_condition = col("doc_id") == col(other_id_col)
    duplicate_ids = (
        clusters.filter("doc_id = component_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    duplicate_ids = staged(duplicate_ids.toDF(other_id_col))
    excluded_ids = staged(
        duplicate_ids.union(clusters.filter("doc_id != component_id").select("doc_id"))
    )
    retained_docs = docs.join(
        hint_build_side(excluded_ids), join_condition, "left_anti"
    )
    if duplicate_ids.isEmpty():
        return retained_docs
    tied_rows = docs.join(duplicate_ids, join_condition, "left_semi").select(
        struct("*").alias("row")
    )
    deduplicated_rows = tied_rows.groupBy("row.doc_id").agg(
        min_by("row", struct("row.text")).alias("row")
    )
    return retained_docs.union(deduplicated_rows.select("row.*"))


def _generate_candidates(
    docs: DataFrame, similarity: ShingleSimilarity, boundary: int | None, stage: Stage
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document-to-set mapping, the postings of shared signatures, and the candidate sets."""
    docs = docs.select(col("doc_id").cast("long"), "text")
    ranking = signatures.ShingleRanking(docs, similarity, stage)
    profiles = stage(signatures.compute_set_profiles(docs, similarity, ranking))
    is_eligible = col("doc_id").isNotNull() & (col("size") > 0)
    by_fingerprint = profiles.filter(is_eligible).groupBy(
        "fingerprint", "size", "list_entries"
    )
    distinct_sets = stage(by_fingerprint.agg(F.min("doc_id").alias("set_id")))
    set_id = when(is_eligible, col("set_id")).otherwise(col("doc_id")).alias("set_id")
    profiles_with_set_id = profiles.join(
        distinct_sets.select("fingerprint", "set_id"), "fingerprint", "left"
    )
    members = stage(
        profiles_with_set_id.select("doc_id", col("size").alias("n_shingles"), set_id)
    )

    if boundary is None:
        boundary = signatures.choose_size_boundary(distinct_sets, similarity)
    shared_signatures = signatures.find_shared_signatures(
        docs, similarity, ranking, boundary
    )
    set_ids = distinct_sets.select(col("set_id").alias("doc_id"))
    postings = stage(
        shared_signatures.join(hint_build_side(set_ids), "doc_id", "left_semi")
    )

    def pack_shingles(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in similarity.sets(texts)], pa.binary()
        )

    candidate_docs = docs.join(
        hint_build_side(stage(_assign_leaders(postings))), "doc_id"
    )
    sets = candidate_docs.select(
        "doc_id",
        "leader",
        apply_text_udf(lambda: pack_shingles, "binary").alias("shingles"),
    )
    return (
        members,
        postings,
        stage(
            sets.withColumn("size", expr("length(shingles) div 8")).filter("size > 0")
        ),
    )


def _assign_leaders(postings: DataFrame) -> DataFrame:
    """Assign a ``leader`` to each set that shares enough signatures with other sets.

    The leader of a posting list is the set in which the signature has the earliest position. That set has the
    fewest unique shingles, so among near duplicates it is the closest to the original.
    """
    posting_lists = postings.groupBy("signature").agg(
        count("*").alias("length"),
        bool_or("indexed").alias("any_indexed"),
        F.min(struct("place", "doc_id"))["doc_id"].alias("leader"),
    )
    entries = lookup_join(
        postings,
        posting_lists.filter("length > 1 AND any_indexed"),
        ["signature"],
        "inner",
    )
    votes = entries.groupBy("doc_id", "leader").agg(
        F.sum("length").alias("votes"),
        count("*").alias("matches"),
        F.min("needed").alias("needed"),
    )
    top_leaders = votes.groupBy("doc_id").agg(
        F.max(struct("votes", "leader"))["leader"].alias("leader"),
        (F.sum("matches") >= F.min("needed")).alias("enough"),
    )
    return top_leaders.filter("enough").select("doc_id", "leader")


def _compare_with_leaders(sets: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Flag each set as ``linked`` if its similarity to its leader meets the threshold."""

    @arrow_udf("boolean")
    def is_similar(shingles: pa.Array, leader_shingles: pa.Array) -> pa.Array:
        pairs = zip(map(_unpack_hashes, shingles), map(_unpack_hashes, leader_shingles))
        matches = [
            similarity.links(
                len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)
            )
            for a, b in pairs
        ]
        return pa.array(matches, pa.bool_())

    leaders = sets.select(
        col("doc_id").alias("leader"), col("shingles").alias("leading")
    )
    linked = is_similar("shingles", coalesce("leading", lit(b""))).alias("linked")
    return sets.join(leaders, "leader", "left").select(
        "doc_id", "size", "leader", linked
    )


def _assign_blocks(assignments: DataFrame) -> DataFrame:
    """Return each set's candidate cluster (``camp``), the cluster's ``n_blocks``, and the set's ``block`` index."""
    clustered_sets = assignments.select(
        "doc_id", "size", struct("leader", "linked").alias("camp")
    )
    clamped_size = least(
        greatest("size", lit(SHINGLES_PER_BLOCK // BLOCK_SETS)), lit(SHINGLES_PER_BLOCK)
    )
    block_counts = clustered_sets.groupBy("camp").agg(
        ceil(F.sum(clamped_size) / SHINGLES_PER_BLOCK).alias("n_blocks")
    )
    block = pmod(xxhash64("doc_id"), "n_blocks").alias("block")
    return lookup_join(clustered_sets, block_counts, ["camp"]).select(
        "doc_id", "camp", "n_blocks", block
    )


def _scan_lists(
    blocks: DataFrame, postings: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return, for each set, every block pair (``tile``) that may contain a match for it."""
    entries = postings.withColumn("size", col("size").cast("long")).join(
        hint_build_side(blocks), "doc_id"
    )
    posting_lists = entries.groupBy(
        "signature", col("camp").alias("other"), col("n_blocks").alias("other_blocks")
    ).agg(
        count("*").alias("n_sets"),
        bool_or("indexed").alias("any_indexed"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    size = col("size")
    numerator = similarity.shared
    denominator = similarity.out_of
    passes_size_filter = (size * denominator >= col("smallest") * numerator) & (
        col("largest") * denominator >= size * numerator
    )
    needs_comparison = (col("camp") != col("other")) | (
        ~col("camp.linked") & (col("n_sets") > 1)
    )
    candidates = (
        lookup_join(entries, posting_lists, ["signature"], "inner")
        .filter(
            needs_comparison
            & passes_size_filter
            & (col("indexed") | col("any_indexed"))
        )
        .groupBy("doc_id", "camp", "block", "other", "other_blocks")
        .agg((count("*") >= F.min("needed")).alias("enough"))
        .filter("enough")
        .withColumn("other_block", explode(sequence(lit(0), col("other_blocks") - 1)))
    )
    block_pair = struct("camp", "block"), struct(
        col("other").alias("camp"), col("other_block").alias("block")
    )
    return candidates.select(
        "doc_id", struct(least(*block_pair), greatest(*block_pair)).alias("tile")
    )


def _compare_blocks(
    blocks: DataFrame,
    postings: DataFrame,
    sets: DataFrame,
    similarity: ShingleSimilarity,
    select_edges: Callable,
) -> DataFrame:
    """Return the edges that ``select_edges`` picks from the adjacency matrix of each tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        endpoints = ids[
            np.array(
                select_edges(
                    similarity.link_matrix(
                        [_unpack_hashes(packed) for packed in tile["shingles"]]
                    )
                )
            )
        ]
        return pa.table(
            {"set_id": endpoints.min(axis=0), "other_id": endpoints.max(axis=0)}
        )

    # A hash collision is harmless: the two tiles are just compared as one.
    tile_assignments = _scan_lists(blocks, postings, similarity).withColumn(
        "tile", xxhash64("tile")
    )
    tile_sets = hint_build_side(tile_assignments).join(
        sets.select("doc_id", "shingles"), "doc_id"
    )
    return tile_sets.groupBy("tile").applyInArrow(
        compare_tile, "set_id long, other_id long"
    )


def _unpack_hashes(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_py(), np.uint64)


def _all_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(np.triu(linked, 1))


def _spanning_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each set to the lowest index it can reach, preserving the tile's connected components."""
    indices = np.arange(len(linked))
    roots, next_roots = None, indices
    while not np.array_equal(roots, next_roots):
        roots = next_roots
        next_roots = np.where(linked, roots, len(roots)).min(axis=1)
        next_roots = next_roots[next_roots]
    return indices[roots != indices], roots[roots != indices]
