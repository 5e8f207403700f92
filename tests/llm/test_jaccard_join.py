"""Tests that the Jaccard similarity join finds the same pairs as a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from gradeloom.llm import jaccard_join, signatures
from gradeloom.llm.components import connected_components
from gradeloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from gradeloom.llm.shingles import ShingleSimilarity
from gradeloom.sources.folders import scratch_tables
from tests.comparing import assert_rows, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_dicts,
    create_df,
    generate_words,
    with_clashing_columns,
    tokenize_words,
)


def build_shingles(text: str | None, width: int) -> frozenset:
    words = tokenize_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def links_among(
    shingles: dict[int, frozenset], threshold: float
) -> list[tuple[int, int]]:
    min_similarity = Fraction(str(threshold))
    return [
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if len(shingles[a] & shingles[b])
        >= min_similarity * len(shingles[a] | shingles[b])
        > 0
    ]


def find_component_roots(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate randomly edited variants of texts of many lengths, so that pairs fall on both sides of any threshold."""
    rng = random.Random(seed)
    boilerplate, texts = generate_words(rng, 15), []
    for size in (1, 3, 5, 7, 8, 12, 20, 30, 45, 60, 90, 140, 400):
        variants = [generate_words(rng, size) + (boilerplate if size % 3 == 0 else [])]
        for _ in range(20):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + size // 50)):
                position = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[position : position + rng.randint(0, 2)] = generate_words(
                    rng, rng.randint(0, 3)
                )
            variants.append(words)
        texts += [rng.choice([" ", "\n "]).join(words) for words in variants]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"), [(5, 0.75, 40), (2, 0.5, 10), (3, 0.9, 0)]
)
def test_pairs_match_brute_force_join(spark, small_blocks, width, threshold, boundary):
    rows = generate_near_duplicates(seed=width)
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in rows}
    set_ids = {
        doc_id: (
            min(i for i in shingles if shingles[i] == doc_shingles)
            if doc_shingles
            else doc_id
        )
        for doc_id, doc_shingles in shingles.items()
    }
    result = find_similar_pairs(
        create_df(spark, rows), ShingleSimilarity(width, threshold), boundary=boundary
    )
    assert_rows(
        result.members,
        [(doc_id, len(shingles[doc_id]), set_ids[doc_id]) for doc_id in shingles],
    )
    expected = links_among(
        {doc_id: shingles[doc_id] for doc_id in set_ids.values()}, threshold
    )
    assert len(expected) > 100
    assert collect_sorted_rows(result.pairs) == expected
    n_links = Counter(
        doc_id for pair in links_among(shingles, threshold) for doc_id in pair
    )
    assert_rows(
        result.link_counts().select("doc_id", "n_links"),
        [(doc_id, n_links[doc_id]) for doc_id in shingles],
    )


def test_clusters_match_brute_force_join(spark, small_blocks, monkeypatch):
    monkeypatch.setattr(signatures, "RANKED_SHINGLES", 300)
    rows = generate_near_duplicates(seed=1)
    shingles = {doc_id: build_shingles(text, 5) for doc_id, text in rows}
    roots = find_component_roots(shingles, links_among(shingles, 0.75))
    assert_rows(
        cluster_near_duplicates(create_df(spark, rows)),
        [(doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles],
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    scan_row_counts = []
    original_scan_lists = jaccard_join._scan_lists

    def spy_scan_lists(*args):
        scan_row_counts.append(original_scan_lists(*args).count())
        return original_scan_lists(*args)

    monkeypatch.setattr(jaccard_join, "_scan_lists", spy_scan_lists)
    template = " ".join(generate_words(random.Random(5), 150))
    clusters_df = cluster_near_duplicates(
        create_df(spark, [(n, f"{template} page {n}") for n in range(3000)])
    )
    assert_rows(clusters_df.groupBy("component_id").count(), [(0, 3000)])
    assert scan_row_counts == [0]


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(6), 100_000))
    expected_rows = [
        (1, None),
        (2, None),
        (3, " "),
        (4, "a b"),
        (6, "É"),
        (7, "é"),
        (8, long_text),
        (None, "a b"),
    ]
    expected_rows += [(10, "a b c d e f g"), (12, "another text")]
    duplicate_rows = [
        (4, "a b"),
        (5, "A\tB"),
        (9, long_text + " more"),
        (11, "a b c d e f g h"),
    ]
    duplicate_rows += [(12, "same id"), (13, "same id")]
    rows = collect_dicts(
        drop_near_duplicates(
            with_clashing_columns(create_df(spark, expected_rows + duplicate_rows))
        )
    )
    assert sort_rows((row["doc_id"], row["text"]) for row in rows) == sort_rows(
        expected_rows
    )
    assert_clashing_columns_preserved(rows)


def test_empty_corpus_has_no_clusters(spark):
    assert_rows(cluster_near_duplicates(create_df(spark, [])), [])


@pytest.mark.parametrize(("list_entries", "light"), [(0, False), (100_000, True)])
def test_size_boundary_includes_sets_only_when_posting_lists_cost_more_than_subsets(
    spark, list_entries, light
):
    profiles = create_df(
        spark, [(30, list_entries), (100, 0), (5000, 0)], "size long, list_entries long"
    )
    boundary = signatures.choose_size_boundary(profiles, ShingleSimilarity())
    assert (boundary >= 30) == light and boundary < 100


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(7).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    with scratch_tables(spark) as stage:
        components_df = connected_components(
            create_df(spark, edges, "a long, b long"), stage
        )
        assert_rows(
            components_df,
            [(node, root) for node, root in roots.items() if node != root],
        )
