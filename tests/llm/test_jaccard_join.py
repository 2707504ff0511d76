"""Test the R-tree Jaccard join against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from courseloom.llm import jaccard_join
from courseloom.llm.components import connected_components
from courseloom.llm.count_tree import NUM_TOKEN_GROUPS, Boxes, CountTree
from courseloom.llm.jaccard_join import find_similar_pairs, cluster_near_duplicates
from tests.llm.support import (
    ascii_lower,
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def find_components_brute_force(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingles.items(), 2)
        if a and 7 * len(a & b) >= 3 * (len(a) + len(b))
    ]
    roots = find_component_roots(shingles, edges)
    return [
        {"doc_id": n, "n_shingles": len(shingles[n]), "component_id": roots[n]}
        for n in shingles
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("seed_cells", [0, jaccard_join.SEED_CELLS])
def test_clusters_match_brute_force(spark, nothing_is_small, monkeypatch, seed_cells):
    monkeypatch.setattr(jaccard_join, "SEED_CELLS", seed_cells)
    rng = random.Random(1)
    words = [f"step{n}" for n in range(400)]
    texts = [
        apply_random_edits(generate_text(n % 6, 90), rng.randrange(5), rng)
        for n in range(150)
    ]
    texts += [
        " ".join(words[start : start + 39]) for start in (*range(0, 150, 5), 151, 157)
    ]
    texts += [
        "a b c d e f g",
        "A B C D E F G h",
        "b c d e f g",
        "short one",
        "Short\tONE",
        "short",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = find_components_brute_force(get_texts_by_id(rows))
    assert 20 < len({row["component_id"] for row in expected}) < 120
    assert_same_rows(
        collect_rows(cluster_near_duplicates(documents(spark, rows), tile_rows=5)),
        expected,
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    words = [f"step{n}" for n in range(100)]
    rows = [(n, " ".join(words[n % 12 : n % 12 + 39])) for n in range(24)]
    edges_df, members_df = find_similar_pairs(documents(spark, rows), tile_rows=4)
    assert {row.doc_id: row.first_id for row in members_df.collect()} == {
        n: n % 12 for n in range(24)
    }
    expected = [
        {"src": src, "dst": dst, "jaccard": (35 - src + dst) / (35 + src - dst)}
        for dst, src in combinations(range(12), 2)
        if src - dst <= 5
    ]
    assert_same_rows(collect_rows(edges_df), expected)


def test_verified_pair_count_is_linear_in_cluster_size(spark, monkeypatch):
    original_verify = jaccard_join._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rng, num_docs = random.Random(2), 2_000
    rows = [
        (n, apply_random_edits(generate_text("family", 150), 2, rng))
        for n in range(num_docs)
    ]
    result = collect_by_doc_id(
        cluster_near_duplicates(documents(spark, rows), tile_rows=200)
    )
    assert {row["component_id"] for row in result.values()} == {0}
    assert sum(pair_counts) < 5 * num_docs


def test_tree_search_returns_exactly_the_pairs_meeting_overlap_bound():
    rng = np.random.default_rng(3)
    counts = rng.poisson(0.6, (12, NUM_TOKEN_GROUPS))[rng.integers(12, size=700)]
    counts += rng.random(counts.shape) < 0.08
    tiles = rng.integers(3, size=700)
    components = rng.integers(40, size=700)
    sizes = counts.sum(1)
    overlap = np.array([np.minimum(row, counts).sum(axis=1) for row in counts])
    is_candidate = 7 * overlap >= 3 * (sizes[:, None] + sizes)
    is_candidate &= (tiles[:, None] == tiles) & (components[:, None] != components)

    points = Boxes.of_points(counts, tiles, components, sizes)
    pairs = [
        pair
        for batch in CountTree(points).search(points, Fraction(3, 4))
        for pair in zip(*batch)
    ]
    assert (
        sorted(pairs) == sorted(zip(*np.nonzero(is_candidate))) and len(pairs) > 1_000
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = (
        [(n, n + 1) for n in range(40)] + [(999, n) for n in range(100, 160)] + [(7, 7)]
    )
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    result_df = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert sorted(map(tuple, result_df.collect())) == sorted(
        p for p in roots.items() if p[0] != p[1]
    )
