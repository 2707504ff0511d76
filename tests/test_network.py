"""Tests that compare the graph jobs with in-memory reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from courseloom.functions.labels import LEVELS
from courseloom.operators.graph import connected_components
from courseloom.queries import recommend
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_query,
    collect_rows,
    read_table_rows,
)


def get_link_targets(data_dir, limit=None):
    courses = index_by_key(read_table_rows(data_dir, "courses"))
    neighbours = {
        row["course_id"]: row["similar_ids"]
        for row in read_table_rows(data_dir, "stored_neighbours")
    }
    return {
        node: set((neighbours.get(node) or [])[:limit]) & (courses.keys() - {node})
        for node in courses
    }


def propagate_labels_bfs(frontier, adjacency, select_label):
    visited, hops = {}, 0
    while frontier:
        visited |= {node: (label, hops) for node, label in frontier.items()}
        candidates = defaultdict(list)
        for node, label in frontier.items():
            for target in adjacency[node] - visited.keys():
                candidates[target].append(label)
        frontier, hops = {
            node: select_label(labels) for node, labels in candidates.items()
        }, hops + 1
    return {node: visited.get(node, (None, None)) for node in adjacency}


def test_pagerank_matches_reference(spark, data_dir):
    adjacency = get_link_targets(data_dir, 10)
    ranks = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        dangling_mass = sum(rank for node, rank in ranks.items() if not adjacency[node])
        contributions = Counter()
        for node, rank in ranks.items():
            contributions.update(
                {target: rank / len(adjacency[node]) for target in adjacency[node]}
            )
        ranks = {
            node: (0.15 + 0.85 * dangling_mass) / len(ranks)
            + 0.85 * contributions[node]
            for node in ranks
        }

    result = index_by_key(collect_rows(recommend.neighbour_pagerank(spark, data_dir)))
    assert {node: row["pagerank"] for node, row in result.items()} == pytest.approx(
        ranks, rel=1e-11
    )
    assert all(row["out_links"] == len(adjacency[node]) for node, row in result.items())


def test_click_distance_matches_bfs(spark, data_dir):
    seed_labels = {
        row["course_id"]: row["course_id"]
        for row in run_reference_query(data_dir, "catalog_pages")
        if row["language"] and row["language_page"] == 1
    }
    expected = [
        {"course_id": node, "hops": hops, "start_id": start_id}
        for node, (start_id, hops) in propagate_labels_bfs(
            seed_labels, get_link_targets(data_dir, 10), min
        ).items()
    ]
    assert_same_rows(collect_rows(recommend.neighbour_reach(spark, data_dir)), expected)


def test_level_propagation_matches_bfs(spark, data_dir):
    neighbours = get_link_targets(data_dir)
    for node, targets in get_link_targets(data_dir).items():
        for target in targets:
            neighbours[target].add(node)
    known_levels = {
        row["course_id"]: level
        for row in read_table_rows(data_dir, "courses")
        for level in reversed(LEVELS)
        if level in (row["level"] or "").lower()
    }
    propagated_levels = propagate_labels_bfs(
        known_levels, neighbours, lambda labels: max(LEVELS, key=labels.count)
    )
    expected = [
        {"course_id": node, "level": level, "round_no": hops}
        for node, (level, hops) in propagated_levels.items()
    ]
    assert_same_rows(
        collect_rows(recommend.propagate_levels(spark, data_dir)), expected
    )


def test_connected_components_converges_on_long_chains(spark):
    nodes = random.Random(2).sample(range(10**6), 6000)
    chains = nodes[:5000], nodes[5000:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components = defaultdict(set)
    for row in collect_rows(
        connected_components(spark.createDataFrame(edges, "src long, dst long"))
    ):
        components[row["component"]].add(row["node"])
    assert sorted(components.values(), key=len, reverse=True) == [
        set(chain) for chain in chains
    ]
