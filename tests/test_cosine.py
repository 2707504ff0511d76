"""Test the pruned cosine similarity searches against brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest
from courseloom.queries import recommend as queries
from courseloom.queries.inputs import Inputs
from courseloom.recommend.embeddings import build_embedding_neighbour_lists
from courseloom.recommend.neighbours import find_cross_source_matches
from tests.support import (
    index_by_key,
    run_reference_query,
    create_df,
    collect_rows,
    read_table_rows,
)


def unit(matrix):
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def true_cross_source_matches(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    return find_cross_source_matches(
        inputs.features().vectors, inputs.courses(), exact=True
    )


EXACT_QUERIES = [
    "relisted_course_groups",
    "refresh_changed_neighbours",
    "stream_new_course_neighbours",
]


def test_finds_best_cross_source_match_for_most_courses(spark, data_dir):
    actual = index_by_key(collect_rows(queries.cross_source_matches(spark, data_dir)))
    expected = index_by_key(run_reference_query(data_dir, "true_cross_source_matches"))
    scores = {
        (e["src"], e["dst"]): e["score"]
        for e in run_reference_query(data_dir, "similar_edges")
    }
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert row["score"] == scores.get((key, row["match_id"]))
        assert row["match_source"] == expected.get(row["match_id"], {}).get(
            "source_key"
        )
        assert row["match_source"] != row["source_key"] == expected[key]["source_key"]
    is_best = [
        actual[key]["score"] == row["score"]
        for key, row in expected.items()
        if row["score"]
    ]
    assert np.mean(is_best) > 0.97


def check_neighbours_and_compute_recall(embeddings, neighbours):
    """Validate every neighbour list and return its overall recall against exact top-5 search."""
    valid_rows = [
        row
        for row in embeddings
        if row["label"] is not None
        and any(row["embedding"] or [])
        and np.isfinite(np.array(row["embedding"], float)).all()
    ]
    neighbours = index_by_key(neighbours, "vec_id")
    assert set(neighbours) == {row["vec_id"] for row in valid_rows}
    hits = possible_hits = 0
    for block_key in {(row["label"], len(row["embedding"])) for row in valid_rows}:
        rows = [
            row
            for row in valid_rows
            if (row["label"], len(row["embedding"])) == block_key
        ]
        ids = [row["vec_id"] for row in rows]
        matrix = unit(
            np.array([row["embedding"] for row in rows], np.float32).astype(float)
        )
        for vec_id, cosines in zip(ids, np.round(matrix @ matrix.T, 6).tolist()):
            exact_scores = {
                other_id: score
                for other_id, score in zip(ids, cosines)
                if other_id != vec_id and score >= 0.25
            }
            entries = list(
                zip(neighbours[vec_id]["scores"], neighbours[vec_id]["similar_ids"])
            )
            assert entries == sorted(set(entries), reverse=True)[:5]
            assert all(
                score == pytest.approx(exact_scores[other_id], abs=1e-9)
                for score, other_id in entries
            )
            top_scores = sorted(exact_scores.values(), reverse=True)[:5]
            hits += sum(
                exact_scores[other_id] >= top_scores[-1] for _, other_id in entries
            )
            possible_hits += len(top_scores)
    return hits / possible_hits


def test_small_dense_blocks_use_exact_search(spark, data_dir):
    neighbours = collect_rows(queries.similar_vectors(spark, data_dir))
    assert (
        check_neighbours_and_compute_recall(
            read_table_rows(data_dir, "embeddings"), neighbours
        )
        == 1
    )


def test_large_dense_blocks_maintain_high_recall(spark):
    vectors = np.random.default_rng(5).normal(size=(900, 12)).tolist()
    rows = [
        {"vec_id": n, "embedding": v, "label": n % 10 // 9}
        for n, v in enumerate(vectors)
    ]
    neighbours = collect_rows(
        build_embedding_neighbour_lists(
            create_df(spark, "embeddings", rows), tile_rows=60
        )
    )
    assert 0.9 <= check_neighbours_and_compute_recall(rows, neighbours) < 1


@pytest.mark.parametrize("size", [500, 50_000])
def test_dense_recall_stays_high_across_dataset_sizes(spark, size):
    matrix = np.random.default_rng(6).normal(size=(size, 64)).astype(np.float32)
    table = pa.table(
        {"vec_id": range(size), "embedding": list(matrix), "label": [0] * size}
    )
    neighbours = index_by_key(
        collect_rows(build_embedding_neighbour_lists(spark.createDataFrame(table))),
        "vec_id",
    )
    exact_neighbours = np.argsort(-unit(matrix[:300]) @ unit(matrix).T)[:, 1:6]
    hits = [
        other_id in neighbours[n]["similar_ids"]
        for n in range(300)
        for other_id in exact_neighbours[n]
    ]
    assert np.mean(hits) > 0.85
