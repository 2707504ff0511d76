"""Tests for the shuffle volume of similarity searches.

Similar pairs can far outnumber courses, so lookups must not shuffle the pairs.
"""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from courseloom.recommend import neighbours, projection
from courseloom.sources.scratch import materialize
from tests.support import collect_rows
from tests.test_cosine import unit
from tests.volume import stages_of


def create_vectors_df(spark, matrix):
    doc_freqs = np.count_nonzero(matrix, axis=0)
    rows = [
        {
            "course_id": course_id,
            "language": "english",
            "vector": {"terms": np.flatnonzero(row), "weights": row[row > 0]},
            "dfs": doc_freqs[row > 0],
        }
        for course_id, row in enumerate(matrix)
    ]
    return materialize(spark.createDataFrame(pa.Table.from_pylist(rows)), "vectors")


def test_source_join_does_not_shuffle_terms_unique_to_one_course(
    spark, nothing_is_small
):
    num_courses, unique_terms_per_course = 20, 5_000
    unique_term_weights = np.kron(
        np.eye(num_courses), np.full(unique_terms_per_course, 0.01)
    )
    unique_term_weights *= np.random.default_rng(1).uniform(
        0.5, 1, unique_term_weights.shape
    )
    vectors_df = create_vectors_df(
        spark,
        unit(
            np.hstack([np.eye(num_courses // 2).repeat(2, axis=0), unique_term_weights])
        ),
    )
    source_expr = "named_struct('name', string(id % 2)) AS source"
    courses_df = spark.range(num_courses).selectExpr("id AS course_id", source_expr)
    with stages_of(spark) as stages:
        rows = collect_rows(
            neighbours.find_cross_source_matches(vectors_df, courses_df)
        )
    assert {row["course_id"]: row["match_id"] for row in rows} == {
        n: n ^ 1 for n in range(num_courses)
    }
    assert (
        sum(stage.shuffled_bytes for stage in stages)
        < 4 * num_courses * unique_terms_per_course
    )


def compute_pairwise_cosines(matrix):
    return np.round(matrix @ matrix.T, 6) * (1 - np.eye(len(matrix)))


def test_vectors_beyond_bucket_cap_are_not_shuffled(spark, nothing_is_small):
    matrix = unit(np.random.default_rng(3).uniform(0.5, 1, (2_000, 200)))
    vectors_df = create_vectors_df(spark, matrix)
    search_config = projection.CappedSearchConfig(3.0, 1, bucket_cap=3)
    with stages_of(spark) as stages:
        rows = collect_rows(
            projection.build_capped_neighbour_lists(vectors_df, search_config)
        )
    assert len(rows) == len(matrix) and any(row["compared"] for row in rows)
    assert all(row["compared"] for row in rows if row["similar_ids"])
    assert sum(stage.shuffled_bytes for stage in stages) < matrix.nbytes / 3
