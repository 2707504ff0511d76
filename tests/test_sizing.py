"""Tests that each term-counting task processes a bounded amount of text."""

import pytest

from courseloom.operators import sizing
from courseloom.queries.inputs import Inputs
from courseloom.recommend.corpus import build_comparison_corpus
from courseloom.recommend.features import Features, Vocabulary, count_terms
from courseloom.search.index import build_index_entries
from tests.support import course, write_tables
from tests.volume import stages_of

NUM_TASKS = 30


@pytest.fixture
def inputs(spark, tmp_path, monkeypatch):
    """Return input tables whose catalog needs more tasks than there are shuffle partitions."""
    courses = [
        course(number, short_description=f"word{number} " * 30) for number in range(300)
    ]
    inputs = Inputs(spark, write_tables(tmp_path, courses=courses))
    bytes_per_task = sizing.estimate_size_bytes(inputs.courses()) // NUM_TASKS
    monkeypatch.setattr(sizing, "_TEXT_BYTES_PER_TASK", bytes_per_task, raising=False)
    return inputs


def test_indexing_partitions_scale_with_catalog_size(inputs):
    assert (
        build_index_entries(inputs.courses(), inputs.analyzer()).rdd.getNumPartitions()
        >= NUM_TASKS
    )


def test_term_counting_partitions_scale_with_catalog_size(inputs):
    counts = count_terms(
        build_comparison_corpus(inputs.courses()), inputs.table("stop_words")
    )
    assert counts.rdd.getNumPartitions() >= NUM_TASKS


def test_term_weighting_partitions_scale_with_catalog_size(inputs):
    counts = count_terms(
        build_comparison_corpus(inputs.courses()), inputs.table("stop_words")
    )
    terms = counts.sparkSession.range(1).selectExpr("'word1' AS term", "1L AS df")
    assert Vocabulary(terms, 300).weigh(counts).rdd.getNumPartitions() >= NUM_TASKS


def test_term_counting_shuffles_texts_once(spark, inputs):
    # Add a second term to each course so that only the text shuffle has one row per course.
    courses = inputs.courses().drop("keywords").selectExpr("*", "'shared' AS keywords")
    with stages_of(spark) as stages:
        Features.of_catalog(courses, inputs.table("stop_words"))
    assert sum(stage.rows == 300 and stage.shuffled_bytes > 0 for stage in stages) == 1


def test_large_vocabulary_does_not_reshuffle_term_counts(spark, nothing_is_small):
    exprs = (
        "id DIV 50 AS course_id",
        "'english' AS language",
        "string(id % 50) AS term",
        "1L AS tf",
    )
    counts = spark.range(10_000).selectExpr(*exprs)
    terms = spark.range(1, 50).selectExpr("string(id) AS term", "id AS df")
    with stages_of(spark) as stages:
        vectors = Vocabulary(terms, 200).weigh(counts).collect()
    assert [row.dfs for row in vectors] == [list(range(50))] * 200
    assert sum(stage.rows for stage in stages) < 15_000
