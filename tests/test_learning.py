"""Tests for ML models: holdout accuracy and recovery of known structure in synthetic text."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courseloom.functions.labels import LEVELS
from courseloom.learning import gaps
from courseloom.learning.classifier import is_held_out
from courseloom.learning.topics import TopicModel
from courseloom.plans.publishing import publish_predictions
from courseloom.queries.inputs import Inputs
from tests.support import (
    assert_same_rows,
    index_by_key,
    course,
    collect_rows,
    read_table_rows,
    write_tables,
)


def held_out(course_id):
    return hashlib.md5(course_id.encode()).hexdigest()[0] in "012"


def count_holdout_errors(labels, predictions, k):
    """Return the holdout error rates of the predictions and of a baseline.

    The baseline always predicts the `k` most frequent training labels.
    """
    train_label_counts = Counter(
        label for key in labels if not held_out(key) for label in labels[key]
    )
    baseline_labels = {label for label, _ in train_label_counts.most_common(k)}
    holdout_ids = [key for key in labels if held_out(key) and labels[key]]
    assert len(holdout_ids) >= 500
    return (
        sum(set(labels[key]).isdisjoint(predictions[key]) for key in holdout_ids)
        / len(holdout_ids),
        sum(baseline_labels.isdisjoint(labels[key]) for key in holdout_ids)
        / len(holdout_ids),
    )


def test_level_model_beats_baseline_and_reports_error_rates(
    spark, large_sample_dir, store
):
    labels = {
        row["course_id"]: [
            level for level in LEVELS if level in (row["level"] or "").lower()
        ][:1]
        for row in read_table_rows(large_sample_dir, "courses")
    }
    predictions = gaps.suggest_levels(Inputs(spark, large_sample_dir).courses())
    rows = index_by_key(collect_rows(publish_predictions(store, "levels", predictions)))
    assert {key: row["known"] for key, row in rows.items()} == labels
    error, baseline_error = count_holdout_errors(
        labels, {key: row["predicted"] for key, row in rows.items()}, 1
    )
    assert error < 0.4 * baseline_error
    report = store.read("model_errors").first()
    assert (report.error, report.baseline_error) == pytest.approx(
        (error, baseline_error)
    )


def test_predictions_are_independent_of_holdout_labels_and_row_order(spark, sample_dir):
    courses_df = Inputs(spark, sample_dir).courses()
    level_expr = F.when(is_held_out(), "advanced").otherwise(F.col("level"))
    altered_df = courses_df.withColumn("level", level_expr).repartition(3, "title")
    before, after = (
        collect_rows(gaps.suggest_levels(df).courses.drop("known"))
        for df in (courses_df, altered_df)
    )
    assert_same_rows(after, before)


def compute_centroid_similarities(matrix, clusters):
    centroids = np.array(
        [matrix[clusters == cluster].sum(axis=0) for cluster in range(20)]
    )
    return matrix @ centroids.T / np.maximum(np.linalg.norm(centroids, axis=1), 1e-12)


@pytest.fixture(scope="module")
def subjects_dir(tmp_path_factory):
    """Write synthetic courses for eight subjects, prefixing each word with its subject's letter."""
    rng = random.Random(6)
    courses = [
        course(
            index,
            title=None,
            short_description=" ".join(
                f"{subject}word{rng.randrange(12)}" for _ in range(30)
            ),
        )
        for index, subject in enumerate("abcdefgh" * 25)
    ]
    return write_tables(tmp_path_factory.mktemp("subjects"), courses=courses)


def test_topic_model_recovers_subjects(spark, subjects_dir):
    courses = index_by_key(read_table_rows(subjects_dir, "courses"))
    model = TopicModel.fit(Inputs(spark, subjects_dir).features())
    rows = index_by_key(collect_rows(model.course_topics()))
    assert rows.keys() == courses.keys() and model.topics.count() == 20
    assert all(sum(row["mixture"]) == pytest.approx(1) for row in rows.values())
    matches_subject = [
        term[0] == courses[key]["short_description"][0]
        for key, row in rows.items()
        for term in row["topic_terms"]
    ]
    assert np.mean(matches_subject) > 0.7


def make_courses_from_texts(token_lists):
    descriptions = map(" ".join, token_lists)
    return [
        course(n, title=None, short_description=text)
        for n, text in enumerate(descriptions)
    ]


def test_topic_model_recovers_subject_with_only_rare_terms(spark, tmp_path):
    rng = random.Random(7)
    common_docs = [
        [f"{subject}{rng.randrange(5_000)}" for _ in range(80)]
        for subject in "abcd" * 600
    ]
    rare_docs = [[f"rare{rng.randrange(3_000)}" for _ in range(50)] for _ in range(180)]
    data_dir = write_tables(
        tmp_path, courses=make_courses_from_texts(rare_docs + common_docs)
    )
    features = Inputs(spark, data_dir).features()
    terms = collect_rows(features.vocabulary.terms.orderBy(F.desc("df")))
    assert (
        len(terms) > 20_000
        and sum("rare" in row["term"] for row in terms[:10_000]) < 30
    )

    rows = collect_rows(TopicModel.fit(features).course_topics().orderBy("course_id"))
    has_rare_topic = [
        all("rare" in term for term in row["topic_terms"]) for row in rows
    ]
    assert np.mean(has_rare_topic[: len(rare_docs)]) > 0.95 and not any(
        has_rare_topic[len(rare_docs) :]
    )
