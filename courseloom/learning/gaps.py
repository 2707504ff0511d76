"""Suggestions for the levels, languages and keywords missing from source data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.analytics.stats import top_keywords, value_counts
from courseloom.catalog import flatten
from courseloom.functions.labels import level_class
from courseloom.functions.text import trim
from courseloom.learning.classifier import Predictions, predict_labels
from courseloom.sources.scratch import materialize_with_metric

NUM_SUGGESTED_KEYWORDS = 3


def suggest_levels(courses: DataFrame) -> Predictions:
    """Predict a normalized level for every course."""
    return predict_labels(courses, F.array_compact(F.array(level_class("level"))))


def suggest_languages(courses: DataFrame, languages: Sequence[str]) -> Predictions:
    """Predict one of `languages` for every course.

    Existing labels are matched ignoring case and surrounding whitespace.
    """
    normalized = F.lower(trim("language"))
    candidates = F.lit(list(languages)).cast("array<string>")
    known_labels = F.slice(
        F.filter(candidates, lambda label: F.lower(label) == normalized), 1, 1
    )
    return predict_labels(courses, known_labels)


def suggest_keywords(
    courses: DataFrame, k: int = NUM_SUGGESTED_KEYWORDS
) -> Predictions:
    """Predict the top `k` keywords for every course from the catalog's most frequent keywords."""
    frequent_keywords = top_keywords(value_counts(flatten(courses))).selectExpr(
        "value AS label"
    )
    labels, names = materialize_with_metric(
        frequent_keywords, "labels", F.collect_list("label")
    )
    candidates = F.lit(sorted(names)).cast("array<string>")
    known_labels = F.array_intersect(candidates, F.coalesce("keywords", F.array()))
    return predict_labels(courses, known_labels, k, labels)
