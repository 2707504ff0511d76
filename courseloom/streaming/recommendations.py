"""Streaming recommendations of catalog courses for each incoming submission."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courseloom.operators.cosine import CosineIndex
from courseloom.recommend.corpus import build_comparison_corpus
from courseloom.recommend.features import Features, Vocabulary, count_terms
from courseloom.recommend.neighbours import (
    MIN_COSINE,
    CourseSpace,
    find_neighbours_for_new_texts,
)
from courseloom.sources.store import Draft, Store
from courseloom.sources.tables import create_single_row_df
from courseloom.streaming.imports import filter_valid_submissions
from courseloom.streaming.runner import start

SUBMISSION_NEIGHBOURS_TABLE = "submission_neighbours"

_MODEL_COMMIT_ID = "text-model"
_TERMS = "model_terms"
_SIZE = "model_size"
_VECTORS = "model_vectors"


def start_submission_neighbours(
    store: Store,
    submissions: DataFrame,
    courses: DataFrame,
    stop_words: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the nearest neighbours in `courses` for each valid submission with enough text.

    The term weights and index are fitted on the first run and persisted in the store, so scores
    are identical after a restart. Each run materializes the index in a scratch table shared by all
    micro-batches, so the stream must terminate within the caller's `scratch_scope`, if any.
    """
    if not store.has_version(_MODEL_COMMIT_ID):
        _fit_model(store, courses, stop_words)
    vocabulary = Vocabulary(store.read(_TERMS), store.read(_SIZE).first().corpus_size)
    index = CosineIndex(store.read(_VECTORS), MIN_COSINE, "language").prepared()

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        corpus = batch_df.withColumnRenamed("submission_id", "course_id")
        neighbours = find_neighbours_for_new_texts(
            vocabulary.weigh(count_terms(corpus, stop_words)), index
        )
        draft.append(
            SUBMISSION_NEIGHBOURS_TABLE,
            neighbours.withColumnRenamed("course_id", "submission_id"),
        )

    texts = build_comparison_corpus(
        filter_valid_submissions(submissions), carry=["submission_id"]
    )
    return start(texts, store, "submission-neighbours", write_batch, trigger_interval)


def _fit_model(store: Store, courses: DataFrame, stop_words: DataFrame) -> None:
    features = Features.of_catalog(courses, stop_words)
    index = CourseSpace.build(
        features.vectors, MIN_COSINE, open_to_new_texts=True
    ).index
    with store.commit(_MODEL_COMMIT_ID) as draft:
        draft.replace(
            _SIZE,
            create_single_row_df(
                store.spark, corpus_size=features.vocabulary.corpus_size
            ),
        )
        draft.replace(_TERMS, features.vocabulary.terms)
        draft.replace(_VECTORS, index.vectors)


def read_submission_neighbours(store: Store) -> DataFrame:
    """Read the neighbour lists written by `start_submission_neighbours`."""
    return store.read(SUBMISSION_NEIGHBOURS_TABLE)
