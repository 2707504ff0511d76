"""Latent Dirichlet allocation, fitted by smoothed expectation maximisation (Asuncion et al., 2009).

Training is full-batch, using every term and document in each pass. Each block of documents infers
its topic mixtures from the current topic-term counts and returns updated counts.
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.operators.segments import segment_sums
from courseloom.operators.shipping import register_pickle_by_value
from courseloom.operators.term_blocks import (
    TERM_SUMS_SCHEMA,
    TermBlock,
    TermBlocks,
    matrix_to_list_array,
)

register_pickle_by_value(__name__)

NUM_PASSES = 10
INFERENCE_STEPS = 15
DOC_TOPIC_PRIOR = 0.05
TOPIC_TERM_PRIOR = 0.01

# Candidates sampled per topic. Each topic is seeded with one document, chosen from the whole
# sample to be dissimilar to the other seeds.
CANDIDATES_PER_SEED = 10


def fit_lda(
    vectors: DataFrame, vocab_size: int, k: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit k topics and return the topic `weights` per `term` and the `mixture` per `course_id`.

    `vectors` is `Features.vectors`, built over a vocabulary of `vocab_size` terms.
    """
    docs = vectors.selectExpr("course_id", "vector.*", "tfs AS values")
    blocks = TermBlocks.deal(docs, "course_id", k)
    new_counts = _init_topic_counts(blocks.texts, k, seed)
    blocks = replace(blocks, texts=blocks.texts.drop("weights"))
    for _ in range(NUM_PASSES + 1):
        counts, topic_totals = blocks.add_up(new_counts, power=1)
        sizes = (topic_totals + TOPIC_TERM_PRIOR * vocab_size).tolist()
        new_counts = blocks.sums_by_term(counts, partial(_infer_topic_counts, sizes))

    weights = F.zip_with(
        "sums", F.lit(sizes), lambda count, size: (count + TOPIC_TERM_PRIOR) / size
    )
    schema = "course_id string, mixture array<double>"
    mixtures = blocks.apply(counts, partial(_infer_topic_mixtures, sizes), schema)
    return counts.select("term", weights.alias("weights")), mixtures


def _init_topic_counts(docs: DataFrame, k: int, seed: int) -> DataFrame:
    """Initialize the topic-term counts from k seed documents, one per topic."""
    candidates = docs.orderBy(F.xxhash64("course_id", F.lit(seed))).take(
        CANDIDATES_PER_SEED * k
    )
    vectors = [dict(zip(row.terms, row.weights)) for row in candidates]
    similarity, rows = np.zeros(len(candidates)), []
    for topic_one_hot in np.eye(k)[: len(candidates)]:
        seed_idx = similarity.argmin()
        seed_vec = vectors[seed_idx]
        similarity += [
            sum(seed_vec.get(term, 0) * vec[term] for term in vec) for vec in vectors
        ]
        similarity[seed_idx] = np.inf
        rows += zip(
            seed_vec, np.outer(candidates[seed_idx]["values"], topic_one_hot).tolist()
        )
    return docs.sparkSession.createDataFrame(rows, TERM_SUMS_SCHEMA)


def _infer_topic_counts(sizes: list[float], block: TermBlock) -> np.ndarray:
    return _infer(sizes, block)[1]


def _infer_topic_mixtures(sizes: list[float], block: TermBlock) -> pa.Table:
    mixtures = matrix_to_list_array(_infer(sizes, block)[0])
    return pa.table({"course_id": block.texts["course_id"], "mixture": mixtures})


def _infer(sizes: list[float], block: TermBlock) -> tuple[np.ndarray, np.ndarray]:
    """Infer each document's topic mixture and each document-term pair's expected topic counts.

    `sizes` holds the smoothed total token count of each topic.
    """
    likelihoods = (block.model + TOPIC_TERM_PRIOR) / sizes
    mixtures = np.ones((block.texts.num_rows, len(sizes)))
    for _ in range(INFERENCE_STEPS):
        expected_counts = np.repeat(mixtures, np.diff(block.bounds), axis=0)
        expected_counts *= likelihoods
        expected_counts *= (block.values / expected_counts.sum(axis=1))[:, None]
        mixtures = segment_sums(expected_counts, block.bounds) + DOC_TOPIC_PRIOR
    return mixtures / mixtures.sum(axis=1, keepdims=True), expected_counts
