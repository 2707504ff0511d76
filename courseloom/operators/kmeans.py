"""Spherical k-means for sparse unit vectors, with centroids over the full vocabulary.

Seeds are selected by hash and sums use fixed-point arithmetic, so the clusters do not depend on
row order or partitioning, as they would with MLlib's sampled seeds.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.operators.segments import segment_sums
from courseloom.operators.shipping import register_pickle_by_value
from courseloom.operators.term_blocks import TERM_SUMS_SCHEMA, TermBlock, TermBlocks

register_pickle_by_value(__name__)

MAX_ITERATIONS = 20

# Stop when the relative gain in mean cosine similarity to the centroids falls below this value.
CONVERGENCE_TOLERANCE = 0.01

_FIXED_POINT_SCALE = 1 << 16


def spherical_kmeans(vectors: DataFrame, id_column: str, k: int) -> DataFrame:
    """Assign each id's `vector` a `cluster_no` from 0 to k - 1. Equal vectors share a cluster."""
    points = vectors.selectExpr(
        id_column,
        "vector.terms",
        f"transform(vector.weights, weight -> rint(weight * {_FIXED_POINT_SCALE})) AS values",
    )
    vector_hash = F.expr(
        "xxhash64(filter(arrays_zip(terms, values), entry -> entry.values > 0))"
    )
    blocks = TermBlocks.deal(points.withColumn("lot", vector_hash), id_column, k)

    seed_hashes = blocks.texts.select("lot").distinct().orderBy("lot").limit(k)
    seeds = (
        blocks.texts.join(F.broadcast(seed_hashes), "lot")
        .dropDuplicates(["lot"])
        .orderBy("lot")
    )
    entries = [
        entry
        for seed, one_hot in zip(seeds.take(k), np.eye(k))
        for entry in zip(seed.terms, np.outer(seed["values"], one_hot).tolist())
    ]
    term_sums = vectors.sparkSession.createDataFrame(entries, TERM_SUMS_SCHEMA)
    prev_objective = 0
    for _ in range(MAX_ITERATIONS + 1):
        centroids, squared_lengths = blocks.add_up(term_sums, power=2)
        lengths = np.maximum(np.sqrt(squared_lengths), 1)
        if lengths.sum() < (1 + CONVERGENCE_TOLERANCE) * prev_objective:
            break
        term_sums = blocks.sums_by_term(
            centroids, partial(_compute_centroid_contributions, lengths)
        )
        prev_objective = lengths.sum()
    schema = f"{id_column} {dict(points.dtypes)[id_column]}, cluster_no long"
    return blocks.apply(centroids, partial(_assign_clusters, lengths), schema)


def _compute_centroid_contributions(
    lengths: np.ndarray, block: TermBlock
) -> np.ndarray:
    clusters = np.repeat(_find_nearest_centroids(lengths, block), np.diff(block.bounds))
    return np.eye(len(lengths))[clusters] * block.values[:, None]


def _assign_clusters(lengths: np.ndarray, block: TermBlock) -> pa.Table:
    return block.texts.select([0]).append_column(
        "cluster_no", [_find_nearest_centroids(lengths, block)]
    )


def _find_nearest_centroids(lengths: np.ndarray, block: TermBlock) -> np.ndarray:
    """Return each point's nearest centroid, or one chosen by hash if none shares a term with it."""
    scores = segment_sums(block.model * block.values[:, None], block.bounds) / lengths
    fallback_clusters = block.texts["lot"].to_numpy() % len(lengths)
    return np.where(scores.max(axis=1) > 0, scores.argmax(axis=1), fallback_clusters)
