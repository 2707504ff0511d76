"""Recommendations from random-projection LSH, comparing only the first courses in each bucket.

The bucket cap bounds the number of pairwise comparisons regardless of catalog size, at the cost of
coverage. A unit vector's projection lies between -1 and 1, so any bucket length above 1 yields only
buckets -1 and 0. This job is kept as a baseline; the served lists come from `CourseSpace`.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.functions.vectors import round_score, explode_vector, total
from courseloom.operators.graph import symmetrize_edges
from courseloom.operators.joins import skew_join, tiled_join
from courseloom.operators.neighbour_lists import build_neighbour_lists
from courseloom.operators.ranking import top_k
from courseloom.recommend.features import NUM_HASH_FEATURES
from courseloom.recommend.neighbours import (
    MIN_COSINE,
    NUM_NEIGHBOURS,
    STRICT_MIN_COSINE,
)
from courseloom.sources.scratch import materialize

_BUCKET_KEY = ["language", "bucket"]
_COURSE_TABLE_KEY = ["course_id", "table_no"]


@dataclass(frozen=True)
class CappedSearchConfig:
    """Capped search settings. Hash tables share buckets, and a course has one row per table."""

    bucket_length: float = 3.0
    hash_tables: int = 2
    bucket_cap: int = 200
    min_cosine: float = MIN_COSINE
    candidate_cap: int = 80
    k: int = NUM_NEIGHBOURS
    seed: int = 42

    def __post_init__(self):
        for name, value in vars(self).items():
            if name != "seed" and value <= 0:
                raise ValueError(f"{name} must be positive, not {value}.")


CONSERVATIVE_SEARCH_CONFIG = CappedSearchConfig(
    bucket_length=4.0,
    hash_tables=1,
    bucket_cap=120,
    min_cosine=STRICT_MIN_COSINE,
    candidate_cap=50,
)


def assign_buckets(vectors: DataFrame, config: CappedSearchConfig) -> DataFrame:
    """Return the bucket, bucket size and within-cap flag (`kept`) per course and hash table."""
    assignments = materialize(
        _project_to_buckets(vectors, config).drop("vector"), "buckets"
    )
    sizes = assignments.groupBy(*_BUCKET_KEY).agg(F.count("*").alias("bucket_rows"))
    cutoffs = (
        top_k(assignments, _BUCKET_KEY, _COURSE_TABLE_KEY, config.bucket_cap)
        .groupBy(*_BUCKET_KEY)
        .agg(F.max(F.struct(*_COURSE_TABLE_KEY)).alias("last_kept"))
    )
    buckets = materialize(sizes.join(cutoffs, _BUCKET_KEY), "bucket-sizes")
    within_cap = F.struct(*_COURSE_TABLE_KEY) <= F.col("last_kept")
    return (
        skew_join(assignments, buckets, _BUCKET_KEY)
        .withColumn("kept", within_cap)
        .drop("last_kept")
    )


def _project_to_buckets(vectors: DataFrame, config: CappedSearchConfig) -> DataFrame:
    products = F.zip_with(
        "vector.terms",
        "vector.weights",
        lambda term, weight: weight * _projection_coefficient(term, config.seed),
    )
    return (
        vectors.select("course_id", "language", "vector")
        .withColumn(
            "table_no", F.expr(f"explode(sequence(0L, {config.hash_tables - 1}))")
        )
        .withColumn("bucket", F.floor(total(products) / config.bucket_length))
    )


def _projection_coefficient(term: Column, seed: int) -> Column:
    """Compute the term's coordinate in the hash table's random unit vector, which is never stored.

    Two hashes of the term's feature index give a standard normal sample (Box-Muller). A vector of
    NUM_HASH_FEATURES samples has norm sqrt(NUM_HASH_FEATURES) to within a fraction of a percent.
    """
    feature_index = F.pmod(F.xxhash64(term), NUM_HASH_FEATURES)
    u1, u2 = (
        (
            F.pmod(F.xxhash64(feature_index, "table_no", F.lit(seed), F.lit(i)), 2**52)
            + 0.5
        )
        / 2**52
        for i in range(2)
    )
    return F.sqrt(-2 * F.log(u1) / NUM_HASH_FEATURES) * F.cos(2 * math.pi * u2)


def build_capped_neighbour_lists(
    vectors: DataFrame, config: CappedSearchConfig
) -> DataFrame:
    """Return each course's neighbour list, bucket in the first hash table and `compared` flag.

    `vectors` is read twice, so it should be materialized. Each task emits at most `bucket_cap`
    vectors per bucket.
    """
    assignments = assign_buckets(vectors, config)
    course_buckets = assignments.groupBy("course_id", "language").agg(
        F.min_by("bucket", "table_no").alias("bucket"),
        F.bool_or("kept").alias("compared"),
    )
    candidates = top_k(
        _project_to_buckets(vectors, config),
        _BUCKET_KEY,
        _COURSE_TABLE_KEY,
        config.bucket_cap,
    )
    pairs = _score_candidate_pairs(candidates).filter(
        F.col("score") >= config.min_cosine
    )
    return build_neighbour_lists(
        course_buckets,
        "course_id",
        symmetrize_edges(pairs),
        min(config.k, config.candidate_cap),
    )


def _score_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Score course pairs that share a bucket and a term, deduplicating pairs across buckets."""
    courses = candidates.dropDuplicates(["course_id", "bucket"])
    weights = materialize(
        courses.select(*_BUCKET_KEY, "course_id", explode_vector()), "kept-weights"
    )
    left = weights.withColumnRenamed("course_id", "src")
    right = weights.withColumnsRenamed({"course_id": "dst", "weight": "dst_weight"})
    return (
        tiled_join(left, right, [*_BUCKET_KEY, "term"], spread_by=["src"])
        .filter("src < dst")
        .groupBy("src", "dst", "bucket")
        .agg(round_score(F.expr("sum(weight * dst_weight)")).alias("score"))
        .groupBy("src", "dst")
        .agg(F.max("score").alias("score"))
    )
