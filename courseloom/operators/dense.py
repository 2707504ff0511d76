"""Approximate nearest neighbour search over dense vectors.

Random-hyperplane LSH (Charikar, 2002) splits each block into buckets of about one tile. Vectors are
compared by matrix multiplication within each tile, which emits only the top k matches per vector.
The number of hash tables is chosen so that expected recall meets the target. It is estimated from
the cosine similarities of the exact neighbours of a fixed-size sample, found by an initial
brute-force search. A block that fits in one tile needs no hyperplanes and only one table.
"""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.functions.vectors import ROUNDING_TOLERANCE, round_score
from courseloom.operators.joins import assign_tiles, skew_join
from courseloom.operators.ranking import top_k
from courseloom.operators.shipping import register_pickle_by_value
from courseloom.operators.sizing import repartition_for_compute
from courseloom.sources.scratch import materialize, materialize_with_metric

register_pickle_by_value(__name__)

TILE_ROWS = 2_500
RECALL_SAMPLE_SIZE = 400
TABLES_PER_PASS = 8


def find_dense_neighbours(
    vectors: DataFrame,
    k: int,
    threshold: float,
    recall: float = 0.93,
    tile_rows: int = TILE_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Return up to `k` edges (src, dst, score) per `node` to the nearest `vector`s in its `block`.

    Scores are exact cosine similarities of at least `threshold`. The expected fraction of true
    nearest neighbours found is at least `recall`.
    """
    bits = F.greatest(F.ceil(F.log2(F.col("count") / tile_rows)), F.lit(0)).alias(
        "bits"
    )
    bits_per_block = vectors.groupBy("block").count().select("block", bits)
    vectors = skew_join(vectors, bits_per_block, "block")
    vectors, max_bits = materialize_with_metric(vectors, "vectors", F.max("bits"))
    vectors = vectors.select("node", "block", "bits", "vector")

    def select_top_edges(edges: DataFrame) -> DataFrame:
        deduplicated = edges.groupBy("src", "dst").agg(F.max("score").alias("score"))
        ranked = top_k(deduplicated, ["src"], [F.desc("score"), "dst"], k)
        return materialize(ranked.drop("position"), "best")

    def search(queries: DataFrame, targets: DataFrame) -> DataFrame:
        return _score_candidates(queries, targets, k, threshold, tile_rows)

    unhashed = vectors.selectExpr("*", "0 AS table", "0L AS bucket")
    small_blocks = unhashed.where("bits = 0")
    large_blocks = unhashed.where("bits > 0")
    top_edges = select_top_edges(search(small_blocks, small_blocks))
    if not max_bits:
        return top_edges
    sample = materialize(
        large_blocks.orderBy(F.xxhash64("vector")).limit(RECALL_SAMPLE_SIZE), "audited"
    )
    exact_edges = select_top_edges(search(sample, large_blocks)).join(
        sample.selectExpr("node AS src", "bits"), "src"
    )
    # Include the worst-case neighbour in case the sample has no neighbours.
    neighbours = [*exact_edges.select("score", "bits").collect(), (threshold, max_bits)]
    num_tables = estimate_num_hash_tables(neighbours, recall)
    for start in range(0, num_tables, TABLES_PER_PASS):
        table_ids = range(num_tables)[start : start + TABLES_PER_PASS]
        hashed = _assign_lsh_buckets(vectors.where("bits > 0"), table_ids, seed)
        top_edges = select_top_edges(top_edges.unionByName(search(hashed, hashed)))
    return top_edges


def estimate_num_hash_tables(neighbours: list[tuple[float, int]], recall: float) -> int:
    """Estimate the minimum table count to reach `recall`, given (cosine, hyperplane count) pairs."""
    cosines, num_planes = np.array(neighbours, float).T
    miss_probability = 1 - (1 - np.arccos(np.minimum(cosines, 1)) / np.pi) ** num_planes
    return next(
        num_tables
        for num_tables in count(1)
        if np.mean(miss_probability**num_tables) <= 1 - recall
    )


def _assign_lsh_buckets(vectors: DataFrame, table_ids: range, seed: int) -> DataFrame:
    """Return one row per vector and hash table, with the vector's LSH `bucket` in that table."""

    @F.pandas_udf("array<long>")
    def compute_buckets(batch: pd.Series, bits: pd.Series) -> pd.Series:
        result = np.zeros((len(batch), len(table_ids)), dtype=np.int64)
        for (dim, num_planes), row_indices in batch.groupby(
            [batch.map(len), bits]
        ).indices.items():
            matrix = np.stack(batch.iloc[row_indices])
            for column, table_id in enumerate(table_ids):
                normals = np.random.default_rng([seed, table_id]).normal(
                    size=(dim, num_planes)
                )
                result[row_indices, column] = (matrix @ normals > 0) @ (
                    1 << np.arange(num_planes)
                )
        return pd.Series(list(result))

    hashed = materialize(
        vectors.withColumn("buckets", compute_buckets("vector", "bits")), "hashed"
    )
    return hashed.select(
        *vectors.columns, F.posexplode("buckets").alias("table", "bucket")
    )


def _score_candidates(
    queries: DataFrame, targets: DataFrame, k: int, threshold: float, tile_rows: int
) -> DataFrame:
    bucket_keys = ["block", "table", "bucket"]
    queries, targets, tile_keys = assign_tiles(queries, targets, bucket_keys, tile_rows)
    # Re-alias the columns to avoid ambiguous references in this self-cogroup.
    targets = targets.toDF(*targets.columns)
    query_tiles, target_tiles = (
        repartition_for_compute(df, *tile_keys).groupBy(*tile_keys)
        for df in (queries, targets)
    )
    return (
        query_tiles.cogroup(target_tiles)
        .applyInPandas(
            lambda left, right: _top_k_in_tile(
                left, right, k, threshold - ROUNDING_TOLERANCE
            ),
            "src long, dst long, score double",
        )
        .withColumn("score", round_score("score"))
        .where(F.col("score") >= threshold)
    )


def _top_k_in_tile(
    queries: pd.DataFrame, targets: pd.DataFrame, k: int, min_score: float
) -> pd.DataFrame:
    src = queries["node"].to_numpy()
    dst = targets["node"].to_numpy()
    if not len(src) or not len(dst):
        return pd.DataFrame({"src": src[:0], "dst": dst[:0], "score": np.empty(0)})
    cosines = _to_normalized_matrix(queries) @ _to_normalized_matrix(targets).T
    cosines[src[:, None] == dst] = -np.inf
    top_indices = np.argpartition(cosines, -min(k, len(dst)), axis=1)[:, -k:]
    scores = np.take_along_axis(cosines, top_indices, axis=1)
    rows, cols = np.nonzero(scores >= min_score)
    return pd.DataFrame(
        {
            "src": src[rows],
            "dst": dst[top_indices[rows, cols]],
            "score": scores[rows, cols],
        }
    )


def _to_normalized_matrix(pdf: pd.DataFrame) -> np.ndarray:
    matrix = np.stack(pdf["vector"]).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
