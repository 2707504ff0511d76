"""Neighbour lists from precomputed dense embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.operators.dense import TILE_ROWS, find_dense_neighbours
from courseloom.operators.neighbour_lists import Copies
from courseloom.recommend.neighbours import MIN_COSINE, NUM_NEIGHBOURS


def build_embedding_neighbour_lists(
    embeddings: DataFrame,
    k: int = NUM_NEIGHBOURS,
    min_cosine: float = MIN_COSINE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find each finite, non-zero vector's nearest neighbours with the same label and dimension."""
    valid_embeddings = embeddings.filter(
        "label IS NOT NULL"
        " AND forall(embedding, value -> abs(value) < double('inf'))"
        " AND exists(embedding, value -> value != 0)"
    )
    copies = Copies.find(valid_embeddings, "vec_id", ["label", "embedding"], k)
    vectors = copies.groups.selectExpr(
        "node", "concat(size(embedding), ' ', label) AS block", "embedding AS vector"
    )
    edges = find_dense_neighbours(vectors, k, min_cosine, tile_rows=tile_rows)
    lists = copies.lists(edges.unionByName(copies.loops(F.lit(1.0))))
    return lists.select("vec_id", "label", "similar_ids", "scores")
