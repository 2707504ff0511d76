"""Connected components labelled by minimum node id, for graphs that are nearly star-shaped."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.llm.documents import write_staging_table
from courseloom.operators.graph import symmetrize_edges
from courseloom.operators.joins import skew_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root `node` of the edges (src, dst) to `root`, its component's smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every edge connects a
    leaf to its root. They never increase the edge count and converge in logarithmically many steps.
    Each node's minimum neighbour is aggregated and joined back with a skew join, so high-degree
    nodes do not become a bottleneck.
    """
    for is_large_star in cycle([True, False]):
        oriented_df = edges_df.select(
            F.greatest("src", "dst"), F.least("src", "dst")
        ).toDF("src", "dst")
        edges_df = write_staging_table(
            oriented_df.filter("src != dst").distinct(), "links"
        )
        nodes_df = (
            symmetrize_edges(edges_df)
            .groupBy("src")
            .agg(F.min("dst").alias("least"), F.count("*"))
        )
        if (
            nodes_df.toDF("src", "least", "degree")
            .filter("least < src AND degree > 1")
            .count()
            == 0
        ):
            return edges_df.toDF("node", "root")
        if is_large_star:
            parents_df = nodes_df.select(
                F.col("src").alias("dst"), F.least("src", "least").alias("least")
            )
            edges_df = skew_join(edges_df, parents_df, "dst").select(
                "src", F.col("least").alias("dst")
            )
        else:
            with_min_df = skew_join(
                edges_df,
                edges_df.groupBy("src").agg(F.min("dst").alias("least")),
                "src",
            )
            edges_df = with_min_df.selectExpr(
                "IF(dst = least, src, dst) AS src", "least AS dst"
            )
