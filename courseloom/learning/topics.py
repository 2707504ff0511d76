"""Clustering and topic modelling of course text, giving source-independent categories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.functions.vectors import explode_vector
from courseloom.learning.lda import fit_lda
from courseloom.operators.joins import BLOCK_COL, skew_join_in_blocks
from courseloom.operators.kmeans import spherical_kmeans
from courseloom.operators.ranking import top_k
from courseloom.recommend.features import Features
from courseloom.sources.scratch import materialize

NUM_TOPICS = 20
NUM_TOP_TERMS = 10


def cluster_texts(vectors: DataFrame, k: int = NUM_TOPICS) -> DataFrame:
    """Return each course's cluster, cluster size and cosine similarity to the centroid."""
    vectors = materialize(vectors.select("course_id", "vector"), "vectors")
    clusters = materialize(spherical_kmeans(vectors, "course_id", k), "clusters")
    members = materialize(vectors.join(clusters, "course_id"), "cluster-members")
    weights = members.select("course_id", "cluster_no", explode_vector())
    centroids = weights.groupBy("cluster_no", "term").agg(
        F.sum("weight").alias("centre")
    )
    centroids = materialize(centroids, "centres")
    norms = centroids.groupBy("cluster_no").agg(
        F.expr("sqrt(sum(centre * centre)) AS length")
    )
    cluster_sizes = clusters.groupBy("cluster_no").agg(
        F.count("*").alias("cluster_size")
    )
    # Sizes and norms are safe to broadcast: there is only one row per cluster.
    return (
        skew_join_in_blocks(weights, centroids, ["term", "cluster_no"], "course_id")
        .groupBy("course_id", "cluster_no", BLOCK_COL)
        .agg(F.expr("sum(weight * centre) AS dot"))
        .join(F.broadcast(cluster_sizes.join(norms, "cluster_no")), "cluster_no")
        .selectExpr(
            "course_id",
            "cluster_no",
            "cluster_size",
            "coalesce(try_divide(dot, length), 0) AS closeness",
        )
    )


@dataclass(frozen=True)
class TopicModel:
    """A fitted model with each topic's top terms and weights, and each course's topic mixture."""

    topics: DataFrame
    mixtures: DataFrame

    @classmethod
    def fit(
        cls, features: Features, k: int = NUM_TOPICS, seed: int = 42
    ) -> "TopicModel":
        """Fit latent Dirichlet allocation on all terms of all courses in `features.vectors`."""
        weights, mixtures = fit_lda(
            features.vectors, features.vocabulary.terms.count(), k, seed
        )
        topic_terms = weights.selectExpr(
            "term", "posexplode(weights) AS (topic_no, weight)"
        )
        topics = (
            top_k(topic_terms, ["topic_no"], [F.desc("weight"), "term"], NUM_TOP_TERMS)
            .groupBy(F.col("topic_no").cast("long").alias("topic_no"))
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(position, term, weight))) AS leading"
                )
            )
            .selectExpr(
                "topic_no", "leading.term AS terms", "leading.weight AS weights"
            )
        )
        return cls(topics, mixtures)

    def course_topics(self) -> DataFrame:
        """Return each course's mixture and its dominant topic's number, proportion and terms."""
        dominant_topics = self.mixtures.selectExpr(
            "*",
            "array_max(mixture) AS topic_share",
            "array_position(mixture, array_max(mixture)) - 1 AS topic_no",
        )
        # Safe to broadcast: there is only one row per topic.
        return dominant_topics.join(F.broadcast(self.topics), "topic_no").selectExpr(
            "course_id", "topic_no", "topic_share", "terms AS topic_terms", "mixture"
        )
