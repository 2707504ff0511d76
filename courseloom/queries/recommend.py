"""Queries that compute, validate and analyse the similar-course recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from courseloom.plans import recommendations
from courseloom.queries.inputs import LAST_RECOMMENDATION_RUN, Inputs
from courseloom.recommend import corpus, evaluation, neighbours, network, stored
from courseloom.recommend.embeddings import build_embedding_neighbour_lists
from courseloom.recommend.features import NUM_HASH_FEATURES, Features
from courseloom.recommend.neighbours import MIN_COSINE, STRICT_MIN_COSINE, CourseSpace
from courseloom.recommend.projection import (
    CONSERVATIVE_SEARCH_CONFIG,
    CappedSearchConfig,
    assign_buckets,
    build_capped_neighbour_lists,
)
from courseloom.sources.scratch import materialize
from courseloom.sources.store import create_scratch_store


def similarity_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language and comparison text of each course that meets the minimum text length."""
    return corpus.build_comparison_corpus(Inputs(spark, data_dir).courses())


def dedupe_corpus_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison corpus deduplicated by `external_id`."""
    courses = Inputs(spark, data_dir).courses()
    texts = corpus.build_comparison_corpus(courses, carry=["external_id", "course_id"])
    return corpus.deduplicate_by_id(texts, "external_id")


def sample_corpus(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    """Return a reproducible random sample of the comparison corpus for trial runs."""
    return corpus.sample(similarity_corpus(spark, data_dir), size)


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length quantiles per language, for tuning the minimum length."""
    return corpus.profile_text_lengths(Inputs(spark, data_dir).courses())


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus term with its counts and inverse document frequency."""
    vocabulary = Inputs(spark, data_dir).features().vocabulary
    return vocabulary.terms.withColumn("idf", vocabulary.idf())


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return L2-normalised TF-IDF weights for each course in the comparison corpus."""
    weights = Inputs(spark, data_dir).features().weights()
    return weights.select("course_id", "term", "language", "tf", "weight")


def hashed_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TF-IDF weights using feature hashing (262,144 slots), which needs no vocabulary."""
    inputs = Inputs(spark, data_dir)
    features = Features.of_catalog(
        inputs.courses(), inputs.table("stop_words"), NUM_HASH_FEATURES
    )
    return features.weights().selectExpr("course_id", "term AS slot", "tf", "weight")


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's random-projection buckets and whether it is within the bucket size cap."""
    buckets = assign_buckets(
        Inputs(spark, data_dir).features().vectors, CappedSearchConfig()
    )
    return buckets.select(
        "course_id", "table_no", "language", "bucket", "bucket_rows", "kept"
    )


def similar_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each course's five most similar courses in the same language."""
    inputs = Inputs(spark, data_dir)
    stop_words = inputs.table("stop_words")
    return recommendations.recommend(
        create_scratch_store(spark), inputs.courses(), stop_words
    )


def recommendation_recall(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Measure the recommendation job's recall against exact nearest neighbours, per language."""
    inputs = Inputs(spark, data_dir)
    stop_words = inputs.table("stop_words")
    return recommendations.measure_recall(
        inputs.store(location), inputs.courses(), stop_words
    )


def similar_courses_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write neighbour lists using capped search, trading coverage for bounded pairwise comparisons."""
    inputs = Inputs(spark, data_dir)
    stop_words = inputs.table("stop_words")
    return recommendations.recommend_capped(
        create_scratch_store(spark), inputs.courses(), stop_words
    )


def similar_courses_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's exact top five neighbours at the strict threshold, as ground truth."""
    vectors = Inputs(spark, data_dir).features().vectors
    return (
        CourseSpace.build(vectors, STRICT_MIN_COSINE).lists(exact=True).drop("language")
    )


def similar_pairs_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all same-language course pairs that meet the minimum cosine similarity."""
    return CourseSpace.build(
        Inputs(spark, data_dir).features().vectors, MIN_COSINE
    ).pairs()


def cross_source_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each course's nearest same-language neighbour from a different source."""
    inputs = Inputs(spark, data_dir)
    return neighbours.find_cross_source_matches(
        inputs.features().vectors, inputs.courses()
    )


def relisted_course_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate listings across links and sources so each course can be shown once."""
    inputs = Inputs(spark, data_dir)
    return neighbours.find_near_duplicate_groups(
        inputs.features().vectors, inputs.courses()
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run neighbour search on precomputed embeddings, using their label in place of language."""
    return build_embedding_neighbour_lists(Inputs(spark, data_dir).table("embeddings"))


def rerank_stored_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bidirectional lists from stored pairs at the strict threshold, without reading text."""
    store = create_scratch_store(spark, neighbours=Inputs(spark, data_dir).lists())
    return recommendations.rerank_neighbours(store)


def refresh_changed_neighbours(
    spark: SparkSession, data_dir: str, last_run: datetime = LAST_RECOMMENDATION_RUN
) -> DataFrame:
    """Update the neighbour table incrementally, recomputing only missing or stale lists."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark, neighbours=inputs.lists())
    stop_words = inputs.table("stop_words")
    return recommendations.refresh_neighbours(
        store, inputs.courses(), stop_words, last_run
    )


def rescore_stored_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each stored recommendation on the current course text to measure drift."""
    inputs = Inputs(spark, data_dir)
    return stored.rescore_lists(inputs.lists(), inputs.features().vectors)


def explain_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each stored recommendation with its three highest-weighted shared terms."""
    inputs = Inputs(spark, data_dir)
    return stored.explain_similarities(inputs.lists(), inputs.features().vectors)


def neighbour_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored neighbour list against the catalog and the list invariants."""
    inputs = Inputs(spark, data_dir)
    return stored.audit_lists(inputs.lists(), inputs.courses())


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report course drop-off at each job stage and recommendation coverage, per language."""
    inputs = Inputs(spark, data_dir)
    return evaluation.coverage(
        inputs.courses(), inputs.lists(), inputs.table("stop_words")
    )


def stored_neighbour_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of the served lists against exact nearest neighbours, per language."""
    inputs = Inputs(spark, data_dir)
    ground_truth = CourseSpace.build(
        inputs.features().vectors, STRICT_MIN_COSINE
    ).lists(exact=True)
    return evaluation.recall(ground_truth, inputs.lists())


def capped_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of capped search against exact nearest neighbours, per language."""
    vectors = materialize(Inputs(spark, data_dir).features().vectors, "vectors")
    ground_truth = CourseSpace.build(
        vectors, CONSERVATIVE_SEARCH_CONFIG.min_cosine
    ).lists(exact=True)
    return evaluation.recall(
        ground_truth, build_capped_neighbour_lists(vectors, CONSERVATIVE_SEARCH_CONFIG)
    )


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the cosine threshold affects the similar pair count and course coverage."""
    return evaluation.threshold_sweep(Inputs(spark, data_dir).features().vectors)


def most_recommended_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently recommended courses per language in the stored lists."""
    inputs = Inputs(spark, data_dir)
    return network.rank_most_recommended(inputs.lists(), inputs.courses())


def neighbour_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the recommendation graph."""
    inputs = Inputs(spark, data_dir)
    return network.find_course_components(inputs.lists(), inputs.courses())


def neighbour_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank courses by PageRank over the recommendation graph."""
    inputs = Inputs(spark, data_dir)
    return network.compute_course_pagerank(inputs.lists(), inputs.courses())


def neighbour_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's click distance from the first listing pages via similar-course links."""
    inputs = Inputs(spark, data_dir)
    return network.compute_click_distance(inputs.lists(), inputs.courses())


def propagate_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing course levels from neighbours in the recommendation graph."""
    inputs = Inputs(spark, data_dir)
    return network.impute_levels_from_neighbours(inputs.lists(), inputs.courses())
