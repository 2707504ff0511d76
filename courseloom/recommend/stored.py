"""Maintenance of the stored neighbour lists: auditing, rescoring, explaining and refreshing."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.functions.labels import normalize_language
from courseloom.functions.vectors import elementwise_product, dot
from courseloom.operators.graph import symmetrize_edges
from courseloom.operators.joins import attach, skew_join
from courseloom.operators.neighbour_lists import build_neighbour_lists
from courseloom.recommend.neighbours import NUM_NEIGHBOURS, CourseSpace
from courseloom.serving.lookups import explode_list_entries
from courseloom.sources.scratch import materialize

LIST_COLUMNS = ["course_id", "similar_ids", "scores"]


def explode_scored_entries(lists: DataFrame) -> DataFrame:
    """Explode the lists into one row per entry with its `stored_score`, or null if missing."""
    return (
        explode_list_entries(lists)
        .withColumn("stored_score", F.get("scores", "place"))
        .drop("scores")
    )


def rerank_lists(
    lists: DataFrame, min_score: float, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Rebuild lists from symmetrized pairs that meet `min_score`, using each pair's top score."""
    pairs = (
        explode_scored_entries(lists)
        .selectExpr("course_id AS src", "similar_id AS dst", "stored_score AS score")
        .filter(
            (F.col("src") != F.col("dst"))
            & (F.col("score") >= min_score)
            & ~F.isnan("score")
        )
    )
    edges = (
        symmetrize_edges(pairs).groupBy("src", "dst").agg(F.max("score").alias("score"))
    )
    course_ids = lists.select("course_id").union(pairs.select("dst")).distinct()
    return build_neighbour_lists(course_ids, "course_id", edges, k)


def rescore_lists(lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return each entry's stored score and current cosine (null if either vector is missing)."""
    return _join_pair_vectors(explode_scored_entries(lists), vectors, "left").select(
        "course_id",
        (F.col("place") + 1).cast("long").alias("position"),
        "similar_id",
        "stored_score",
        dot(F.col("own"), F.col("other")).alias("cosine"),
    )


def explain_similarities(
    lists: DataFrame, vectors: DataFrame, num_terms: int = 3
) -> DataFrame:
    """Return the terms that contribute most to each stored pair's cosine, skipping self-pairs."""
    pairs = lists.selectExpr(
        "course_id", "explode(array_distinct(similar_ids)) AS similar_id"
    )

    def with_sort_key(entry: Column) -> Column:
        term = entry["key"].alias("term")
        contribution = entry["value"].alias("contribution")
        # Round so that contributions differing only by floating-point noise are treated as ties.
        return F.struct(-F.round(entry["value"], 9), term, contribution)

    products = F.map_entries(elementwise_product(F.col("own"), F.col("other")))
    contributions = F.transform(
        F.filter(products, lambda entry: entry["value"] > 0), with_sort_key
    )
    top_terms = F.posexplode(F.slice(F.sort_array(contributions), 1, num_terms)).alias(
        "place", "share"
    )
    return (
        _join_pair_vectors(pairs.filter("course_id != similar_id"), vectors, "inner")
        .select("course_id", "similar_id", top_terms)
        .selectExpr(
            "course_id",
            "similar_id",
            "place + 1L AS position",
            "share.term",
            "share.contribution",
        )
    )


def _join_pair_vectors(pairs: DataFrame, vectors: DataFrame, how: str) -> DataFrame:
    vectors = materialize(vectors.select("course_id", "vector"), "vectors")
    pairs = attach(pairs, vectors.toDF("course_id", "own"), "course_id", how)
    return attach(pairs, vectors.toDF("similar_id", "other"), "similar_id", how)


def remove_courses_from_lists(lists: DataFrame, removed_ids: DataFrame) -> DataFrame:
    """Drop the lists for `removed_ids` and remove their entries and scores from all other lists.

    Removed entries are not replaced. All other data, including extra columns, is unchanged.
    """
    removed_positions = (
        explode_list_entries(lists)
        .join(removed_ids.toDF("similar_id"), "similar_id", "left_semi")
        .groupBy("course_id")
        .agg(F.collect_set("place").alias("lost"))
    )
    keep_predicate = "(value, place) -> lost IS NULL OR NOT array_contains(lost, place)"
    return (
        lists.join(removed_ids, "course_id", "left_anti")
        .join(removed_positions, "course_id", "left")
        .withColumns(
            {
                name: F.expr(f"filter({name}, {keep_predicate})")
                for name in LIST_COLUMNS[1:]
            }
        )
        .select(*lists.columns)
    )


def refresh_lists(
    lists: DataFrame, courses: DataFrame, space: CourseSpace, last_run: datetime
) -> DataFrame:
    """Return a list for every course in `space`, recomputing only stale or missing lists.

    A list is `kept` if it is well formed and its course and all its neighbours are still in
    `space` and unchanged since `last_run`. All others are `recomputed`.
    """
    eligible_ids = space.copies.members.select("course_id")
    unchanged_courses = courses.filter(F.col("updated_at") < F.lit(last_run))
    unchanged_ids = materialize(
        eligible_ids.join(unchanged_courses, "course_id", "left_semi"), "settled"
    )
    stale_entries = skew_join(
        explode_list_entries(lists),
        unchanged_ids.toDF("similar_id"),
        "similar_id",
        "left_anti",
    )
    reusable_lists = (
        lists.filter("array_size(similar_ids) = array_size(scores)")
        .join(unchanged_ids, "course_id", "left_semi")
        .join(stale_entries, "course_id", "left_anti")
    )
    reusable_lists = materialize(reusable_lists, "kept-lists")
    recomputed_lists = space.lists_of(
        eligible_ids.join(reusable_lists, "course_id", "left_anti")
    )
    columns = ["similar_ids", "scores"]
    return reusable_lists.selectExpr(
        "course_id", "'kept' AS action", *columns
    ).unionByName(
        recomputed_lists.selectExpr("course_id", "'recomputed' AS action", *columns)
    )


def audit_lists(lists: DataFrame, courses: DataFrame) -> DataFrame:
    """Run data quality checks on each neighbour list.

    Counts dangling, self-referencing, duplicate and cross-language entries, and flags orphaned
    lists, mismatched array lengths and unsorted scores.
    """
    languages = courses.select("course_id", normalize_language("language"), F.lit(True))
    match_stats = (
        skew_join(
            explode_list_entries(lists),
            languages.toDF("similar_id", "language", "found"),
            "similar_id",
        )
        .groupBy("course_id")
        .agg(
            F.count("found").alias("found"),
            F.collect_list("language").alias("languages"),
        )
    )
    ids, scores, entry_languages = (
        F.coalesce(name, F.array()) for name in ("similar_ids", "scores", "languages")
    )
    non_null_ids = F.array_compact(ids)
    counts = {
        "entries": F.size(ids),
        "dangling": F.size(ids) - F.zeroifnull("found"),
        "self_references": F.size(ids)
        - F.size(F.array_remove(ids, F.col("course_id"))),
        "repeats": F.size(non_null_ids) - F.size(F.array_distinct(non_null_ids)),
        "other_language": F.size(
            F.filter(entry_languages, lambda lang: lang != F.col("language"))
        ),
    }
    out_of_order_scores = F.filter(
        scores, lambda score, i: ~F.isnan(score) & (score > F.get(scores, i - 1))
    )
    return (
        lists.join(
            languages.toDF("course_id", "language", "stored"), "course_id", "left"
        )
        .join(match_stats, "course_id", "left")
        .select(
            "course_id",
            F.isnull("stored").alias("orphan"),
            *(count.cast("long").alias(name) for name, count in counts.items()),
            (F.size(ids) != F.size(scores)).alias("length_mismatch"),
            (F.size(out_of_order_scores) > 0).alias("unsorted"),
        )
    )
