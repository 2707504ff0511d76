"""Graph analytics over the stored similar-course links between catalog courses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.functions.labels import LEVELS, level_class
from courseloom.operators.graph import (
    symmetrize_edges,
    connected_components,
    pagerank,
    propagate_labels,
)
from courseloom.operators.joins import skew_join
from courseloom.operators.ranking import add_row_numbers, top_k
from courseloom.serving.browse import newest_first
from courseloom.serving.lookups import DEFAULT_SERVED_ENTRIES, explode_list_entries
from courseloom.serving.paging import DEFAULT_PAGE_SIZE
from courseloom.sources.scratch import materialize


def build_edges(
    lists: DataFrame, courses: DataFrame, limit: int | None = None
) -> DataFrame:
    """Build edges from up to `limit` entries per list, dropping self-loops and unknown courses."""
    column_mapping = {"course_id": "src", "similar_id": "dst"}
    entries = (
        explode_list_entries(lists, limit)
        .withColumnsRenamed(column_mapping)
        .select("src", "dst", "place")
    )
    ids = courses.select("course_id")
    dst_matched = skew_join(
        entries.filter("src != dst"), ids.toDF("dst"), "dst", "left_semi"
    )
    return dst_matched.join(ids.toDF("src"), "src", "left_semi")


def rank_most_recommended(
    lists: DataFrame, courses: DataFrame, k: int = 20
) -> DataFrame:
    """Return the `k` courses per language that appear in the most served lists."""
    in_degrees = (
        build_edges(lists, courses, DEFAULT_SERVED_ENTRIES)
        .groupBy(F.col("dst").alias("course_id"))
        .agg(
            F.count_distinct("src").alias("recommended_by"),
            F.expr("count_if(place = 0) AS first_choice_of"),
        )
        .join(courses.select("course_id", "language"), "course_id")
    )
    return top_k(
        in_degrees, ["language"], [F.desc("recommended_by"), "course_id"], k
    ).select("language", "position", "course_id", "recommended_by", "first_choice_of")


def find_course_components(lists: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the id (smallest course_id) and size of each course's connected component."""
    nodes, edges = _build_graph(lists, courses)
    members = nodes.join(connected_components(edges), "node", "left").selectExpr(
        "course_id", "coalesce(component, node) AS component"
    )
    component_stats = members.groupBy("component").agg(
        F.min("course_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_join(
        members, materialize(component_stats, "components"), "component"
    ).drop("component")


def compute_course_pagerank(lists: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute each course's PageRank and out-degree over the served links."""
    nodes, edges = _build_graph(lists, courses, DEFAULT_SERVED_ENTRIES)
    edges = materialize(edges.distinct(), "edges")
    out_degrees = edges.groupBy(F.col("src").alias("node")).count()
    return (
        nodes.join(pagerank(nodes, edges), "node")
        .join(out_degrees, "node", "left")
        .selectExpr("course_id", "coalesce(count, 0) AS out_links", "rank AS pagerank")
    )


def compute_click_distance(lists: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the hop count and starting course of the shortest path to each course.

    Paths start from the courses on any language's first listing page.
    """
    nodes, edges = _build_graph(
        lists, courses, DEFAULT_SERVED_ENTRIES, carry=["language", "created_at"]
    )
    seeds = top_k(
        nodes.filter("language != ''"), ["language"], newest_first(), DEFAULT_PAGE_SIZE
    )
    seeds = seeds.selectExpr("node", "course_id AS start_id")
    seeds = add_row_numbers(seeds, [], ["start_id"], position="label")
    labelled_nodes = propagate_labels(seeds, edges, F.min)
    distances = skew_join(labelled_nodes, seeds.drop("node"), "label")
    return nodes.join(distances, "node", "left").select("course_id", "hops", "start_id")


def impute_levels_from_neighbours(lists: DataFrame, courses: DataFrame) -> DataFrame:
    """Impute missing course levels with the mode of the neighbours labelled in earlier rounds."""
    nodes, edges = _build_graph(lists, courses, carry=["level"])
    levels = F.lit(list(LEVELS))
    seeds = nodes.withColumn(
        "label", F.array_position(levels, level_class("level")) - 1
    )
    # A deterministic mode breaks ties by taking the lowest value, which is the easiest level.
    labelled_nodes = propagate_labels(
        seeds.filter("label >= 0"),
        symmetrize_edges(edges),
        lambda label: F.mode(label, deterministic=True),
    )
    return nodes.join(labelled_nodes, "node", "left").select(
        "course_id",
        F.get(levels, "label").alias("level"),
        F.col("hops").alias("round_no"),
    )


def _build_graph(
    lists: DataFrame,
    courses: DataFrame,
    limit: int | None = None,
    carry: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the course nodes and their edges (as in `build_edges`), keyed by numeric node ids.

    Numeric ids are a quarter of the size of course ids and can be aggregated without sorting.
    """
    nodes = courses.select(
        "course_id", *carry, F.monotonically_increasing_id().alias("node")
    )
    nodes = materialize(nodes, "nodes")
    dst_nodes = nodes.selectExpr("course_id AS similar_id", "node AS dst")
    dst_matched = skew_join(explode_list_entries(lists, limit), dst_nodes, "similar_id")
    edges = dst_matched.join(nodes.selectExpr("course_id", "node AS src"), "course_id")
    return nodes, edges.select("src", "dst").filter("src != dst")
