"""Lookups for course details and stored recommendations.

Featured courses appear in many requests and recommendation lists, which skews the join keys. Plain
joins are used so that adaptive query execution can split the skewed partitions, and only ids are
carried until the final join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courseloom.functions.requests import is_course_id, whole_number
from courseloom.operators.joins import attach
from courseloom.serving.view import PUBLIC_COLUMNS, to_display_view, to_public_view

DEFAULT_SERVED_ENTRIES = 10
MAX_SERVED_ENTRIES = 50


def explode_list_entries(
    neighbour_lists: DataFrame, limit: Column | int | None = None
) -> DataFrame:
    """Explode up to `limit` entries of similar_ids into `similar_id` and a zero-based `place`."""
    entries = "similar_ids" if limit is None else F.slice("similar_ids", 1, limit)
    exploded = neighbour_lists.select(
        "*", F.posexplode(entries).alias("place", "similar_id")
    )
    return exploded.drop("similar_ids")


def get_course_details(requests: DataFrame, courses: DataFrame) -> DataFrame:
    """Return each detail request's status (invalid, not_found or found) and course, if any."""
    requested_id = F.col("course_id")
    detail_requests = (
        requests.filter("route = 'detail'")
        .select(
            "request_id",
            F.when(is_course_id(requested_id), F.lower(requested_id)).alias(
                "wanted_id"
            ),
        )
        .distinct()
    )
    view = to_public_view(courses).withColumn("wanted_id", F.col("course_id"))
    status = (
        F.when(F.isnull("wanted_id"), "invalid")
        .when(F.isnull("course_id"), "not_found")
        .otherwise("found")
    )
    return attach(detail_requests, view, "wanted_id", "left").select(
        "request_id", status.alias("status"), *PUBLIC_COLUMNS
    )


def get_served_neighbours(
    requests: DataFrame, neighbour_lists: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return the recommendations for each similar-course request, in stored order.

    The request's limit is applied first, so entries no longer in the catalog are not replaced.
    """
    limit = F.least(
        whole_number("list_limit", DEFAULT_SERVED_ENTRIES), F.lit(MAX_SERVED_ENTRIES)
    )
    similar_requests = (
        requests.filter(
            (F.col("route") == "similar") & is_course_id(F.col("course_id"))
        )
        .select("request_id", "course_id", limit.cast("int").alias("entries"))
        .filter("entries > 0")
        .distinct()
    )
    truncated_lists = neighbour_lists.select(
        "course_id", F.slice("similar_ids", 1, MAX_SERVED_ENTRIES).alias("similar_ids")
    )
    request_window = Window.partitionBy("request_id")
    neighbours = (
        explode_list_entries(
            attach(similar_requests, truncated_lists, "course_id"), F.col("entries")
        )
        .selectExpr("request_id", "place", "similar_id AS course_id")
        .join(courses.select("course_id"), "course_id", "left_semi")
        .withColumn(
            "position",
            F.row_number().over(request_window.orderBy("place")).cast("long"),
        )
        .withColumn("total", F.count("*").over(request_window))
    )
    enriched = attach(neighbours, to_public_view(courses), "course_id")
    return enriched.select("request_id", "position", "total", *PUBLIC_COLUMNS)


def build_detail_pages(courses: DataFrame, neighbour_lists: DataFrame) -> DataFrame:
    """Return each course's detail page fields, with the ids and titles of its recommendations."""
    view = to_display_view(courses)
    titles = view.selectExpr("course_id AS similar_id", "title")
    recommendations = (
        attach(
            explode_list_entries(neighbour_lists, DEFAULT_SERVED_ENTRIES),
            titles,
            "similar_id",
        )
        .groupBy("course_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, similar_id, title))) AS entries"
            )
        )
    )
    return view.join(recommendations, "course_id", "left").select(
        "course_id",
        "title",
        "short_description",
        "keywords_text",
        "language",
        "level",
        "source_name",
        "last_updated",
        "access_link",
        "has_link",
        F.coalesce("entries.similar_id", F.array()).alias("similar_ids"),
        F.coalesce("entries.title", F.array()).alias("similar_titles"),
    )
