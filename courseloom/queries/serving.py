"""Queries that serve listing, detail and similar-course requests."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from courseloom.plans.answering import write_responses
from courseloom.plans.publishing import list_catalog, publish_table
from courseloom.queries.inputs import Inputs
from courseloom.serving import browse, lookups
from courseloom.serving.view import to_display_view
from courseloom.sources.scratch import get_scratch_folder
from courseloom.sources.store import Store, create_scratch_store


def catalog_listing(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each course's title, language and source, along with the total course count.

    Every call appends to a run table in the store at `location`, or in the temporary scratch
    folder if no location is given.
    """
    run_store = Store(spark, location or f"{get_scratch_folder(spark)}/listing-runs")
    return list_catalog(run_store, Inputs(spark, data_dir).courses(), datetime.now(UTC))


def public_course_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public view of every course, with placeholders for missing values."""
    return to_display_view(Inputs(spark, data_dir).courses())


def browse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of filtered courses for each listing request, sorted newest first."""
    inputs = Inputs(spark, data_dir)
    courses = inputs.courses()
    return browse.rank_listing_results(inputs.table("browse_requests"), courses).pages(
        courses
    )


def catalog_responses(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write each full listing or search response and return its pagination, ids and titles."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.table("browse_requests")
    responses = write_responses(inputs.store(location), requests, inputs.searchable())
    summary = responses.selectExpr(
        "*", "courses.course_id AS course_ids", "courses.title AS titles"
    )
    return summary.drop("courses")


def browse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page number, page size, match count and page count for each listing request."""
    inputs = Inputs(spark, data_dir)
    return browse.compute_listing_totals(
        inputs.table("browse_requests"), inputs.courses()
    )


def catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the full listing newest first, both overall and per language."""
    return browse.paginate_listing(Inputs(spark, data_dir).courses())


def lookup_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each course lookup: invalid id, not found, or the course."""
    inputs = Inputs(spark, data_dir)
    return lookups.get_course_details(inputs.table("course_requests"), inputs.courses())


def serve_similar_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations from the stored neighbour lists for each similar-course request."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.table("course_requests")
    return lookups.get_served_neighbours(requests, inputs.lists(), inputs.courses())


def course_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every course's detail page, with the titles of its recommended courses."""
    inputs = Inputs(spark, data_dir)
    pages = lookups.build_detail_pages(inputs.courses(), inputs.lists())
    return publish_table(create_scratch_store(spark), "detail_pages", pages)
