"""Filtered catalog listings, sorted newest first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.catalog import flatten
from courseloom.functions.requests import page_count
from courseloom.operators.joins import skew_join
from courseloom.operators.ranking import (
    add_row_numbers_from_offsets,
    compute_slice_offsets,
    assign_range_slices,
)
from courseloom.serving import paging
from courseloom.serving.filters import FILTERED_COLUMNS, explode_satisfied_filters
from courseloom.serving.paging import DEFAULT_PAGE_SIZE, Ranking
from courseloom.serving.view import PUBLIC_COLUMNS, to_public_view
from courseloom.sources.scratch import materialize, materialize_with_metric


def newest_first() -> list[Column]:
    """Return the listing sort order, which uses creation time rather than the source's date."""
    return [F.desc_nulls_last("created_at"), F.asc("course_id")]


def build_listing_response(
    courses: DataFrame, page: int = 1, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return a single row containing one page of `courses` and its pagination metadata.

    A negative page or page size gives an empty page. For many pages or deep pagination, use
    `rank_listing_results`.
    """
    total = courses.count()
    offset = (page - 1) * page_size
    limit = min(page_size, total - offset) if page > 0 else 0
    ordered = courses.orderBy(*newest_first())
    page_courses = (
        ordered.offset(offset).limit(limit) if limit > 0 else courses.limit(0)
    )
    entry = F.struct(
        F.monotonically_increasing_id(), F.struct(*PUBLIC_COLUMNS).alias("course")
    )
    pagination = {"page": page, "page_size": page_size, "total": total}
    return (
        to_public_view(page_courses)
        .select(entry.alias("entry"))
        .select(
            *(
                F.lit(value).cast("long").alias(name)
                for name, value in pagination.items()
            ),
            page_count(F.lit(total), F.lit(page_size)).alias("pages"),
            F.sort_array(F.collect_list("entry"))["course"].alias("courses"),
        )
    )


def rank_listing_results(requests: DataFrame, courses: DataFrame) -> Ranking:
    """Rank matches newest first for each request without a search query.

    All listings share one sort order, so the catalog is split into range slices once. Per-slice
    match counts for each filter identify the slices needed up to the deepest requested page, and
    only those are sorted.
    """
    listings = _parse_listing_requests(requests)
    sort_order = newest_first()
    sliced = assign_range_slices(
        flatten(courses).select("course_id", "created_at", *FILTERED_COLUMNS),
        sort_order,
    )
    matches = _join_on_filters(sliced, paging.compute_page_depths(listings, "filters"))
    offsets = materialize(
        compute_slice_offsets(matches, ["filters", "depth"]), "offsets"
    )
    pruned_offsets = offsets.filter(F.col("offset") < F.col("depth")).drop("depth")
    ranked = add_row_numbers_from_offsets(
        matches, pruned_offsets, ["filters"], sort_order
    ).filter("position <= depth")
    ranked = materialize(ranked.select("filters", "position", "course_id"), "ranked")
    totals = offsets.groupBy("filters").agg(F.sum("slice_rows").alias("total"))
    return Ranking(listings, "filters", ranked, materialize(totals, "totals"))


def compute_listing_totals(requests: DataFrame, courses: DataFrame) -> DataFrame:
    """Return pagination metadata for each request without a search query."""
    listings = _parse_listing_requests(requests)
    facets = flatten(courses).select("course_id", *FILTERED_COLUMNS)
    matches = _join_on_filters(facets, listings.select("filters").distinct())
    totals = materialize(paging.count_matches(matches, "filters"), "totals")
    return paging.with_totals(listings, totals, "filters").select(
        "request_id", "page", "page_size", "total", "pages"
    )


def _parse_listing_requests(requests: DataFrame) -> DataFrame:
    return paging.parse_requests(requests).filter("q = ''")


def _join_on_filters(
    flat_courses: DataFrame, requested_filters: DataFrame
) -> DataFrame:
    """Join courses to the `requested_filters` they satisfy. Filter values must be distinct."""
    requested_filters, shapes = materialize_with_metric(
        requested_filters, "filters", F.collect_set("filters.shape")
    )
    course_filters = explode_satisfied_filters(
        flat_courses, F.lit(sorted(shapes)).cast("array<int>")
    )
    return skew_join(course_filters, requested_filters, "filters")


def paginate_listing(
    courses: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Compute each course's listing position and page, both overall and within its language."""
    sort_order = newest_first()
    sliced = assign_range_slices(
        courses.select("course_id", "created_at", "language"), sort_order
    )
    numbered = sliced
    for keys, prefix in (([], ""), (["language"], "language_")):
        position_col = f"{prefix}position"
        numbered = add_row_numbers_from_offsets(
            numbered,
            compute_slice_offsets(sliced, keys),
            keys,
            sort_order,
            position_col,
        )
        numbered = numbered.withColumn(
            f"{prefix}page", F.ceil(F.col(position_col) / page_size)
        )
    return numbered.select(
        "course_id",
        "position",
        "page",
        "language",
        "language_position",
        "language_page",
    )
