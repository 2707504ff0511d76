"""Pagination of ranked results."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.functions.requests import page_count, whole_number
from courseloom.operators.joins import attach, skew_join
from courseloom.operators.sizing import repartition_for_compute
from courseloom.serving.filters import request_filters
from courseloom.serving.view import PUBLIC_COLUMNS, to_public_view
from courseloom.sources.scratch import materialize

DEFAULT_PAGE_SIZE = 20

# Page size is unbounded, so large pages are spread across tasks in chunks of this many rows.
PIECE_ROWS = 5_000

# A frequently requested page is built once per group of roughly this many requests.
REQUESTS_PER_PAGE = 1_000


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse q, filters, page and page_size, apply defaults and deduplicate the requests."""
    return requests.select(
        "request_id",
        F.concat_ws("", "q").alias("q"),
        request_filters().alias("filters"),
        whole_number("page", 1).alias("page"),
        whole_number("page_limit", DEFAULT_PAGE_SIZE).alias("page_size"),
    ).distinct()


def compute_page_ranges(requests: DataFrame, key: str) -> DataFrame:
    """Return the `first` and `last` position of each request with a positive page and page size."""
    return requests.filter("page > 0 AND page_size > 0").selectExpr(
        "request_id",
        key,
        "(page - 1) * page_size + 1 AS first",
        "page * page_size AS last",
    )


def compute_page_depths(requests: DataFrame, key: str) -> DataFrame:
    """Return the maximum requested position per key as `depth`, or 0 if there is none."""
    last_position = F.expr("IF(page > 0 AND page_size > 0, page * page_size, 0)")
    return requests.groupBy(key).agg(F.max(last_position).alias("depth"))


def count_matches(matches: DataFrame, key: str) -> DataFrame:
    """Count the matches per key as `total`. Keys without matches are omitted."""
    return matches.groupBy(key).agg(F.count("*").alias("total"))


def with_totals(requests: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Add the match count (`total`) and page count (`pages`) to each request."""
    total = F.coalesce("total", F.lit(0))
    return requests.join(totals, key, "left").withColumns(
        {"total": total, "pages": page_count(total, F.col("page_size"))}
    )


def _group_requests_by_page(requests: DataFrame, key: str) -> DataFrame:
    """Group requests by page, salting hot keys. Groups get new ids; `askers` has the originals."""
    page_keys = [key, "page", "page_size"]
    salt_counts = requests.groupBy(*page_keys).agg(
        F.ceil(F.count("*") / REQUESTS_PER_PAGE).alias("shares")
    )
    hot_pages = materialize(salt_counts.filter("shares > 1"), "popular-pages")
    request_groups = (
        skew_join(
            requests.select("request_id", *page_keys), hot_pages, page_keys, "left"
        )
        .groupBy(*page_keys, F.pmod(F.xxhash64("request_id"), "shares"))
        .agg(F.collect_list(F.struct("request_id")).alias("askers"))
        .select(
            F.monotonically_increasing_id().alias("request_id"), *page_keys, "askers"
        )
    )
    return materialize(request_groups, "shared-pages")


@dataclass(frozen=True)
class Ranking:
    """Requests and their ranked matches. Requests with the same `key` share a ranking.

    `ranked` (key, position, course_id) extends to the maximum requested position, and `totals`
    counts all matches. Both are narrow, materialized tables, so adaptive query execution can split
    skewed keys in the regular joins used here. The course text is joined last.
    """

    requests: DataFrame
    key: str
    ranked: DataFrame
    totals: DataFrame

    def slots(self) -> DataFrame:
        """Return request_id, position, total and course_id for every match on a requested page."""
        chunks = (
            compute_page_ranges(self.requests, self.key)
            .join(self.totals, self.key)
            .filter("first <= total")
            .withColumn("last", F.least("last", "total"))
            .withColumn(
                "first", F.expr(f"explode(sequence(first, last, {PIECE_ROWS}))")
            )
        )
        position_expr = f"explode(sequence(first, least(last, first + {PIECE_ROWS - 1}))) AS position"
        return (
            repartition_for_compute(chunks, "request_id", "first")
            .selectExpr("request_id", self.key, "total", position_expr)
            .join(self.ranked, [self.key, "position"])
            .select("request_id", "position", "total", "course_id")
        )

    def pages(self, courses: DataFrame) -> DataFrame:
        """Return one row of public columns for each course on each request's page."""
        page_courses = attach(self.slots(), to_public_view(courses), "course_id")
        return page_courses.select("request_id", "position", *PUBLIC_COLUMNS)

    def responses(self, courses: DataFrame) -> DataFrame:
        """Return one row per request, with pagination metadata and the page as a `courses` array.

        Identical pages are built once and fanned out to their requests after the last shuffle.
        """
        grouped_ranking = replace(
            self, requests=_group_requests_by_page(self.requests, self.key)
        )
        entry = F.struct("position", F.struct(*PUBLIC_COLUMNS).alias("course"))
        sorted_courses = F.sort_array(F.collect_list(entry))["course"].alias("courses")
        return (
            with_totals(grouped_ranking.requests, self.totals, self.key)
            .join(
                grouped_ranking.pages(courses)
                .groupBy("request_id")
                .agg(sorted_courses),
                "request_id",
                "left",
            )
            .withColumn("courses", F.coalesce("courses", F.array()))
            .select(
                F.inline("askers"), "page", "page_size", "total", "pages", "courses"
            )
        )
