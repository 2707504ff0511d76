"""Full-text results for a request log. Requests with the same query and filters share a search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.functions.text import fingerprint, trim
from courseloom.operators.joins import skew_join, tiled_join
from courseloom.operators.ranking import add_row_numbers
from courseloom.search.matching import Matches, SearchableCatalog
from courseloom.serving import paging
from courseloom.serving.filters import no_filters
from courseloom.serving.paging import Ranking
from courseloom.serving.view import text_or_placeholder
from courseloom.sources.scratch import materialize

# Maps each result facet to its source column.
FACETS = {"language": "language", "level": "level", "source": "source_name"}


def rank_search_results(
    requests: DataFrame, catalog: SearchableCatalog, ties: DataFrame | None = None
) -> Ranking:
    """Rank matches by descending relevance for each request with a search query.

    Relevance ties are broken by each course's `tie` in `ties`, if given, then by course_id.
    """
    search_requests = materialize(_parse_search_requests(requests), "searches")
    matches = Matches.find(
        _deduplicate_searches(search_requests), catalog, scored=True, ties=ties
    )
    top_matches, search_stats = matches.leading(
        paging.compute_page_depths(search_requests, "search_id")
    )
    search_stats = materialize(search_stats, "totals")
    top_matches = skew_join(
        materialize(top_matches, "best-matches"), search_stats, "search_id"
    )
    sort_order = [F.desc("relevance"), "course_id"]
    if ties is not None:
        top_matches = top_matches.join(ties, "course_id")
        sort_order.insert(1, "tie")
    ranked = add_row_numbers(
        materialize(top_matches, "leading-matches"), ["search_id"], sort_order
    )
    ranked = ranked.filter("position <= depth").select(
        "search_id", "position", "course_id"
    )
    totals = search_stats.select("search_id", "total")
    return Ranking(search_requests, "search_id", materialize(ranked, "ranked"), totals)


def compute_result_totals(requests: DataFrame, catalog: SearchableCatalog) -> DataFrame:
    """Return the match count and page count for each request with a search query."""
    search_requests = _parse_search_requests(requests)
    totals = materialize(
        Matches.find(_deduplicate_searches(search_requests), catalog).totals(), "totals"
    )
    return paging.with_totals(search_requests, totals, "search_id").select(
        "request_id", "total", "pages"
    )


def compute_result_facets(requests: DataFrame, catalog: SearchableCatalog) -> DataFrame:
    """Count matches by language, level and source for each request with a search query."""
    search_requests = _parse_search_requests(requests)
    facet_columns = {
        facet: text_or_placeholder(column) for facet, column in FACETS.items()
    }
    counts = Matches.find(
        _deduplicate_searches(search_requests), catalog, facets=facet_columns
    ).facet_counts()
    request_keys = search_requests.select("request_id", "search_id")
    request_facets = tiled_join(
        request_keys, materialize(counts, "facet-counts"), "search_id", ["request_id"]
    )
    return request_facets.select("request_id", "facet", "value", "n")


def find_zero_result_searches(
    requests: DataFrame, catalog: SearchableCatalog
) -> DataFrame:
    """Return queries with at least one zero-result request, and their unfiltered match counts."""
    search_requests = _parse_search_requests(requests.withColumn("q", trim("q")))
    unfiltered = _with_search_id(search_requests.withColumn("filters", no_filters()))
    matches = Matches.find(
        _deduplicate_searches(search_requests.unionByName(unfiltered)), catalog
    )
    totals = materialize(matches.totals(), "totals")
    zero_result_queries = (
        skew_join(search_requests, totals, "search_id", "left")
        .groupBy("q")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.isnull("total")).alias("empty_requests"),
        )
        .filter("empty_requests > 0")
    )
    return (
        _with_search_id(zero_result_queries.withColumn("filters", no_filters()))
        .join(totals, "search_id", "left")
        .select(
            F.col("q").alias("search_text"),
            "requests",
            "empty_requests",
            F.coalesce("total", F.lit(0)).alias("unfiltered_total"),
        )
    )


def _parse_search_requests(requests: DataFrame) -> DataFrame:
    search_requests = paging.parse_requests(requests).filter("q != ''")
    return _with_search_id(search_requests.withColumn("q", F.lower("q")))


def _with_search_id(searches: DataFrame) -> DataFrame:
    return searches.withColumn("search_id", fingerprint("q", "filters"))


def _deduplicate_searches(search_requests: DataFrame) -> DataFrame:
    return search_requests.select("search_id", "q", "filters").distinct()
