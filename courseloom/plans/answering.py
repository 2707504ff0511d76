"""Build complete listing and search responses: a page of courses with pagination metadata."""

from pyspark.sql import DataFrame

from courseloom.operators.joins import filter_by_batch_keys
from courseloom.plans import indexing
from courseloom.plans.imports import ID, stored_catalog
from courseloom.plans.publishing import publish_table
from courseloom.search.matching import SearchableCatalog
from courseloom.search.results import rank_search_results
from courseloom.serving.browse import rank_listing_results, build_listing_response
from courseloom.serving.filters import FILTER_NAMES, filter_courses
from courseloom.serving.paging import DEFAULT_PAGE_SIZE
from courseloom.sources.store import Store
from courseloom.sources.tables import create_single_row_df

RESPONSES_TABLE = "responses"


def load_searchable_catalog(store: Store) -> SearchableCatalog:
    """Load the stored catalog with its search index and analyzer."""
    index_and_analyzer = indexing.stored_index(store), indexing.stored_analyzer(store)
    return SearchableCatalog(stored_catalog(store), *index_and_analyzer)


def build_response(
    store: Store,
    text: str = "",
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    **filters: str
) -> DataFrame:
    """Return a single-row response for one request. If `text` is empty, list the newest courses.

    Supported `filters` are language, level, source_name and category.
    """
    courses = filter_courses(stored_catalog(store), **filters)
    if not text:
        return build_listing_response(
            courses, page or 1, page_size or DEFAULT_PAGE_SIZE
        )
    params = (
        dict.fromkeys(FILTER_NAMES, "")
        | filters
        | {"page": str(page), "page_limit": str(page_size)}
    )
    request = create_single_row_df(store.spark, request_id=0, q=text, **params)
    ranking = rank_search_results(request, load_searchable_catalog(store))
    return ranking.responses(filter_by_batch_keys(courses, ranking.ranked, ID)).drop(
        "request_id"
    )


def write_responses(
    store: Store, requests: DataFrame, catalog: SearchableCatalog
) -> DataFrame:
    """Write one response per distinct request in the log, even if its page is empty."""
    rankings = rank_listing_results(requests, catalog.courses), rank_search_results(
        requests, catalog
    )
    listings, searches = (ranking.responses(catalog.courses) for ranking in rankings)
    return publish_table(store, RESPONSES_TABLE, listings.unionByName(searches))
