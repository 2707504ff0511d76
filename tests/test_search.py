"""Tests for search cases not covered by the sample tables, and for stored index maintenance."""

import math

import pytest
from courseloom.plans.answering import build_response
from courseloom.plans.removal import remove_source
from courseloom.queries.inputs import Inputs
from courseloom.queries.search import search_catalog, search_corrections
from courseloom.queries.serving import browse_catalog
from courseloom.search.matching import find_matches
from courseloom.serving import paging
from courseloom.serving.filters import no_filters
from tests.support import (
    assert_same_rows,
    make_timestamp,
    course,
    run_reference_query,
    collect_rows,
    write_tables,
)


def searches(*texts):
    return [
        {"request_id": n, "requested_at": make_timestamp(), "q": q}
        for n, q in enumerate(texts)
    ]


@pytest.fixture
def small_catalog(spark, tmp_path):
    titles = [
        "Data science",
        "Science of the data courses",
        "Data data data café",
        "Baking",
    ]
    tables = {
        "courses": [course(number, title=title) for number, title in enumerate(titles)],
        "stop_words": [{"word": "of"}, {"word": "the"}],
        "word_stems": [{"word": "courses", "stem": "course"}],
        "browse_requests": searches(*EXPECTED_SEARCH_RESULTS),
    }
    return Inputs(spark, write_tables(tmp_path / "input", **tables))


EXPECTED_SEARCH_RESULTS = {
    "data": [2, 0, 1],
    "baking data": [3, 2, 0, 1],
    '"data science"': [0],
    '"science data"': [],
    "data -course": [2, 0],
    "data -data": [],
    "CAFE": [2],
    "of the": [],
    "-baking": [],
}


def test_searches_return_expected_courses_in_rank_order(spark, small_catalog):
    actual = {text: [] for text in EXPECTED_SEARCH_RESULTS}
    for row in collect_rows(
        search_catalog(spark, small_catalog.data_dir).orderBy("position")
    ):
        actual[list(actual)[row["request_id"]]].append(int(row["course_id"], 16))
    assert actual == EXPECTED_SEARCH_RESULTS


def test_relevance_matches_hand_computed_bm25_scores(spark, small_catalog):
    search = spark.sql("SELECT 1 AS search_id, 'data' AS q").withColumn(
        "filters", no_filters()
    )
    matches = find_matches(search, small_catalog.searchable(), scored=True).orderBy(
        "course_id"
    )
    # The term occurs in 3 of 4 courses, with document lengths 2, 3 and 4; the corpus mean is 2.5.
    idf = math.log(1 + 1.5 / 3.5)
    expected = [idf * 2.2 / 2.02, idf * 2.2 / 2.38, idf * 6.6 / 4.74]
    assert [row.relevance for row in matches.collect()] == pytest.approx(expected)


def test_spelling_corrections_handle_edits_anywhere_in_long_words(spark, tmp_path):
    title = "internationalisation international προγραμματισμος ab"
    typos = "nternationalisatio xxinternational internatXYnal internationali intxrnxtxonal".split()
    requests = searches(*typos, "Προγραματισμός", "x", "international -intern")
    data_dir = write_tables(
        tmp_path, courses=[course(1, title=title)], browse_requests=requests
    )
    rows = collect_rows(search_corrections(spark, data_dir))
    assert_same_rows(rows, run_reference_query(data_dir, "search_corrections"))
    assert sorted(row["distance"] for row in rows) == [1, 1, 2, 2, 2, 2, 6]


def test_listing_response_includes_pagination_metadata(small_catalog):
    def fetch_page(page, page_size):
        response = build_response(
            small_catalog.store(), page=page, page_size=page_size
        ).first()
        return (
            [int(row.course_id, 16) for row in response.courses],
            response.total,
            response.pages,
        )

    assert fetch_page(1, 3) == ([3, 2, 1], 4, 2)
    assert fetch_page(2, 3) == ([0], 4, 2)
    assert fetch_page(999_999_999, 999_999_999) == ([], 4, 1)
    assert fetch_page(1, -3) == ([], 4, None)


def test_large_page_offsets_and_sizes(spark, tmp_path, nothing_is_small, monkeypatch):
    monkeypatch.setattr(paging, "PIECE_ROWS", 100)
    courses = [course(n, short_description="spark " * (1 + n % 7)) for n in range(1500)]
    pages = [
        ("1", "3"),
        ("51", "20"),
        ("2", "1400"),
        ("1", "999999999"),
        ("999999999", "999999999"),
    ]
    requests = [
        {
            "request_id": len(pages) * query_index + n,
            "requested_at": make_timestamp(),
            "q": q,
            "page": page,
            "page_limit": page_size,
        }
        for query_index, q in enumerate(["spark", None])
        for n, (page, page_size) in enumerate(pages)
    ]
    data_dir = write_tables(tmp_path, courses=courses, browse_requests=requests)
    for query in (search_catalog, browse_catalog):
        rows = collect_rows(query(spark, data_dir))
        assert len(rows) == 3 + 20 + 100 + 1500
        assert_same_rows(rows, run_reference_query(data_dir, query.__name__))
