"""Tests that searches shuffle only counts and top matches rather than every hit."""

from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from courseloom.queries import all_queries
from courseloom.queries.inputs import Inputs
from courseloom.search import matching
from courseloom.serving.browse import rank_listing_results
from courseloom.serving.filters import no_filters
from tests.support import (
    assert_same_rows,
    make_timestamp,
    course,
    run_reference_query,
    collect_rows,
    write_tables,
)
from tests.volume import stages_of

COURSES, SEARCHES = 1_500, 200


@pytest.fixture(scope="module")
def broad_dir(tmp_path_factory):
    """Write a catalog and distinct searches, all but one of which match every course."""
    courses = [
        course(n, short_description="spark " * (1 + n % 7)) for n in range(COURSES)
    ]
    texts = [f"spark {n}" for n in range(SEARCHES)] + ["nothing"]
    requests = [
        {"request_id": n, "requested_at": make_timestamp(), "q": q}
        for n, q in enumerate(texts)
    ]
    return write_tables(
        tmp_path_factory.mktemp("broad"), courses=courses, browse_requests=requests
    )


@pytest.mark.parametrize(
    "name",
    [
        "search_catalog",
        "zero_result_searches",
        "search_after_writes",
        "catalog_responses",
        "search_facet_counts",
        "search_totals",
    ],
)
def test_hits_are_neither_shuffled_nor_written(
    spark, broad_dir, nothing_is_small, monkeypatch, name
):
    monkeypatch.setattr(matching, "BATCH_SEARCHES", 150, raising=False)
    with stages_of(spark) as stages:
        rows = collect_rows(all_queries()[name](spark, broad_dir))
    assert_same_rows(rows, run_reference_query(broad_dir, name))
    assert max(stage.rows for stage in stages) < COURSES * SEARCHES / 10


@pytest.fixture(scope="module")
def matches(spark, broad_dir):
    """Return a `Matches` factory for a single search that matches every course."""
    search = spark.range(1).selectExpr("id AS search_id", "'spark' AS q")
    catalog = Inputs(spark, broad_dir).searchable()
    return partial(
        matching.Matches.find, search.withColumn("filters", no_filters()), catalog
    )


def test_counting_matches_does_not_shuffle_shards(spark, matches):
    results = matches()
    with stages_of(spark) as stages:
        assert collect_rows(results.totals()) == [{"search_id": 0, "total": COURSES}]
    assert sum(stage.rows for stage in stages) < COURSES / 2


def test_two_pass_pagination_does_not_shuffle_shards(spark, matches):
    results = matches(scored=True)
    with stages_of(spark) as stages:
        top_hits, _ = results.leading(
            spark.range(1).selectExpr("id AS search_id", "3L AS depth")
        )
        assert len(collect_rows(top_hits)) >= 3
    assert sum(stage.rows for stage in stages) < COURSES / 2


def test_counting_facets_does_not_shuffle_shards(spark, matches):
    results = matches(facets={"kind": F.lit("course")})
    with stages_of(spark) as stages:
        (row,) = collect_rows(results.facet_counts())
    assert row == {"search_id": 0, "facet": "kind", "value": "course", "n": COURSES}
    assert sum(stage.rows for stage in stages) < COURSES / 2


def test_shards_are_not_shuffled_per_search_batch(spark, matches, monkeypatch):
    monkeypatch.setattr(matching, "BATCH_SEARCHES", 1)
    results = matches()
    with stages_of(spark) as stages:
        assert collect_rows(results.totals()) == [{"search_id": 0, "total": COURSES}]
    assert (
        results.batch_count == 2 and sum(stage.rows for stage in stages) < COURSES / 2
    )


def test_popular_page_is_not_shuffled_per_request(spark, tmp_path):
    request_count, text_bytes = 1_200, 40_000
    texts = [Random(n).randbytes(text_bytes // 2).hex() for n in range(2)]
    courses = [course(n, short_description=text) for n, text in enumerate(texts)]
    requests = [
        {"request_id": n, "requested_at": make_timestamp()}
        for n in range(request_count)
    ]
    inputs = Inputs(
        spark, write_tables(tmp_path, courses=courses, browse_requests=requests)
    )
    ranking = rank_listing_results(inputs.table("browse_requests"), inputs.courses())
    with stages_of(spark) as stages:
        is_complete = (
            F.sort_array("courses.short_description") == F.lit(sorted(texts))
        ).alias("whole")
        rows = collect_rows(
            ranking.responses(inputs.courses()).select(
                "request_id", "total", is_complete
            )
        )
    assert_same_rows(
        rows,
        [{"request_id": n, "total": 2, "whole": True} for n in range(request_count)],
    )
    assert sum(stage.shuffled_bytes for stage in stages) < 50 * text_bytes


def test_selective_searches_are_routed_only_to_matching_shards(
    spark, tmp_path, monkeypatch
):
    subject_count, shard_count = 400, 70
    monkeypatch.setattr(matching, "_shard_count", lambda courses: shard_count)
    courses = [course(n, short_description=f"subject{n}") for n in range(subject_count)]
    texts = [f"subject{n} subject{n // 2}" for n in range(subject_count)]
    requests = [
        {"request_id": n, "requested_at": make_timestamp(), "q": q}
        for n, q in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, courses=courses, browse_requests=requests)
    with stages_of(spark) as stages:
        rows = collect_rows(all_queries()["search_facet_counts"](spark, data_dir))
    assert len(rows) == 3 * subject_count
    assert_same_rows(rows, run_reference_query(data_dir, "search_facet_counts"))
    assert max(stage.rows for stage in stages) < subject_count * shard_count / 5


def test_texts_are_sharded_in_one_shuffle(spark, tmp_path):
    texts = [f"spark {Random(n).randbytes(5_000).hex()}" for n in range(100)]
    courses = [course(n, short_description=text) for n, text in enumerate(texts)]
    catalog = Inputs(spark, write_tables(tmp_path, courses=courses)).searchable()
    search = spark.range(1).selectExpr("id AS search_id", "'spark' AS q")
    with stages_of(spark) as stages:
        results = matching.Matches.find(
            search.withColumn("filters", no_filters()), catalog
        )
        assert collect_rows(results.totals()) == [{"search_id": 0, "total": len(texts)}]
    assert sum(stage.shuffled_bytes for stage in stages) < 1.5 * sum(map(len, texts))
