"""Queries that build the search index and serve full-text requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.catalog import flatten
from courseloom.ingest.feeds import filter_importable
from courseloom.ingest.merge import (
    KEPT,
    get_latest_per_key,
    with_audit_timestamps,
    upsert,
    with_new_ids,
)
from courseloom.operators.joins import attach
from courseloom.plans import imports, indexing
from courseloom.plans.answering import load_searchable_catalog
from courseloom.queries.inputs import RUN_TIME, Inputs
from courseloom.search import results
from courseloom.search.corrections import suggest_corrections
from courseloom.search.index import find_frequent_terms
from courseloom.sources.scratch import materialize
from courseloom.sources.store import create_scratch_store


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full-text index over title, description and keywords."""
    inputs = Inputs(spark, data_dir)
    return indexing.build_index(
        create_scratch_store(spark), inputs.courses(), inputs.analyzer()
    )


def update_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the catalog, then incrementally update the entries changed by the market import."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    courses = inputs.courses()
    analyzer = inputs.analyzer()
    indexing.build_index(store, courses, analyzer)
    incoming = with_new_ids(
        get_latest_per_key(filter_importable(inputs.market_rows())), courses
    )
    merged = upsert(
        courses, with_audit_timestamps(materialize(incoming, "incoming"), RUN_TIME)
    )
    upserted = merged.filter(F.col("action") != KEPT)
    changes = indexing.update_index(store, courses, upserted).filter("tf != old_tf")
    return changes.join(upserted, "course_id").selectExpr(
        "stored_id", "access_link", "term", "old_tf", "tf AS new_tf"
    )


def search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of courses ranked by BM25 relevance for each full-text request."""
    inputs = Inputs(spark, data_dir)
    ranking = results.rank_search_results(
        inputs.table("browse_requests"), inputs.searchable()
    )
    return ranking.pages(inputs.courses())


def search_after_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the catalog, import both feeds, add the submissions, then search without a rebuild."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    with store.commit("start") as txn:
        initial_courses = txn.replace(imports.COURSES, inputs.courses())
        indexing.write_index(txn, initial_courses, inputs.analyzer())
    merged = imports.import_feeds(store, inputs.feed_rows(), RUN_TIME).outcome
    imports.add_submissions(store, inputs.table("course_submissions"), RUN_TIME)

    catalog = load_searchable_catalog(store)
    display_cols = ["source_name", "access_link", "title"]
    origin_case = f"CASE WHEN action IS NULL THEN 'submitted' WHEN action != '{KEPT}' THEN 'imported'"
    courses = materialize(
        flatten(catalog.courses)
        .join(merged.select("course_id", "stored_id", "action"), "course_id", "left")
        .selectExpr(
            "course_id",
            "stored_id",
            f"{origin_case} ELSE action END AS origin",
            *display_cols,
        ),
        "origins",
    )
    # New ids are hashes, so break relevance ties between new courses by source and link instead.
    tiebreaker_expr = (
        "struct(stored_id IS NULL, stored_id, source_name, access_link) AS tie"
    )
    tiebreakers = courses.selectExpr("course_id", tiebreaker_expr)
    ranking = results.rank_search_results(
        inputs.table("browse_requests"), catalog, tiebreakers
    )
    return attach(ranking.slots(), courses, "course_id").drop("course_id")


def search_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog terms for incomplete or misspelt search terms that match no course."""
    inputs = Inputs(spark, data_dir)
    return suggest_corrections(inputs.table("browse_requests"), inputs.searchable())


def search_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and page count for each full-text request."""
    inputs = Inputs(spark, data_dir)
    return results.compute_result_totals(
        inputs.table("browse_requests"), inputs.searchable()
    )


def search_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search's matches by language, level and source, for display beside the filters."""
    inputs = Inputs(spark, data_dir)
    return results.compute_result_facets(
        inputs.table("browse_requests"), inputs.searchable()
    )


def zero_result_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches with no results, distinguishing catalog gaps from overly restrictive filters."""
    inputs = Inputs(spark, data_dir)
    return results.find_zero_result_searches(
        inputs.table("browse_requests"), inputs.searchable()
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent terms in the search index, as candidates for additional stop words."""
    inputs = Inputs(spark, data_dir)
    return find_frequent_terms(inputs.courses(), inputs.analyzer())
