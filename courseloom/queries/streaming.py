"""Queries that run a streaming job and return its output table.

By default, a query processes all available data into a new scratch store. Pass a store `location`
to resume from its checkpoint, and a trigger interval as `every` to keep the query running.
"""

from pyspark.sql import DataFrame, SparkSession

from courseloom.ingest.feeds import union_feeds
from courseloom.ingest.header import map_records
from courseloom.ingest.positional import map_lines
from courseloom.queries.inputs import Inputs
from courseloom.sources.store import Store
from courseloom.streaming import (
    analytics,
    imports,
    indexing,
    monitors,
    recommendations,
    served,
)
from courseloom.streaming.runner import await_all_streams


def _open_inputs_and_store(
    spark: SparkSession, data_dir: str, location: str | None
) -> tuple[Inputs, Store]:
    inputs = Inputs(spark, data_dir)
    return inputs, inputs.store(location)


def stream_served_catalog(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the served catalog and its index from both feeds and submissions."""
    inputs, store = _open_inputs_and_store(spark, data_dir, location)
    positional_rows = map_lines(inputs.stream("positional_feed"), inputs.labels())
    feed_rows = union_feeds(map_records(inputs.stream("header_feed")), positional_rows)
    submissions = inputs.stream("course_submissions")
    await_all_streams(
        served.start_served_catalog(
            store, feed_rows, submissions, inputs.analyzer(), every
        )
    )
    stored_ids = inputs.courses().selectExpr("course_id", "course_id AS stored_id")
    courses = served.read_served_courses(store)
    return courses.join(stored_ids, "course_id", "left").select(
        "stored_id", *courses.columns
    )


def stream_header_upsert(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert market records into the catalog, including late-arriving records."""
    inputs, store = _open_inputs_and_store(spark, data_dir, location)
    courses = inputs.courses()
    await_all_streams(
        imports.start_market_import(store, inputs.stream("header_feed"), courses, every)
    )
    return imports.read_live_catalog(store, courses)


def stream_positional_ingest(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest campus courses from the positional feed and quarantine invalid lines."""
    inputs, store = _open_inputs_and_store(spark, data_dir, location)
    lines = inputs.stream("positional_feed")
    await_all_streams(
        *imports.start_campus_import(store, lines, inputs.labels(), every)
    )
    return imports.read_campus_courses(store)


def stream_submission_intake(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest course submissions, deduplicating by source and link."""
    inputs, store = _open_inputs_and_store(spark, data_dir, location)
    submissions = inputs.stream("course_submissions")
    await_all_streams(
        imports.start_submission_intake(store, submissions, inputs.courses(), every)
    )
    return imports.read_submitted_courses(store)


def stream_ingest_counts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count processed rows, skipped rows and distinct courses per hour for both feeds."""
    inputs, store = _open_inputs_and_store(spark, data_dir, location)
    feeds = inputs.stream("header_feed"), inputs.stream("positional_feed")
    await_all_streams(monitors.start_hourly_counts(store, *feeds, every))
    return monitors.read_hourly_counts(store)


def stream_sync_lag(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match each delivery to sync requests made within a day to detect unsynced files."""
    inputs, store = _open_inputs_and_store(spark, data_dir, location)
    feeds = inputs.stream("header_feed"), inputs.stream("positional_feed")
    await_all_streams(
        monitors.start_sync_monitor(
            store, *feeds, inputs.stream("sync_requests"), every
        )
    )
    return monitors.read_delivery_states(store)


def stream_catalog_stats(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep catalog statistics up to date as imports upsert courses."""
    inputs, store = _open_inputs_and_store(spark, data_dir, location)
    courses = inputs.courses()
    await_all_streams(
        analytics.start_live_stats(store, inputs.stream("header_feed"), courses, every)
    )
    return analytics.read_live_stats(store)


def stream_daily_top_courses(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return the ten most viewed courses per day from the stream of lookup requests."""
    inputs, store = _open_inputs_and_store(spark, data_dir, location)
    requests = inputs.stream("course_requests")
    await_all_streams(
        analytics.start_view_counts(store, requests, inputs.courses(), every)
    )
    return analytics.read_most_viewed(store)


def stream_search_index(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Index courses as they arrive and return the term statistics used for ranking."""
    inputs, store = _open_inputs_and_store(spark, data_dir, location)
    await_all_streams(
        indexing.start_indexing(
            store, inputs.stream("courses"), inputs.analyzer(), every
        )
    )
    return indexing.read_term_stats(store)


def stream_new_course_neighbours(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Recommend existing courses for each submission without waiting for the batch job."""
    inputs, store = _open_inputs_and_store(spark, data_dir, location)
    tables = (
        inputs.stream("course_submissions"),
        inputs.courses(),
        inputs.table("stop_words"),
    )
    await_all_streams(
        recommendations.start_submission_neighbours(store, *tables, every)
    )
    return recommendations.read_submission_neighbours(store)
