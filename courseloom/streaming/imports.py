"""Streaming ingestion of courses from feeds and submissions.

Rows are deduplicated per key by a streaming aggregation over event time, so the result does not
depend on arrival order. Each micro-batch then writes only the keys it updated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courseloom.catalog import flatten
from courseloom.ingest.feeds import filter_importable
from courseloom.ingest.header import map_records
from courseloom.ingest.merge import (
    KEPT,
    MERGED_COLUMNS,
    id_checksum,
    get_latest_per_key,
    filter_courses_by_keys,
    filter_new_rows,
    upsert,
    with_new_ids,
)
from courseloom.ingest.positional import AllowedLabels, map_lines, validate_lines
from courseloom.ingest.reports import skipped_rows
from courseloom.ingest.submissions import get_earliest_per_key, filter_valid, validate
from courseloom.schema import COURSE_FIELDS, COURSE_KEY
from courseloom.sources.scratch import materialize
from courseloom.sources.store import Draft, Store
from courseloom.streaming.runner import start

LIVE_CATALOG_TABLE = "live_catalog"
CAMPUS_COURSES_TABLE = "campus_courses"
QUARANTINE_TABLE = "quarantine"
SUBMITTED_COURSES_TABLE = "submitted_courses"


def aggregate_market_changes(records: DataFrame) -> DataFrame:
    """Return a stream of the latest record per link, with its first and last event times."""
    return get_latest_per_key(
        filter_importable(map_records(records))
    ).withColumnsRenamed({"first_seen": "created_at", "last_seen": "updated_at"})


def make_batch_merger(courses: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that maps an `aggregate_market_changes` batch to the courses it upserts.

    An inserted course gets the same id in every micro-batch.
    """
    checksum = F.lit(id_checksum(courses).first()[0])

    def merge_batch(changes: DataFrame) -> DataFrame:
        existing_courses = materialize(
            filter_courses_by_keys(courses, changes), "stored"
        )
        return upsert(
            existing_courses, with_new_ids(changes, existing_courses, checksum)
        )

    return merge_batch


def start_market_import(
    store: Store,
    records: DataFrame,
    courses: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts market records into a catalog initialized from `courses`."""
    store = _with_initial_catalog(store, courses)
    merge_batch = make_batch_merger(courses)

    def write_batch(changes: DataFrame, draft: Draft) -> None:
        draft.upsert(LIVE_CATALOG_TABLE, merge_batch(changes), ["course_id"])

    return start(
        aggregate_market_changes(records),
        store,
        "market-import",
        write_batch,
        trigger_interval,
    )


def read_live_catalog(store: Store, courses: DataFrame) -> DataFrame:
    """Read the market stream's catalog. `action` and `stored_id` are relative to `courses`."""
    return _with_initial_catalog(store, courses).read(LIVE_CATALOG_TABLE, ["course_id"])


def _with_initial_catalog(store: Store, courses: DataFrame) -> Store:
    initial_catalog = flatten(courses).withColumns(
        {"stored_id": F.col("course_id"), "action": F.lit(KEPT)}
    )
    return store.seeded(**{LIVE_CATALOG_TABLE: initial_catalog.select(*MERGED_COLUMNS)})


def start_campus_import(
    store: Store,
    lines: DataFrame,
    labels: AllowedLabels = AllowedLabels(),
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Start queries that upsert the latest course per campus link and quarantine invalid lines."""
    latest_courses = get_latest_per_key(
        filter_importable(map_lines(lines, labels))
    ).select(*COURSE_FIELDS, "first_seen", "last_seen", "sightings")

    def write_courses(changes: DataFrame, draft: Draft) -> None:
        draft.upsert(CAMPUS_COURSES_TABLE, changes, COURSE_KEY)

    def write_quarantine(invalid_lines: DataFrame, draft: Draft) -> None:
        draft.append(QUARANTINE_TABLE, invalid_lines)

    return [
        start(latest_courses, store, "campus-import", write_courses, trigger_interval),
        start(
            skipped_rows(validate_lines(lines)),
            _get_quarantine_store(store),
            QUARANTINE_TABLE,
            write_quarantine,
            trigger_interval,
        ),
    ]


def read_campus_courses(store: Store) -> DataFrame:
    """Read the courses maintained by the campus stream."""
    return store.read(CAMPUS_COURSES_TABLE, COURSE_KEY)


def read_quarantined_lines(store: Store) -> DataFrame:
    """Read the lines quarantined by the campus stream."""
    return _get_quarantine_store(store).read(QUARANTINE_TABLE)


def _get_quarantine_store(store: Store) -> Store:
    # A store supports only one writer, so the quarantine stream needs its own.
    return Store(store.spark, f"{store.location}/{QUARANTINE_TABLE}")


def filter_valid_submissions(submissions: DataFrame) -> DataFrame:
    """Return the stream of valid submissions, deduplicated by `submission_id`."""
    return filter_valid(validate(submissions.dropDuplicates(["submission_id"])))


def start_submission_intake(
    store: Store,
    submissions: DataFrame,
    courses: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that stores the earliest valid submission per source and link not in `courses`."""

    def write_batch(changes: DataFrame, draft: Draft) -> None:
        new_courses = filter_new_rows(
            changes, filter_courses_by_keys(courses, changes)
        ).select(*changes.columns)
        draft.upsert(SUBMITTED_COURSES_TABLE, new_courses, COURSE_KEY)

    earliest_submissions = get_earliest_per_key(filter_valid_submissions(submissions))
    return start(
        earliest_submissions, store, "submission-intake", write_batch, trigger_interval
    )


def read_submitted_courses(store: Store) -> DataFrame:
    """Read the courses accepted by the submission stream."""
    return store.read(SUBMITTED_COURSES_TABLE, COURSE_KEY)
