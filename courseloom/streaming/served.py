"""Incrementally update the served catalog and its search index from both feeds and submissions.

A single streaming aggregation selects the highest-priority row per key across all three inputs, so
the result is independent of arrival order. Each micro-batch upserts the affected courses and their
index entries in one commit, into the tables used for browsing, lookups and search.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courseloom.catalog import flatten, nest_courses
from courseloom.ingest.feeds import filter_importable
from courseloom.ingest.merge import (
    KEPT,
    id_checksum,
    filter_courses_by_keys,
    upsert,
    with_new_ids,
)
from courseloom.ingest.submissions import filter_valid, validate
from courseloom.operators.joins import filter_by_batch_keys
from courseloom.plans import indexing
from courseloom.plans.imports import COURSES, ID, current_catalog
from courseloom.schema import COURSE_CONTENT_FIELDS, COURSE_FIELDS, COURSE_KEY
from courseloom.search.index import Analyzer
from courseloom.sources.scratch import materialize
from courseloom.sources.store import Draft, Store
from courseloom.sources.tables import create_empty_df
from courseloom.streaming.runner import start

ORIGINS_TABLE = "course_origins"
IMPORTED, SUBMITTED = "imported", "submitted"

_START = "served-start"
_ID_CHECKSUM = "served_id_checksum"


def start_served_catalog(
    store: Store,
    feed_rows: DataFrame,
    submissions: DataFrame,
    analyzer: Analyzer,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge streams of mapped feed rows and submissions into the store's catalog and index.

    The latest feed row for a key supplies all its fields. If there is none, an existing course is
    left unchanged and a new key uses its earliest valid submission. If the store has no index,
    one is built with `analyzer`.
    """
    if not store.has_version(_START):
        _write_initial_catalog(store, analyzer)
    checksum = F.lit(store.read(_ID_CHECKSUM).first()[0])

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        existing = materialize(
            filter_courses_by_keys(current_catalog(store), batch_df), "stored"
        )
        replaceable = filter_by_batch_keys(_read_origins(store), existing, ID).filter(
            F.col("origin") == SUBMITTED
        )
        protected = flatten(existing).join(replaceable, ID, "left_anti")
        submitted = batch_df.filter(F.col("origin") == SUBMITTED).join(
            protected, COURSE_KEY, "left_anti"
        )
        incoming = batch_df.filter(F.col("origin") == IMPORTED).unionByName(submitted)
        incoming = materialize(with_new_ids(incoming, existing, checksum), "incoming")
        upserted = upsert(existing, incoming).join(
            incoming.select(*COURSE_KEY, "origin"), COURSE_KEY
        )
        upserted = materialize(upserted, "written")
        draft.upsert(COURSES, nest_courses(upserted), ID)
        draft.upsert(ORIGINS_TABLE, upserted.select(*ID, "origin"), ID)
        indexing.follow_writes(store, draft, existing, upserted)

    return start(
        _select_highest_priority_content(feed_rows, submissions),
        store,
        "served-catalog",
        write_batch,
        trigger_interval,
    )


def read_served_courses(store: Store) -> DataFrame:
    """Read the flattened served catalog with each course's `origin` and indexed `terms`."""
    sorted_terms = F.sort_array(F.collect_list("term")).alias("terms")
    return (
        flatten(current_catalog(store))
        .join(_read_origins(store), ID, "left")
        .join(indexing.stored_index(store).groupBy(*ID).agg(sorted_terms), ID, "left")
        .withColumn("origin", F.coalesce("origin", F.lit(KEPT)))
        .select(
            *ID, "origin", *COURSE_FIELDS, F.coalesce("terms", F.array()).alias("terms")
        )
    )


def _write_initial_catalog(store: Store, analyzer: Analyzer) -> None:
    """Write the catalog sorted by `access_link`, so each batch can skip most unrelated data."""
    with store.commit(_START) as draft:
        courses = draft.replace(
            COURSES, current_catalog(store).orderBy("access_link", *ID)
        )
        draft.replace(_ID_CHECKSUM, id_checksum(courses).toDF("checksum"))
        if not indexing.has_index(store):
            indexing.write_index(draft, courses, analyzer)


def _read_origins(store: Store) -> DataFrame:
    empty_df = create_empty_df(store.spark, "course_id string, origin string")
    return store.seeded(**{ORIGINS_TABLE: empty_df}).read(ORIGINS_TABLE, ID)


def _select_highest_priority_content(
    feed_rows: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Select the highest-priority content per key. Feed rows take precedence over submissions."""

    def build_candidates(
        df: DataFrame, origin: str, timestamp_col: str, id_col: str, sign: int
    ) -> DataFrame:
        rank = F.array(
            F.lit(sign), sign * F.unix_micros(timestamp_col), sign * F.col(id_col)
        )
        metadata_cols = F.lit(origin).alias("origin"), F.col(timestamp_col).alias(
            "updated_at"
        )
        candidate = F.struct(*metadata_cols, *COURSE_CONTENT_FIELDS)
        return df.select(*COURSE_KEY, rank.alias("rank"), candidate.alias("offer"))

    valid_submissions = filter_valid(validate(submissions))
    return (
        build_candidates(
            filter_importable(feed_rows), IMPORTED, "received_at", "row_id", sign=1
        )
        .union(
            build_candidates(
                valid_submissions, SUBMITTED, "submitted_at", "submission_id", sign=-1
            )
        )
        .groupBy(*COURSE_KEY)
        .agg(
            F.expr("max_by(offer, rank) AS winner"),
            F.min("offer.updated_at").alias("created_at"),
        )
        .select(*COURSE_KEY, "winner.*", "created_at")
    )
