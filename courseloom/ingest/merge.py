"""Catalog upserts, keyed on source name and link."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.catalog import flatten
from courseloom.functions.text import fingerprint
from courseloom.ingest.feeds import ARRIVAL_ORDER
from courseloom.operators.joins import skew_join, filter_by_batch_keys
from courseloom.schema import (
    AUDIT_TIMESTAMP_FIELDS,
    COURSE_CONTENT_FIELDS,
    COURSE_FIELDS,
    COURSE_KEY,
)

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
MERGED_COLUMNS = [
    "stored_id",
    "course_id",
    "action",
    *COURSE_FIELDS,
    *AUDIT_TIMESTAMP_FIELDS,
]

_ID_DIGITS = 24


def get_latest_per_key(
    feed_rows: DataFrame, *aggregates: Column, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest mapped row per key, with first_seen, last_seen and sightings (row count).

    Uses an aggregate rather than a window, so partial aggregation reduces a skewed key to one row
    per task before the shuffle. Also supports streaming DataFrames.
    """
    latest = feed_rows.groupBy(*COURSE_KEY).agg(
        F.max_by(F.struct(*COURSE_CONTENT_FIELDS), F.struct(*order)).alias("content"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.count("*").alias("sightings"),
        *aggregates,
    )
    return latest.select("*", "content.*").drop("content")


def with_audit_timestamps(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set both audit timestamp columns to `run_time`."""
    return df.withColumns({name: F.lit(run_time) for name in AUDIT_TIMESTAMP_FIELDS})


def filter_new_rows(incoming: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the catalog. `incoming` must have unique keys."""
    return incoming.join(_existing_keys(courses), COURSE_KEY, "left_anti")


def filter_courses_by_keys(courses: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the courses whose key appears in `batch`, which must be materialized."""
    keyed_courses = courses.withColumn("source_name", F.col("source.name"))
    return filter_by_batch_keys(keyed_courses, batch, COURSE_KEY).select(
        *courses.columns
    )


def id_checksum(courses: DataFrame) -> DataFrame:
    """Compute a checksum that detects changes to the set of course IDs."""
    return courses.select(F.bit_xor(F.xxhash64("course_id")))


def with_new_ids(
    incoming: DataFrame, courses: DataFrame, checksum: Column | None = None
) -> DataFrame:
    """Add `new_id` to rows with unique keys: an unused ID for new keys, null for existing ones.

    The ID is a 96-bit hash, so it is deterministic across task retries and reruns. The key is
    salted with the catalog's `id_checksum`, because a course may have been assigned its ID under
    this key and changed key since. Pass it as `checksum` if `courses` is a subset of the catalog.
    """
    checksum = id_checksum(courses).scalar() if checksum is None else checksum
    hex_digest = F.hex(fingerprint(*COURSE_KEY, checksum.alias("checksum")))
    new_id = F.lower(F.substring(hex_digest, 1, _ID_DIGITS))
    existing_keys = _existing_keys(courses).withColumn("is_stored", F.lit(True))
    return (
        incoming.join(existing_keys, COURSE_KEY, "left")
        .withColumn(
            "new_id", F.when(F.isnull("is_stored") & F.isnotnull("access_link"), new_id)
        )
        .drop("is_stored")
    )


def _existing_keys(courses: DataFrame) -> DataFrame:
    return flatten(courses).select(*COURSE_KEY).distinct()


def upsert(courses: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the full merged catalog, flattened, with each course's `action` and `stored_id`.

    `incoming` must have one row per key, audit timestamps and `new_id` from `with_new_ids`. Matched
    courses are overwritten, even by nulls, except for their ID and created_at. No rows are deleted.
    """
    update_cols = [*COURSE_CONTENT_FIELDS, "updated_at"]
    # Use separate columns rather than a struct, so unused ones are pruned before the shuffle.
    prefixed_cols = (F.col(name).alias(f"offered_{name}") for name in update_cols)
    updates = incoming.filter("new_id IS NULL").select(*COURSE_KEY, *prefixed_cols)
    updates = updates.withColumn("is_offered", F.lit(True))
    is_unmatched = F.isnull("is_offered")
    merged_values = (
        F.when(is_unmatched, F.col(name)).otherwise(F.col(f"offered_{name}"))
        for name in update_cols
    )
    existing = skew_join(flatten(courses), updates, COURSE_KEY, "left").select(
        F.col("course_id").alias("stored_id"),
        "course_id",
        F.when(is_unmatched, KEPT).otherwise(UPDATED).alias("action"),
        *COURSE_KEY,
        "created_at",
        *(value.alias(name) for name, value in zip(update_cols, merged_values)),
    )
    inserts = incoming.filter("new_id IS NOT NULL").selectExpr(
        "NULL", "new_id", f"'{INSERTED}'", *COURSE_FIELDS, *AUDIT_TIMESTAMP_FIELDS
    )
    return existing.selectExpr(*MERGED_COLUMNS).union(inserts)
