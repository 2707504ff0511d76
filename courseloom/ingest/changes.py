"""Change detection for feeds, against the catalog and against their earlier deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.catalog import flatten
from courseloom.functions.text import fingerprint
from courseloom.ingest.feeds import ARRIVAL_ORDER, FEEDS, Feed, filter_importable
from courseloom.ingest.merge import get_latest_per_key, filter_new_rows
from courseloom.operators.joins import skew_join
from courseloom.operators.ranking import add_run_ids
from courseloom.schema import COURSE_CONTENT_FIELDS, COURSE_KEY
from courseloom.sources.scratch import materialize

# Fields compared by `preview_sync`, in the order they appear in `changed_fields`.
COMPARED_FIELDS = [
    "title",
    "short_description",
    "keywords",
    "language",
    "level",
    "source_url",
    "external_id",
    "last_updated",
]


def preview_sync(feed_rows: DataFrame, courses: DataFrame) -> DataFrame:
    """Dry-run an import, classifying each course as new, changed, unchanged or delisted.

    Only courses from feed sources are included. `changed_fields` lists the fields that differ.
    """
    latest = get_latest_per_key(filter_importable(feed_rows))
    incoming = materialize(
        latest.select(*COURSE_KEY, F.struct(*COMPARED_FIELDS).alias("offer")), "offers"
    )
    is_feed_source = F.col("source_name").isin(
        [feed.source_name for feed in FEEDS.values()]
    )
    field_diffs = F.array(
        *(
            F.expr(f"IF(offer IS NULL OR {name} <=> offer.{name}, NULL, '{name}')")
            for name in COMPARED_FIELDS
        )
    )
    status = (
        F.when(F.isnull("offer"), "delisted")
        .when(F.size("changed_fields") > 0, "changed")
        .otherwise("unchanged")
    )
    existing = (
        skew_join(flatten(courses).filter(is_feed_source), incoming, COURSE_KEY, "left")
        .withColumn("changed_fields", F.array_compact(field_diffs))
        .withColumns({"stored_id": F.col("course_id"), "status": status})
        .select("stored_id", *COURSE_KEY, "status", "changed_fields")
    )
    new_courses = filter_new_rows(incoming, courses).selectExpr(
        "NULL AS stored_id", *COURSE_KEY, "'new' AS status", "array() AS changed_fields"
    )
    return existing.unionByName(new_courses)


def find_moved_courses(
    feed_rows: DataFrame, courses: DataFrame, feed: Feed
) -> DataFrame:
    """Return courses whose link differs from the latest one in `feed` for their external ID."""
    link_record = F.expr("struct(access_link AS new_link, received_at AS seen_at)")
    latest = (
        filter_importable(feed_rows)
        .filter((F.col("feed") == feed.name) & (F.col("external_id") != ""))
        .groupBy("external_id")
        .agg(F.max_by(link_record, F.struct(*ARRIVAL_ORDER)).alias("sighting"))
        .select("external_id", "sighting.*")
    )
    existing = courses.filter(F.col("source.name") == feed.source_name)
    existing_links = existing.selectExpr(
        "access_link AS new_link", "true AS is_stored"
    ).distinct()
    latest = materialize(
        skew_join(latest, existing_links, "new_link", "left"), "latest-links"
    )
    return (
        skew_join(
            existing.select("course_id", "external_id", "access_link"),
            latest,
            "external_id",
        )
        .filter("NOT access_link <=> new_link")
        .selectExpr(
            "course_id",
            "external_id",
            "access_link AS old_link",
            "new_link",
            "seen_at",
            "is_stored IS NOT NULL AS new_link_stored",
        )
    )


def build_version_history(feed_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history for each link in a single feed.

    Consecutive rows with equal content form one version, so reverting content starts a new one.
    """
    display_cols = ["title", "level", "last_updated"]
    hashed_rows = filter_importable(feed_rows).select(
        "access_link",
        *ARRIVAL_ORDER,
        *display_cols,
        fingerprint(*COURSE_CONTENT_FIELDS).alias("content"),
    )
    runs = add_run_ids(
        materialize(hashed_rows, "sightings"),
        ["access_link"],
        ARRIVAL_ORDER,
        "content",
        "version_no",
    )
    version_key = ["access_link", "version_no"]
    versions = (
        runs.groupBy(*version_key)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, *display_cols)).alias("head"),
            F.count("*").alias("sightings"),
        )
        .select(*version_key, "head.*", "sightings")
        .withColumnRenamed("received_at", "valid_from")
    )
    next_versions = versions.selectExpr(
        "access_link", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(next_versions, version_key, "left").select(
        *version_key, "row_id", *display_cols, "valid_from", "valid_to", "sightings"
    )
