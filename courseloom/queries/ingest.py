"""Queries that ingest the feeds and update the catalog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from courseloom.catalog import normalize_courses, flatten
from courseloom.ingest import changes, header, positional, reports, submissions
from courseloom.ingest.feeds import CAMPUS, MARKET, filter_importable, union_feeds
from courseloom.plans import imports, indexing, nightly, removal, screening
from courseloom.plans.publishing import export_json, publish_table
from courseloom.plans.recommendations import stored_lists
from courseloom.queries.inputs import RUN_TIME, Inputs
from courseloom.schema import AUDIT_TIMESTAMP_FIELDS, COURSE_FIELDS
from courseloom.sources.store import create_scratch_store


def scan_header_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the market CSV files into string columns, using each file's own header."""
    records = header.CsvFiles.in_contents(
        Inputs(spark, data_dir).table("header_files")
    ).records
    columns = header.COLUMNS_BY_HEADER.values()
    return records.selectExpr("file_id", "bigint(record_no) AS record_no", *columns)


def screen_header_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate the market CSV files and report header changes and record outcomes per file."""
    inputs = Inputs(spark, data_dir)
    files = header.CsvFiles.in_contents(inputs.table("header_files"))
    report = screening.validate_files(inputs.store(location), files)
    return report.withColumnRenamed("delivery_id", "file_id")


def canonical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market record's canonical course link and the number of records sharing it."""
    return header.get_record_links(Inputs(spark, data_dir).table("header_feed"))


def parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each market record's last-updated date, falling back to its publication time."""
    return header.get_record_dates(Inputs(spark, data_dir).table("header_feed"))


def map_header_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the market records that have a link and map them to the catalog schema."""
    rows = filter_importable(Inputs(spark, data_dir).market_rows())
    return rows.selectExpr("row_id AS record_id", *COURSE_FIELDS)


def recover_positional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank campus line into fields, repairing any stray opening quote."""
    lines = positional.parse_fields(Inputs(spark, data_dir).table("positional_feed"))
    return lines.filter("fields IS NOT NULL").selectExpr(
        "line_id", "repaired", "fields", "bigint(size(fields)) AS field_count"
    )


def map_positional_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map valid campus lines to the catalog schema, recovering labels from shifted columns."""
    rows = filter_importable(Inputs(spark, data_dir).campus_rows())
    return rows.selectExpr("row_id AS line_id", *COURSE_FIELDS)


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write skipped feed rows and their rejection reasons to a quarantine table for repair."""
    inputs = Inputs(spark, data_dir)
    feeds = inputs.market_rows(), positional.validate_lines(
        inputs.table("positional_feed")
    )
    skipped = union_feeds(*map(reports.skipped_rows, feeds))
    return publish_table(create_scratch_store(spark), "quarantine", skipped)


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped, duplicate and placeholder-filled rows in each delivered file."""
    return reports.delivery_quality(Inputs(spark, data_dir).feed_rows())


def conform_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim required text fields, fill in defaults and flag the courses that changed."""
    return normalize_courses(Inputs(spark, data_dir).courses())


def upsert_catalog(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the market records into the catalog, preserving ids and creation times."""
    inputs = Inputs(spark, data_dir)
    return imports.import_feeds(inputs.store(), inputs.market_rows(), run_time).outcome


def ingest_header_files(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Import the market CSV files into the catalog and log the counts."""
    inputs = Inputs(spark, data_dir)
    rows = header.map_records(
        header.CsvFiles.in_contents(inputs.table("header_files")).records
    )
    return imports.import_feeds(inputs.store(), rows, run_time).outcome


def ingest_positional_feed(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Import the malformed campus export into the catalog and log the counts."""
    inputs = Inputs(spark, data_dir)
    return imports.import_feeds(inputs.store(), inputs.campus_rows(), run_time).outcome


def rebuild_catalog(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load both feeds into an empty catalog; `feed_rows` counts the source rows per course."""
    inputs = Inputs(spark, data_dir)
    rebuilt = imports.rebuild(
        create_scratch_store(spark), inputs.feed_rows(), run_time
    ).outcome
    return rebuilt.selectExpr("course_id", *COURSE_FIELDS, "sightings AS feed_rows")


def import_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Import both feeds and report processed, skipped, upserted and modified counts per source."""
    inputs = Inputs(spark, data_dir)
    return imports.import_feeds(
        inputs.store(), inputs.feed_rows(), run_time
    ).report.drop("run_at")


def sync_sources(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the sync requests in order and report the status and counts of each."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.table("sync_requests")
    return imports.run_syncs(inputs.store(), requests, inputs.feed_rows(), run_time)


def insert_submissions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert the submitted courses that are valid and new, and return every submission's status."""
    inputs = Inputs(spark, data_dir)
    payloads = inputs.table("course_submissions")
    return imports.add_submissions(inputs.store(), payloads, run_time).drop(
        "problem", "course_id"
    )


def refused_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected submissions, each with the error its submitter needs to fix."""
    inputs = Inputs(spark, data_dir)
    decisions = submissions.resolve_submissions(
        inputs.table("course_submissions"), inputs.courses()
    )
    return submissions.get_rejections(decisions)


def remove_source(
    spark: SparkSession, data_dir: str, source_name: str = CAMPUS.source_name
) -> DataFrame:
    """Delete a source and report each course's remaining neighbours and index entry count."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store().seeded(neighbours=inputs.lists())
    indexing.build_index(store, inputs.courses(), inputs.analyzer())
    removal.remove_source(store, source_name)
    report = inputs.courses().select("course_id")
    for df in (
        imports.current_catalog(store).selectExpr("course_id", "true AS stays"),
        inputs.lists().selectExpr(
            "course_id", "array_size(similar_ids) AS entries_before"
        ),
        stored_lists(store),
        indexing.stored_index(store).groupBy("course_id").count(),
    ):
        report = report.join(df, "course_id", "left")
    return report.selectExpr(
        "course_id",
        "CASE WHEN stays IS NULL THEN 'deleted'"
        " WHEN array_size(similar_ids) < entries_before THEN 'pruned' ELSE 'kept' END AS action",
        "similar_ids",
        "scores",
        "coalesce(count, 0) AS index_terms",
    )


def feed_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an import of both feeds, returning the new, changed and delisted courses."""
    inputs = Inputs(spark, data_dir)
    return changes.preview_sync(inputs.feed_rows(), inputs.courses())


def moved_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market courses whose link has changed, which an upsert would duplicate."""
    inputs = Inputs(spark, data_dir)
    return changes.find_moved_courses(inputs.market_rows(), inputs.courses(), MARKET)


def course_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of every market course, which upserts do not preserve."""
    versions = changes.build_version_history(Inputs(spark, data_dir).market_rows())
    history = versions.withColumnRenamed("row_id", "record_id")
    return publish_table(create_scratch_store(spark), "course_history", history)


def export_catalog_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as JSON documents, then read them back and return the result."""
    exported = export_json(
        create_scratch_store(spark), Inputs(spark, data_dir).courses()
    )
    return flatten(exported).select(
        "course_id", *COURSE_FIELDS, *AUDIT_TIMESTAMP_FIELDS
    )


def nightly_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Import both feeds, then recompute the recommendations and statistics from the result."""
    inputs = Inputs(spark, data_dir)
    stop_words = inputs.table("stop_words")
    return nightly.run_cycle(inputs.store(), inputs.feed_rows(), stop_words, run_time)
