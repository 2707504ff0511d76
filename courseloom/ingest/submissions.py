"""Validation and deduplication of individual course submissions sent as JSON bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.functions import json
from courseloom.functions.dates import parse_date
from courseloom.functions.text import null_if_empty, trim
from courseloom.ingest.merge import INSERTED, with_new_ids
from courseloom.operators.columns import with_column_no_pushdown
from courseloom.schema import COURSE_CONTENT_FIELDS, COURSE_FIELDS, COURSE_KEY, UNKNOWN
from courseloom.sources.scratch import materialize

MALFORMED = "malformed"
INVALID = "invalid"
VALID = "valid"
DUPLICATE = "duplicate"

# JSON path of each required text field.
REQUIRED_PATHS = {
    "title": "title",
    "short_description": "shortDescription",
    "language": "language",
    "level": "level",
    "source_name": "source.name",
    "source_url": "source.url",
    "access_link": "accessLink",
}
_PATHS = (*REQUIRED_PATHS.values(), "source", "keywords", "externalId", "lastUpdated")


def validate(submissions: DataFrame) -> DataFrame:
    """Parse each body into flat course columns, with a `status` and a `problem` (null if valid).

    Missing required text fields use the default; those that are present must be non-blank scalars.
    """
    body = json.parse_object("body")
    date = _field("lastUpdated")
    external_id = _field("externalId")
    course = F.struct(
        *(_required_text(path).alias(name) for name, path in REQUIRED_PATHS.items()),
        json.scalar_texts(_field("keywords")).alias("keywords"),
        F.nvl2(external_id, json.scalar_text(external_id), F.lit("")).alias(
            "external_id"
        ),
        parse_date(json.scalar_text(date)).alias("last_updated"),
    )
    violations = {
        **{path: F.isnull(f"course.{name}") for name, path in REQUIRED_PATHS.items()},
        "source": ~json.is_object(_field("source")),
        "lastUpdated": ~json.is_empty(date) & F.isnull("course.last_updated"),
    }
    invalid_paths = F.concat_ws(
        ", ", *(F.when(cond, path) for path, cond in violations.items())
    )
    error_message = F.when(F.isnull("body"), "not a JSON object").otherwise(
        F.concat(F.lit("unusable value in "), null_if_empty(invalid_paths))
    )
    status = (
        F.when(F.isnull("body"), MALFORMED)
        .when(F.isnull("problem"), VALID)
        .otherwise(INVALID)
    )
    fields = F.struct(
        *(json.get_path(F.col("body"), path).alias(path) for path in _PATHS)
    )
    derived_cols = {
        "body": body,
        "fields": fields,
        "course": course,
        "problem": error_message,
    }
    for name, value in derived_cols.items():
        submissions = with_column_no_pushdown(submissions, name, value)
    return submissions.select(
        "submission_id", "submitted_at", status.alias("status"), "problem", "course.*"
    )


def _field(path: str) -> Column:
    return F.col("fields")[path]


def _required_text(path: str) -> Column:
    value = _field(path)
    return F.when(value.isNull(), UNKNOWN).otherwise(
        null_if_empty(trim(json.scalar_text(value)))
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the submissions that passed validation."""
    return validated.filter(F.col("status") == VALID).drop("status", "problem")


def get_earliest_per_key(valid_submissions: DataFrame) -> DataFrame:
    """Return the earliest submission per key, with the key's submission count as `attempts`.

    Expects distinct, valid submissions.
    """
    order = ["submitted_at", "submission_id"]
    return (
        valid_submissions.groupBy(*COURSE_KEY)
        .agg(
            F.min_by(F.struct(*order, *COURSE_CONTENT_FIELDS), F.struct(*order)).alias(
                "earliest"
            ),
            F.count("*").alias("attempts"),
        )
        .select(*COURSE_KEY, "earliest.*", "attempts")
        .select("submission_id", "submitted_at", *COURSE_FIELDS, "attempts")
    )


def resolve_submissions(submissions: DataFrame, courses: DataFrame) -> DataFrame:
    """Return each distinct submission's final status and problem, plus its course if inserted."""
    validated = materialize(validate(submissions.distinct()), "submissions")
    earliest = with_new_ids(get_earliest_per_key(filter_valid(validated)), courses)
    inserts = earliest.filter("new_id IS NOT NULL").withColumnRenamed(
        "new_id", "course_id"
    )
    is_new = F.isnotnull("course_id")
    is_valid = F.col("status") == VALID
    outcome_cols = {
        "status": F.when(is_new, INSERTED)
        .when(is_valid, DUPLICATE)
        .otherwise(F.col("status")),
        "problem": F.when(is_valid & ~is_new, "source and link are taken").otherwise(
            F.col("problem")
        ),
    }
    return (
        validated.select("submission_id", *outcome_cols)
        .join(inserts, "submission_id", "left")
        .withColumns(outcome_cols)
        .select("submission_id", *outcome_cols, "course_id", *COURSE_FIELDS)
    )


def get_rejections(resolved: DataFrame) -> DataFrame:
    """Return the status and problem of each submission that was not inserted."""
    return resolved.filter(F.col("status") != INSERTED).select(
        "submission_id", "status", "problem"
    )
