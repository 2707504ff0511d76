"""Parsing and mapping for the campus feed, a malformed CSV read by line and field position."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.functions.csv import has_stray_quote, split_fields
from courseloom.functions.dates import parse_date
from courseloom.functions.labels import first_allowed
from courseloom.functions.text import trim
from courseloom.ingest.feeds import BLANK, CAMPUS, NO_LINK, TOO_FEW_FIELDS
from courseloom.operators.columns import with_column_no_pushdown
from courseloom.operators.sizing import repartition_if_few_splits
from courseloom.schema import NO_DESCRIPTION, UNKNOWN, UNTITLED
from courseloom.sources.files import read_lines
from courseloom.sources.tables import collect_bounded

# Field layout of the export; positions are zero-based.
MIN_FIELDS = 12
LINK = 0
TITLE = 1
ORGANISATION = 2
CATEGORY = 5
DESCRIPTION = 7

# Malformed quoting shifts later fields, so check the expected position first, then nearby ones.
LANGUAGE_POSITIONS = (9, 8, 10, 11, 12)
LEVEL_POSITIONS = (10, 8, 9, 11, 12, 13, 14)

# The languages and levels that the export uses.
EXPORT_LANGUAGES = (
    "Arabic",
    "Chinese",
    "Danish",
    "Dutch",
    "English",
    "French",
    "German",
    "Greek",
    "Hebrew",
    "Hindi",
    "Indonesian",
    "Italian",
    "Japanese",
    "Korean",
    "Norwegian",
    "Polish",
    "Portuguese",
    "Portuguese (Brazilian)",
    "Russian",
    "Spanish",
    "Swedish",
    "Thai",
    "Turkish",
    "Ukrainian",
    "Vietnamese",
)
EXPORT_LEVELS = (
    "Beginner Level",
    "Intermediate Level",
    "Advanced Level",
    "Mixed",
    "All Levels",
)

MAX_LABELS = 10_000


@dataclass(frozen=True)
class AllowedLabels:
    """Allowed values used to identify the language and level fields."""

    languages: tuple[str, ...] = EXPORT_LANGUAGES
    levels: tuple[str, ...] = EXPORT_LEVELS

    @classmethod
    def from_table(cls, table: DataFrame) -> "AllowedLabels":
        """Read the labels from a settings table with the columns label and facet."""
        rows = collect_bounded(table, MAX_LABELS, "allowed labels")
        return cls(
            languages=tuple(
                sorted(row.label for row in rows if row.facet == "language")
            ),
            levels=tuple(sorted(row.label for row in rows if row.facet == "level")),
        )


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read feed lines from text files, treating each file as one delivery."""
    return read_lines(spark, path).withColumns(
        {"line_id": F.struct("file", "place"), "delivery_id": F.col("file")}
    )


def parse_fields(lines: DataFrame) -> DataFrame:
    """Add `fields` (null for blank lines) and `repaired` (true if a stray quote was removed)."""
    text = F.col("text")
    repaired_text = F.when(F.col("repaired"), F.substr(text, F.lit(2))).otherwise(text)
    trimmed = repartition_if_few_splits(lines, "line_id").withColumn(
        "text", trim("line")
    )
    flagged = trimmed.withColumn("repaired", has_stray_quote(text))
    fields = F.when(text != "", split_fields(repaired_text))
    return with_column_no_pushdown(flagged, "fields", fields).drop("text")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each line's parsed fields with either its access_link or a rejection reason."""
    reason = (
        F.when(F.isnull("fields"), BLANK)
        .when(F.size("fields") < MIN_FIELDS, TOO_FEW_FIELDS)
        .when(_field_at(LINK).isNull(), NO_LINK)
    )
    validated = parse_fields(lines).select(
        *CAMPUS.columns(),
        F.col("line_id").alias("row_id"),
        "delivery_id",
        "received_at",
        reason.alias("reason"),
        F.col("line").alias("raw"),
        "fields",
    )
    return validated.withColumn(
        "access_link", F.when(F.isnull("reason"), _field_at(LINK))
    )


def map_lines(lines: DataFrame, labels: AllowedLabels = AllowedLabels()) -> DataFrame:
    """Map each line to the common feed schema. Header lines are treated as data."""
    keywords = F.array_compact(F.array(_field_at(ORGANISATION), _field_at(CATEGORY)))
    last_field = F.try_element_at("fields", F.lit(-1))
    course_cols = {
        "title": F.coalesce(_field_at(TITLE), F.lit(UNTITLED)),
        "short_description": F.coalesce(_field_at(DESCRIPTION), F.lit(NO_DESCRIPTION)),
        "keywords": F.array_remove(keywords, UNKNOWN),
        "language": _find_label(LANGUAGE_POSITIONS, labels.languages),
        "level": _find_label(LEVEL_POSITIONS, labels.levels),
        "external_id": F.col("access_link"),
        "last_updated": parse_date(trim(F.regexp_replace(last_field, '(?s)"|;.*', ""))),
    }
    return validate_lines(lines).withColumns(course_cols).drop("fields")


def _field_at(position: int) -> Column:
    """Return the trimmed field at `position`, or null if it is empty or a single dash."""
    field = trim(F.get("fields", position))
    return F.when(~field.isin("", "-"), field)


def _find_label(positions: tuple[int, ...], allowed: tuple[str, ...]) -> Column:
    candidates = F.array(*(trim(F.get("fields", position)) for position in positions))
    return F.coalesce(first_allowed(candidates, allowed), F.lit(UNKNOWN))
