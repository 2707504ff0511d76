"""Public-facing views of the course catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.catalog import flatten
from courseloom.functions.dates import iso_text
from courseloom.functions.text import is_not_blank
from courseloom.schema import REQUIRED_TEXT_FIELDS, UNKNOWN

PUBLIC_COLUMNS = [
    "course_id",
    "title",
    "short_description",
    "keywords",
    "language",
    "level",
    "source_name",
    "source_url",
    "access_link",
    "last_updated",
]


def text_or_placeholder(col_name: str) -> Column:
    """Return the column's untrimmed text, or the placeholder if it is null or blank."""
    return F.when(is_not_blank(col_name), F.col(col_name)).otherwise(UNKNOWN)


def to_public_view(courses: DataFrame) -> DataFrame:
    """Select the public columns of each course, replacing nulls with defaults."""
    filled_cols = {name: text_or_placeholder(name) for name in REQUIRED_TEXT_FIELDS}
    filled_cols["keywords"] = F.coalesce("keywords", F.array())
    filled_cols["last_updated"] = F.nvl2(
        "last_updated", iso_text("last_updated"), F.lit(UNKNOWN)
    )
    return flatten(courses).withColumns(filled_cols).select(*PUBLIC_COLUMNS)


def to_display_view(courses: DataFrame) -> DataFrame:
    """Return the public view with comma-separated keywords and a `has_link` flag added."""
    return to_public_view(courses).withColumns(
        {
            "keywords_text": F.array_join("keywords", ", ", null_replacement=""),
            "has_link": F.col("access_link") != UNKNOWN,
        }
    )


def to_short_listing(courses: DataFrame) -> DataFrame:
    """Select each course's id, title, language and source name as stored."""
    return flatten(courses).select("course_id", "title", "language", "source_name")
