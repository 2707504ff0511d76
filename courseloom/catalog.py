"""Course normalization and conversion between the nested storage and flat processing schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.functions.text import first_non_empty, trim
from courseloom.schema import (
    AUDIT_TIMESTAMP_FIELDS,
    CATALOG_SCHEMA,
    COURSE_FIELDS,
    REQUIRED_TEXT_FIELDS,
    UNKNOWN,
)
from courseloom.sources.tables import create_empty_df


def empty_catalog(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the catalog schema."""
    return create_empty_df(spark, CATALOG_SCHEMA)


def flatten(courses: DataFrame) -> DataFrame:
    """Flatten the `source` struct into `source_name` and `source_url` columns."""
    flat_courses = courses.selectExpr(
        "*", "source.name AS source_name", "source.url AS source_url"
    )
    return flat_courses.drop("source")


def nest_courses(flat_courses: DataFrame) -> DataFrame:
    """Convert flat courses to the nested catalog schema, dropping any extra columns."""
    source = F.expr(
        "IF(source_name IS NULL AND source_url IS NULL, NULL,"
        " named_struct('name', source_name, 'url', source_url))"
    )
    return flat_courses.select(
        "course_id",
        "title",
        "short_description",
        "keywords",
        "language",
        "level",
        source.alias("source"),
        "access_link",
        "external_id",
        "last_updated",
        *AUDIT_TIMESTAMP_FIELDS,
    )


def normalize_courses(courses: DataFrame) -> DataFrame:
    """Trim required text fields and fill in defaults, flagging modified rows as `changed`."""
    normalized = {
        name: first_non_empty(trim(name), default=UNKNOWN)
        for name in REQUIRED_TEXT_FIELDS
    }
    normalized["keywords"] = F.coalesce("keywords", F.array())
    normalized["external_id"] = F.coalesce("external_id", F.lit(""))
    fields = F.struct(*COURSE_FIELDS)
    return (
        flatten(courses)
        .withColumn("stored", fields)
        .withColumns(normalized)
        .select(
            "course_id", *COURSE_FIELDS, (fields != F.col("stored")).alias("changed")
        )
    )
