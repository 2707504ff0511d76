"""Per-source data profiles of the catalog. Null source names form a separate group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courseloom.catalog import flatten
from courseloom.functions.dates import utc_date
from courseloom.functions.labels import LEVELS, level_class
from courseloom.functions.text import trim
from courseloom.schema import NO_DESCRIPTION, UNKNOWN, UNTITLED

# Lowercase placeholder strings that are treated as missing values.
PLACEHOLDERS = ("", "-", UNKNOWN, UNTITLED.lower(), NO_DESCRIPTION.lower())

# HyperLogLog sketches with 2^14 buckets have a standard error below 1%.
HLL_LG_CONFIG_K = 14


def level_distribution(courses: DataFrame) -> DataFrame:
    """Count each source's courses by normalized difficulty, and its distinct raw level labels."""
    label_counts = flatten(courses).groupBy("source_name", "level").count()
    difficulty = F.coalesce(level_class("level"), F.lit(UNKNOWN))
    return label_counts.groupBy("source_name").agg(
        F.sum("count").alias("courses"),
        *(
            F.sum(F.when(difficulty == name, F.col("count")).otherwise(0)).alias(
                f"n_{name}"
            )
            for name in (*LEVELS, UNKNOWN)
        ),
        F.count("level").alias("level_labels"),
    )


def monthly_growth(courses: DataFrame) -> DataFrame:
    """Return the courses added, running total and catalog share per source and month.

    Months in which a source added no courses are omitted.
    """
    monthly_counts = (
        flatten(courses)
        .filter("created_at IS NOT NULL")
        .groupBy(
            "source_name", F.trunc(utc_date("created_at"), "month").alias("month_start")
        )
        .agg(F.count("*").alias("added"))
    )
    # The window partitions and the broadcast table are small: one row per calendar month.
    month_window = Window.orderBy("month_start")
    catalog_totals = monthly_counts.groupBy("month_start").agg(
        F.sum(F.sum("added")).over(month_window).alias("size")
    )
    return (
        monthly_counts.withColumn(
            "running_total",
            F.sum("added").over(month_window.partitionBy("source_name")),
        )
        .join(F.broadcast(catalog_totals), "month_start")
        .withColumn("catalog_share", F.col("running_total") / F.col("size"))
        .select("source_name", "month_start", "added", "running_total", "catalog_share")
    )


def profile_completeness(courses: DataFrame) -> DataFrame:
    """Return each source's missing-value counts per field and its `last_updated` range."""
    text_columns = {
        "no_title": "title",
        "no_description": "short_description",
        "no_language": "language",
        "no_level": "level",
        "no_link": "access_link",
    }
    missing_checks = {
        name: _is_missing(F.col(column)) for name, column in text_columns.items()
    }
    missing_checks["no_keywords"] = F.forall(
        F.coalesce("keywords", F.array()), _is_missing
    )
    missing_checks["no_date"] = F.isnull("last_updated")
    return (
        flatten(courses)
        .groupBy("source_name")
        .agg(
            F.count("*").alias("courses"),
            *(F.count_if(check).alias(name) for name, check in missing_checks.items()),
            F.min("last_updated").alias("oldest_update"),
            F.max("last_updated").alias("newest_update"),
        )
    )


def _is_missing(text: Column) -> Column:
    return text.isNull() | F.lower(trim(text)).isin(*PLACEHOLDERS)


def estimate_distinct_counts(courses: DataFrame) -> DataFrame:
    """Estimate distinct link, title and keyword counts per source and for the whole catalog.

    The catalog is scanned once: overall counts come from merging the per-source HLL sketches.
    """
    metric_columns = {"links": "access_link", "titles": "title", "keywords": "keyword"}
    source_sketches = (
        flatten(courses)
        .select("*", F.posexplode_outer("keywords").alias("place", "keyword"))
        .groupBy("source_name")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS courses"),
            *(
                _hll_sketch(column).alias(name)
                for name, column in metric_columns.items()
            ),
        )
    )
    catalog_sketches = source_sketches.agg(
        F.expr("coalesce(sum(courses), 0) AS courses"),
        *(F.hll_union_agg(name).alias(name) for name in metric_columns),
    )
    all_sketches = source_sketches.withColumn("scope", F.lit("source")).unionByName(
        catalog_sketches.withColumn("scope", F.lit("all")), allowMissingColumns=True
    )
    estimates = (F.hll_sketch_estimate(name).alias(name) for name in metric_columns)
    return all_sketches.select("scope", "source_name", "courses", *estimates)


def _hll_sketch(column: str) -> Column:
    # HLL sketches skip empty strings, so hash the values first to have them counted.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_LG_CONFIG_K
    )
