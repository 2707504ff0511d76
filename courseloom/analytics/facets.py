"""Facet values and course counts for the catalog filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseloom.catalog import flatten
from courseloom.functions.text import is_not_blank, trim
from courseloom.operators.ranking import add_row_numbers


def get_facet_values(courses: DataFrame) -> DataFrame:
    """Return each facet's values, numbered in Unicode collation order.

    For example: apple, Apple, eagle, Éclair, Zebra. Values are deduplicated before trimming, so
    variants that differ only in surrounding whitespace appear as duplicates.
    """
    labels = courses.selectExpr("language", "level", "source.name AS source").unpivot(
        [], None, "facet", "value"
    )
    categories = courses.selectExpr("'category' AS facet", "explode(keywords) AS value")
    facet_values = (
        labels.unionByName(categories)
        .distinct()
        .filter(is_not_blank("value"))
        .withColumn("value", trim("value"))
    )
    sort_order = [F.collate("value", "UNICODE"), "value"]
    return add_row_numbers(facet_values, ["facet"], sort_order).select(
        "facet", "position", "value"
    )


def build_facet_cube(courses: DataFrame) -> DataFrame:
    """Count courses for every combination of language, level and source.

    The `by_*` flags distinguish a rolled-up dimension from a null value in the data.
    """
    flags = {"language": "by_language", "level": "by_level", "source_name": "by_source"}
    # Pre-aggregate so that the cube's 8x row expansion applies to groups rather than courses.
    base_counts = flatten(courses).groupBy(*flags).count()
    flag_exprs = (
        (F.grouping(column) == 0).alias(flag) for column, flag in flags.items()
    )
    cube = base_counts.cube(*flags).agg(*flag_exprs, F.sum("count").alias("n"))
    return cube.select(*flags.values(), *flags, "n")
