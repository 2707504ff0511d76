"""Queries that summarise the catalog."""

from pyspark.sql import DataFrame, SparkSession

from courseloom.analytics import facets, keywords, profiles, stats
from courseloom.queries.inputs import Inputs


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total course count, counts by source, language and level, and top keywords."""
    return stats.ranked_stats(stats.catalog_counts(Inputs(spark, data_dir).courses()))


def analytics_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top sources, languages, levels and keywords for the analytics dashboard."""
    return stats.dashboard(stats.catalog_counts(Inputs(spark, data_dir).courses()))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the language, level, source and category filters."""
    return facets.get_facet_values(Inputs(spark, data_dir).courses())


def facet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courses for every combination of the language, level and source filters."""
    return facets.build_facet_cube(Inputs(spark, data_dir).courses())


def top_keywords_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent keywords per language."""
    return keywords.leading_keywords(Inputs(spark, data_dir).courses())


def related_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-occurring keywords for each category filter."""
    return keywords.top_related_keywords(Inputs(spark, data_dir).courses())


def harmonized_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's difficulty distribution, with level labels mapped to a common scale."""
    return profiles.level_distribution(Inputs(spark, data_dir).courses())


def catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly growth of each source's share of the catalog."""
    return profiles.monthly_growth(Inputs(spark, data_dir).courses())


def catalog_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing or placeholder values and data freshness per source."""
    return profiles.profile_completeness(Inputs(spark, data_dir).courses())


def approx_catalog_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct link, title and keyword counts per source and for the whole catalog."""
    return profiles.estimate_distinct_counts(Inputs(spark, data_dir).courses())
