"""Normalization of URLs, levels, languages and keywords for comparison."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from courseloom.functions.text import clean, null_if_empty, trim

# Normalized difficulty levels, in match priority order.
LEVELS = ("beginner", "intermediate", "advanced")

# Placeholder keywords and levels that are excluded from rankings.
EMPTY_LABELS = ("", "unknown", "Unknown")


def canonical_link(url: Column | str, base_url: str) -> Column:
    """Return the absolute URL without query string, fragment or trailing slash; null if empty."""
    absolute_url = F.regexp_replace(clean(url), r"^(?=www\.)", "https://")
    absolute_url = F.regexp_replace(absolute_url, "^(?=/)", base_url)
    return null_if_empty(trim(F.regexp_replace(absolute_url, r"(?s)/?[#?].*|/\z", "")))


def level_class(label: Column | str) -> Column:
    """Return the first of LEVELS that `label` contains (case-insensitive), or null."""
    lowered = F.lower(label)
    return F.coalesce(*(F.when(lowered.contains(level), level) for level in LEVELS))


def normalize_language(language: Column | str) -> Column:
    """Lowercase the language and trim surrounding ASCII spaces for comparison."""
    return F.lower(F.trim(language))


def is_informative(label: Column) -> Column:
    """Return true if `label` is not in EMPTY_LABELS; null for null input."""
    return ~label.isin(*EMPTY_LABELS)


def first_allowed(candidates: Column, allowed: Sequence[str]) -> Column:
    """Return the first element of `candidates` with an exact match in `allowed`, or null."""
    return F.get(F.filter(candidates, lambda candidate: candidate.isin(*allowed)), 0)
