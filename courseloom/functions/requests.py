"""Parsing and validation of raw string request parameters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(text: Column | str, default: int) -> Column:
    """Parse a possibly negative integer of up to nine digits; `default` if zero or invalid."""
    number = F.regexp_extract(text, r"^ *(-?[0-9]{1,9}) *\z", 1).try_cast("long")
    return F.coalesce(F.nullifzero(number), F.lit(default))


def is_course_id(text: Column) -> Column:
    """Return true if `text` is exactly 24 hex digits (case-insensitive); null for null input."""
    return text.rlike(r"^[0-9a-fA-F]{24}\z")


def page_count(total: Column, page_size: Column) -> Column:
    """Return the page count for `total` rows, at least 1; null if `page_size` is not positive."""
    return F.when(page_size > 0, F.greatest(F.lit(1), F.ceil(total / page_size)))
