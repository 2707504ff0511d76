"""Source feed definitions and the common schema that their rows are mapped to.

A mapped feed row has the COURSE_FIELDS columns, plus:

    feed         feed name
    row_id       unique within the feed, increasing within each file
    delivery_id  identifier of the source file
    received_at  arrival time of the source file
    reason       rejection reason, or null if importable; rejected rows have a null access_link
    raw          raw input that the rejection reason refers to
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "blank"
NO_LINK = "no_link"
TOO_FEW_FIELDS = "too_few_fields"

ARRIVAL_ORDER = ("received_at", "row_id")
DELIVERY_KEY = ["feed", "delivery_id"]


@dataclass(frozen=True)
class Feed:
    """A source feed, with its lookup name and the source name and URL stored on its courses."""

    name: str
    source_name: str
    source_url: str

    def columns(self) -> list[Column]:
        """Return the literal columns shared by all rows of this feed."""
        return [
            F.lit(self.name).alias("feed"),
            F.lit(self.source_name).alias("source_name"),
            F.lit(self.source_url).alias("source_url"),
        ]


MARKET = Feed("market", "Market CSV", "https://www.market.example")
CAMPUS = Feed("campus", "Campus CSV", "https://www.campus.example")
FEEDS = {feed.name: feed for feed in (MARKET, CAMPUS)}


def get_feed(name: str) -> Feed:
    """Look up a feed by name, ignoring case."""
    if name.lower() not in FEEDS:
        raise ValueError(
            f"Unknown source {name!r}; the sources are {', '.join(FEEDS)}."
        )
    return FEEDS[name.lower()]


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union the mapped rows of several feeds without deduplicating across sources."""
    return reduce(DataFrame.unionByName, feeds)


def filter_importable(feed_rows: DataFrame) -> DataFrame:
    """Return the mapped rows that have no rejection reason."""
    return feed_rows.filter(F.col("reason").isNull())


def is_processed() -> Column:
    """True for all rows except blank lines, which are excluded from import counts and reports."""
    return ~F.col("reason").eqNullSafe(BLANK)


def is_skipped() -> Column:
    """True for a processed row that cannot be imported."""
    return F.col("reason") != BLANK


def row_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the `processed` and `skipped` row counts."""
    return [
        F.count_if(is_processed()).alias("processed"),
        F.count_if(is_skipped()).alias("skipped"),
    ]
