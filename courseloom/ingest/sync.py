"""Processing of sync requests, each of which imports one delivery of one feed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.ingest.feeds import (
    ARRIVAL_ORDER,
    DELIVERY_KEY,
    FEEDS,
    filter_importable,
    row_count_aggregates,
)
from courseloom.ingest.merge import get_latest_per_key, with_new_ids
from courseloom.ingest.reports import with_outcomes
from courseloom.operators.joins import skew_join
from courseloom.sources.scratch import materialize, materialize_with_count

REPORT_COLUMNS = [
    "sync_id",
    "feed",
    "status",
    "processed",
    "skipped",
    "upserted",
    "modified",
]


@dataclass(frozen=True)
class SyncResult:
    """The sync report (one row per request) and the rows to upsert (one per key)."""

    report: DataFrame
    incoming: DataFrame
    changes_catalog: bool


def resolve_feed_name() -> Column:
    """Resolve a request's feed_name to a known feed, ignoring case; null if there is no match."""
    name = F.lower("feed_name")
    return F.when(name.isin(*FEEDS), name).alias("feed")


def compute_sync_result(
    requests: DataFrame, feed_rows: DataFrame, courses: DataFrame
) -> SyncResult:
    """Compute, in a single batch, the result of running the sync requests sequentially.

    A key is inserted by the first request that imports it and takes its content from the last, so
    only the first and last request for each delivery need to be joined to that delivery's rows.
    """
    request_order = F.struct("requested_at", "sync_id").alias("turn")
    syncs = requests.select(
        "sync_id", request_order, resolve_feed_name(), "delivery_id"
    ).distinct()
    request_bounds = syncs.groupBy(*DELIVERY_KEY).agg(
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn")
    )
    feed_rows = materialize(feed_rows.drop("raw"), "feed-rows")
    incoming = get_latest_per_key(
        skew_join(filter_importable(feed_rows), request_bounds, DELIVERY_KEY),
        F.min("first_turn")["sync_id"].alias("sync_id"),
        order=("last_turn", *ARRIVAL_ORDER),
    )
    incoming, key_count = materialize_with_count(
        with_new_ids(incoming, courses), "incoming"
    )

    row_counts = feed_rows.groupBy(*DELIVERY_KEY).agg(*row_count_aggregates())
    insert_counts = incoming.filter("new_id IS NOT NULL").groupBy("sync_id").count()
    counts = skew_join(syncs, row_counts, DELIVERY_KEY, "left").join(
        insert_counts, "sync_id", "left"
    )
    status = (
        F.when(F.isnull("feed"), "unknown_source")
        .when(F.isnull("processed"), "missing_file")
        .otherwise("ok")
    )
    report = (
        with_outcomes(counts, "count")
        .withColumn("status", status)
        .select(*REPORT_COLUMNS)
    )
    return SyncResult(report, incoming, changes_catalog=key_count > 0)
