"""Streaming queries that monitor hourly feed volume and delivery sync status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courseloom.functions.dates import utc_hour
from courseloom.ingest.feeds import (
    CAMPUS,
    DELIVERY_KEY,
    MARKET,
    is_processed,
    row_count_aggregates,
    union_feeds,
)
from courseloom.ingest.header import map_records
from courseloom.ingest.positional import validate_lines
from courseloom.ingest.sync import resolve_feed_name
from courseloom.operators.joins import skew_join
from courseloom.sources.store import Draft, Store
from courseloom.streaming.runner import start, upsert_details

HOURLY_COUNTS_TABLE = "hourly_counts"
HOURLY_LINKS_TABLE = "hourly_links"
DELIVERIES_TABLE = "deliveries"
DELIVERY_EVENTS_TABLE = "delivery_events"

HOUR_KEY = ["feed", "hour_start"]
SYNC_DEADLINE_HOURS = 24


def start_hourly_counts(
    store: Store,
    records: DataFrame,
    lines: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts processed rows, skipped rows and distinct links per feed and hour.

    State is keyed by hour and link, so no single row has to hold an unbounded set of links.
    """
    input_cols = ["feed", "received_at", "reason", "access_link"]
    link_counts = (
        union_feeds(
            map_records(records).select(*input_cols),
            validate_lines(lines).select(*input_cols),
        )
        .filter(is_processed())
        .groupBy("feed", utc_hour("received_at").alias("hour_start"), "access_link")
        .agg(*row_count_aggregates())
    )

    def write_batch(changes: DataFrame, draft: Draft) -> None:
        hourly_links = upsert_details(
            store, draft, HOURLY_LINKS_TABLE, changes, HOUR_KEY, "access_link"
        )
        hourly_counts = hourly_links.groupBy(*HOUR_KEY).agg(
            F.sum("processed").alias("processed"),
            F.sum("skipped").alias("skipped"),
            F.count("access_link").alias("links"),
        )
        draft.upsert(HOURLY_COUNTS_TABLE, hourly_counts, HOUR_KEY)

    return start(link_counts, store, "hourly-counts", write_batch, trigger_interval)


def read_hourly_counts(store: Store) -> DataFrame:
    """Read the counts maintained by `start_hourly_counts`."""
    return store.read(HOURLY_COUNTS_TABLE, HOUR_KEY)


def start_sync_monitor(
    store: Store,
    records: DataFrame,
    lines: DataFrame,
    sync_calls: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that tracks the sync calls between each delivery's arrival and its deadline.

    Late data can move a delivery's arrival time earlier, and a call can arrive before its delivery.
    Calls are therefore stored as rows, and each micro-batch recomputes the deliveries it affects.
    """
    arrival_streams = (
        df.select(
            F.lit(feed.name), "delivery_id", F.lit(None).cast("long"), "received_at"
        )
        for feed, df in ((MARKET, records), (CAMPUS, lines))
    )
    sync_events = sync_calls.select(
        resolve_feed_name(), "delivery_id", "sync_id", "requested_at"
    ).dropna()
    events = (
        union_feeds(
            *(
                df.toDF(*DELIVERY_KEY, "sync_id", "at")
                for df in (*arrival_streams, sync_events)
            )
        )
        .groupBy(*DELIVERY_KEY, "sync_id")
        .agg(F.min("at").alias("at"))
    )

    def write_batch(changes: DataFrame, draft: Draft) -> None:
        delivery_events = upsert_details(
            store, draft, DELIVERY_EVENTS_TABLE, changes, DELIVERY_KEY, "sync_id"
        )
        draft.upsert(
            DELIVERIES_TABLE, _compute_delivery_states(delivery_events), DELIVERY_KEY
        )

    return start(events, store, "sync-watch", write_batch, trigger_interval)


def _compute_delivery_states(events: DataFrame) -> DataFrame:
    arrivals = events.filter("sync_id IS NULL").selectExpr(
        *DELIVERY_KEY, "at AS received_at"
    )
    delay_micros = F.unix_micros("at") - F.unix_micros("received_at")
    is_on_time_sync = F.isnotnull("sync_id") & delay_micros.between(
        0, SYNC_DEADLINE_HOURS * 3600 * 10**6
    )
    return (
        skew_join(events, arrivals, DELIVERY_KEY)
        .groupBy(*DELIVERY_KEY, "received_at")
        .agg(
            F.count_if(is_on_time_sync).alias("syncs"),
            F.min(F.when(is_on_time_sync, F.col("at"))).alias("first_sync_at"),
        )
    )


def read_delivery_states(store: Store) -> DataFrame:
    """Read the delivery states maintained by `start_sync_monitor`."""
    return store.read(DELIVERIES_TABLE, DELIVERY_KEY)
