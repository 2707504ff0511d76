"""Streaming queries that incrementally update analytics aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courseloom.analytics.stats import (
    COUNT_KEY,
    COUNTED_COLUMNS,
    ranked_stats,
    value_counts,
)
from courseloom.catalog import flatten
from courseloom.functions.dates import utc_date
from courseloom.operators.joins import filter_by_batch_keys
from courseloom.operators.ranking import top_k
from courseloom.sources.scratch import materialize
from courseloom.sources.store import Draft, Store
from courseloom.streaming.imports import make_batch_merger, aggregate_market_changes
from courseloom.streaming.runner import start

COUNTED_COURSES_TABLE = "counted_courses"
VALUE_COUNTS_TABLE = "value_counts"
DAILY_VIEWS_TABLE = "daily_views"

VIEW_KEY = ["view_date", "course_id"]


def start_live_stats(
    store: Store,
    records: DataFrame,
    courses: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates catalog statistics as market records arrive.

    The initial catalog, `courses`, is aggregated once on first start. Each micro-batch appends only
    deltas: -1 for a changed course's old values and +1 for its new ones.
    """
    merge_batch = make_batch_merger(courses)
    if not store.has_table(VALUE_COUNTS_TABLE):
        initial_values = (
            flatten(courses).select("course_id", *COUNTED_COLUMNS).orderBy("course_id")
        )
        with store.commit("live-stats-start") as draft:
            draft.replace(
                VALUE_COUNTS_TABLE,
                value_counts(draft.replace(COUNTED_COURSES_TABLE, initial_values)),
            )

    def write_batch(changes: DataFrame, draft: Draft) -> None:
        new_values = merge_batch(changes).select("course_id", *COUNTED_COLUMNS)
        new_values = materialize(new_values, "touched")
        old_values = filter_by_batch_keys(
            store.read(COUNTED_COURSES_TABLE, ["course_id"]), new_values, ["course_id"]
        )
        deltas = new_values.selectExpr("*", "1 AS sign").union(
            old_values.selectExpr("*", "-1")
        )
        draft.upsert(COUNTED_COURSES_TABLE, new_values, ["course_id"])
        draft.append(
            VALUE_COUNTS_TABLE, value_counts(deltas, F.col("sign")).filter("n != 0")
        )

    return start(
        aggregate_market_changes(records),
        store,
        "live-stats",
        write_batch,
        trigger_interval,
    )


def read_live_stats(store: Store) -> DataFrame:
    """Return catalog statistics from the counts maintained by `start_live_stats`."""
    counts = (
        store.read(VALUE_COUNTS_TABLE).groupBy(*COUNT_KEY).agg(F.sum("n").alias("n"))
    )
    return ranked_stats(materialize(counts.filter("n > 0"), "value-counts"))


def start_view_counts(
    store: Store,
    requests: DataFrame,
    courses: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts distinct detail requests per day for each course in `courses`."""
    views = (
        requests.filter("route = 'detail' AND course_id IS NOT NULL")
        .dropDuplicates(["request_id"])
        .groupBy(
            utc_date("requested_at").alias("view_date"),
            F.lower("course_id").alias("course_id"),
        )
        .agg(F.count("*").alias("views"))
    )

    def write_batch(changes: DataFrame, draft: Draft) -> None:
        titles = filter_by_batch_keys(
            courses.select("course_id", "title"), changes, ["course_id"]
        )
        draft.upsert(DAILY_VIEWS_TABLE, changes.join(titles, "course_id"), VIEW_KEY)

    return start(views, store, "view-counts", write_batch, trigger_interval)


def read_most_viewed(store: Store, k: int = 10) -> DataFrame:
    """Return the top `k` courses per day from the counts maintained by `start_view_counts`."""
    views = store.read(DAILY_VIEWS_TABLE, VIEW_KEY)
    ranked = top_k(views, ["view_date"], [F.desc("views"), "course_id"], k)
    return ranked.select("view_date", "position", "course_id", "title", "views")
