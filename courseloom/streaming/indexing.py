"""Streaming query that incrementally adds new courses to the search index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courseloom.plans.indexing import SEARCH_INDEX, by_term, has_index, write_analyzer
from courseloom.search.index import (
    ENTRY_COLUMNS,
    INDEXED_FIELDS,
    Analyzer,
    build_index_entries,
)
from courseloom.sources.scratch import materialize
from courseloom.sources.store import Draft, Store
from courseloom.streaming.runner import start

TERM_STATS_TABLE = "term_stats"


def start_indexing(
    store: Store,
    courses: DataFrame,
    analyzer: Analyzer,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends index entries for incoming courses and updates term statistics.

    Micro-batches never read the stored tables. Each appends partial aggregates, merged on read.
    """

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        entries = materialize(
            build_index_entries(batch, analyzer, carry=["created_at"]), "entries"
        )
        partial_stats = entries.selectExpr(
            "term", "1L AS df", "tf AS occurrences", "created_at AS first_created"
        )
        if not has_index(store):
            write_analyzer(draft, analyzer)
        draft.append(SEARCH_INDEX, by_term(entries.select(*ENTRY_COLUMNS)))
        draft.append(TERM_STATS_TABLE, _merge_term_stats(partial_stats))

    documents = courses.select("course_id", "created_at", *INDEXED_FIELDS)
    return start(documents, store, "indexing", write_batch, trigger_interval)


def read_term_stats(store: Store) -> DataFrame:
    """Read the term statistics maintained by `start_indexing`."""
    return _merge_term_stats(store.read(TERM_STATS_TABLE))


def _merge_term_stats(partial_stats: DataFrame) -> DataFrame:
    return partial_stats.groupBy("term").agg(
        F.sum("df").alias("df"),
        F.sum("occurrences").alias("occurrences"),
        F.min("first_created").alias("first_created"),
    )
