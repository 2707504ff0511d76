"""Write streams to a store with exactly-once semantics.

Each micro-batch is committed as one version, labelled with its batch ID. Spark replays the last
batch on restart: a committed batch is skipped, and an uncommitted one left no visible writes.

None of the streams sets a watermark, because late rows must not be dropped. Their state holds
one row per key; see `STREAMING_CONF` for storing it on disk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courseloom.operators.joins import filter_by_batch_keys
from courseloom.sources.scratch import materialize, scratch_scope
from courseloom.sources.store import Draft, Store, upsert_rows


def start(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    write_batch: Callable[[DataFrame, Draft], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each batch of new or updated rows to `write_batch`, resuming from the stream's checkpoint.

    With a `trigger_interval` such as "5 minutes", the stream runs until it is stopped. Otherwise
    it processes all available data and terminates.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_id = f"{stream_name}-{batch_id}"
        with scratch_scope(store.spark):
            # Materialize replayed batches too: Spark only saves state when the batch is computed.
            batch_df = materialize(batch_df, "batch")
            if not store.has_version(commit_id):
                with store.commit(commit_id) as draft:
                    write_batch(batch_df, draft)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.location}/_streams/{stream_name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )


def await_all_streams(*queries: StreamingQuery) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def upsert_details(
    store: Store,
    draft: Draft,
    table: str,
    changes: DataFrame,
    group_keys: Sequence[str],
    detail_key: str,
) -> DataFrame:
    """Upsert `changes` on the group and detail keys, and return all rows of the affected groups."""
    keys = [*group_keys, detail_key]
    draft.upsert(table, changes, keys)
    if not store.has_table(table):
        return changes
    return upsert_rows(
        filter_by_batch_keys(store.read(table, keys), changes, group_keys),
        changes,
        keys,
    )
