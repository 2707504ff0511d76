"""Tests that streaming output is independent of batching, input order, restarts and replays."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from courseloom.plans.answering import build_response
from courseloom.queries import all_queries
from courseloom.queries.inputs import Inputs
from courseloom.sources.tables import stream_table
from courseloom.streaming.imports import read_live_catalog, start_market_import
from courseloom.streaming.runner import await_all_streams
from tests.support import make_timestamp, course, write_tables

OLD_EPOCH_SECONDS = 1_500_000_000

STREAMED_TABLES = {
    "stream_served_catalog": ["header_feed", "positional_feed", "course_submissions"],
    "stream_header_upsert": ["header_feed"],
    "stream_positional_ingest": ["positional_feed"],
    "stream_submission_intake": ["course_submissions"],
    "stream_ingest_counts": ["header_feed", "positional_feed"],
    "stream_sync_lag": ["header_feed", "positional_feed", "sync_requests"],
    "stream_catalog_stats": ["header_feed"],
    "stream_daily_top_courses": ["course_requests"],
    "stream_search_index": ["courses"],
    "stream_new_course_neighbours": ["course_submissions"],
}


def remove_last_checkpoint_commit(store):
    """Simulate each stream stopping after the store commit but before Spark's checkpoint commit."""
    for commits_dir in Path(store.location).rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def make_feed_record(number, **fields):
    return {
        "record_id": number,
        "delivery_id": number,
        "received_at": make_timestamp(),
        **fields,
    }


def raise_connection_error(*_):
    raise OSError("Connection lost")


def test_late_arriving_rows_supersede_served_submission(spark, tmp_path, store):
    def make_submission_tables(title, hours):
        body = (
            f'{{"title":"{title}","source":{{"name":"Market CSV"}},"accessLink":"x"}}'
        )
        row = {
            "submission_id": hours,
            "submitted_at": make_timestamp(hours=hours),
            "body": body,
        }
        return {"course_submissions": [row]}

    batches = {
        "Later": make_submission_tables("Later", 5),
        "Earlier": make_submission_tables("Earlier", 2),
        "Fed": {"header_feed": [make_feed_record(1, title="Fed", course_url="x")]},
    }
    course_ids = set()
    for part, (title, tables) in enumerate(batches.items()):
        data_dir = write_tables(tmp_path / "input", part, **tables)
        all_queries()["stream_served_catalog"](spark, data_dir, store.location)
        (served_course,) = build_response(store, "later earlier fed").first().courses
        assert served_course.title == title
        course_ids.add(served_course.course_id)
    assert len(course_ids) == 1


def test_micro_batches_do_not_rewrite_full_catalog(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path / "input", courses=[course(n) for n in range(1_000)]
    )
    for n in range(1, 21):
        record = make_feed_record(n, course_url=f"/course/{n}")
        write_tables(data_dir, part=n, header_feed=[record])
    courses = Inputs(spark, data_dir).courses()
    await_all_streams(
        start_market_import(
            store, stream_table(spark, data_dir, "header_feed", 1), courses
        )
    )
    assert store.has_version("market-import-20")
    assert read_live_catalog(store, courses).filter("action = 'updated'").count() == 20
    files = Path(store.location).glob("0*/*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) < 40
