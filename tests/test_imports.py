"""Tests that compare catalog imports with sequential upserts into an in-memory dictionary."""

import re
from collections import Counter

import pytest

from courseloom.catalog import flatten
from courseloom.ingest.header import map_records
from courseloom.queries import ingest, streaming
from courseloom.queries.inputs import RUN_TIME, Inputs
from courseloom.schema import COURSE_FIELDS
from tests.support import (
    assert_same_rows,
    make_timestamp,
    index_by_key,
    run_reference_query,
    collect_rows,
    read_table_rows,
    drop_columns,
    write_tables,
)

FEED_TABLES = {
    "market": ("header_feed", "record_id", "map_header_feed"),
    "campus": ("positional_feed", "line_id", "map_positional_feed"),
}


def key_of(row):
    return row["source_name"], row["access_link"]


def get_sorted_mapped_rows(data_dir, feed):
    table, id_col, query = FEED_TABLES[feed]
    raw_by_id = index_by_key(read_table_rows(data_dir, table), id_col)
    rows = [
        raw_by_id[row[id_col]] | row for row in run_reference_query(data_dir, query)
    ]
    return sorted(rows, key=lambda row: (row["received_at"], row[id_col]))


def upsert_sequentially(data_dir, rows, stamp=lambda row: RUN_TIME):
    catalog = {}
    for existing in run_reference_query(data_dir, "export_catalog_json"):
        existing |= {"stored_id": existing.pop("course_id"), "action": "kept"}
        catalog.setdefault(key_of(existing), []).append(existing)
    for row in rows:
        new_record = {"stored_id": None, "action": "inserted", "created_at": stamp(row)}
        for match in catalog.setdefault(key_of(row), [new_record]):
            match |= {name: row[name] for name in COURSE_FIELDS} | {
                "updated_at": stamp(row)
            }
            match["action"] = "updated" if match["stored_id"] else "inserted"
    return [match for matches in catalog.values() for match in matches]


def assert_merged(result, expected):
    assert all(
        re.fullmatch("[0-9a-f]{24}", course_id) for course_id in index_by_key(result)
    )
    assert all(row["stored_id"] in (None, row["course_id"]) for row in result)
    assert_same_rows(drop_columns(result, "course_id"), expected)


@pytest.mark.parametrize(
    "query, feed",
    [(ingest.upsert_catalog, "market"), (ingest.ingest_positional_feed, "campus")],
)
def test_feed_import_matches_sequential_upsert(spark, data_dir, query, feed):
    expected = upsert_sequentially(data_dir, get_sorted_mapped_rows(data_dir, feed))
    assert {row["action"] for row in expected} == {"kept", "updated", "inserted"}
    assert_merged(collect_rows(query(spark, data_dir)), expected)


def test_file_import_matches_sequential_upsert(spark, data_dir, tmp_path):
    files = index_by_key(read_table_rows(data_dir, "header_files"), "file_id")
    scanned = run_reference_query(data_dir, "scan_header_files")
    scanned.sort(key=lambda record: (record["file_id"], record["record_no"]))
    records = [
        record | files[record["file_id"]] | {"record_id": record_id, "delivery_id": 0}
        for record_id, record in enumerate(scanned)
    ]
    rows = get_sorted_mapped_rows(write_tables(tmp_path, header_feed=records), "market")
    result = collect_rows(ingest.ingest_header_files(spark, data_dir))
    assert_merged(result, upsert_sequentially(data_dir, rows))


def test_streaming_import_uses_record_timestamps(spark, data_dir):
    rows = get_sorted_mapped_rows(data_dir, "market")
    expected = upsert_sequentially(data_dir, rows, stamp=lambda row: row["received_at"])
    assert_merged(
        collect_rows(streaming.stream_header_upsert(spark, data_dir)), expected
    )


def test_rebuild_keeps_last_row_per_key(spark, data_dir):
    rows = get_sorted_mapped_rows(data_dir, "market") + get_sorted_mapped_rows(
        data_dir, "campus"
    )
    key_counts = Counter(map(key_of, rows))
    expected = [
        {name: row[name] for name in COURSE_FIELDS} | {"feed_rows": key_counts[key]}
        for key, row in {key_of(row): row for row in rows}.items()
    ]
    result = index_by_key(collect_rows(ingest.rebuild_catalog(spark, data_dir)))
    assert_same_rows(drop_columns(result.values(), "course_id"), expected)


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)
