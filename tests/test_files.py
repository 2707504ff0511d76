"""Tests for reading feed files from disk. Malformed files are synthetic test data."""

import csv
import io
import random

import pytest
from pyspark.errors import AnalysisException, PySparkException

from courseloom.ingest.header import COLUMNS_BY_HEADER, CsvFiles
from courseloom.plans import screening
from courseloom.sources import files
from courseloom.sources.tables import read_table
from tests.support import (
    make_timestamp,
    create_df,
    collect_rows,
    session_setting,
    read_table_rows,
)

COLUMNS = list(COLUMNS_BY_HEADER.values())


def parse_with_csv_module(content):
    # Mask lone CRs, which the csv module would treat as record terminators.
    text = content.removeprefix("\ufeff").replace("\r\n", "\0").replace("\r", "\1")
    header, *records = [
        *filter(None, csv.reader(io.StringIO(text.replace("\0", "\r\n"))))
    ] or [[]]
    row_dicts = (dict(zip(header, record)) for record in records)
    return [
        {
            name: row.get(key, "").replace("\1", "\r") or None
            for key, name in COLUMNS_BY_HEADER.items()
        }
        for row in row_dicts
    ]


def test_table_and_folder_readers_match_csv_module(spark, data_dir, tmp_path):
    file_rows = sorted(
        read_table_rows(data_dir, "header_files"), key=lambda file: file["file_id"]
    )
    expected = [
        record
        for file in file_rows
        for record in parse_with_csv_module(file["content"])
    ]
    for index, file in enumerate(file_rows):
        (tmp_path / f"{index:04}.csv").write_bytes(file["content"].encode())

    table_df = CsvFiles.in_contents(read_table(spark, data_dir, "header_files")).records
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        folder_df = CsvFiles.in_folder(spark, tmp_path).records
    for records_df in (table_df, folder_df):
        assert (
            collect_rows(records_df.orderBy("record_id").select(*COLUMNS)) == expected
        )


def test_quoted_field_can_span_multiple_splits(spark, tmp_path):
    description = "\r\n".join(f'line {number}, "quoted"\n' for number in range(400))
    with open(tmp_path / "feed.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [["id", "desc"], [1, description], [2, "short"], [3, description]]
        )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        assert (
            files.read_lines(spark, tmp_path).select("place.split").distinct().count()
            > 5
        )
        records_df = CsvFiles.in_folder(spark, tmp_path).records
    assert records_df.orderBy("record_id").select("id", "description").collect() == [
        ("1", description),
        ("2", "short"),
        ("3", description),
    ]


def scan_record(text, start):
    """Return the fields of the record at `start` (None if malformed) and the next record's offset."""
    fields, pos = [], start
    while True:
        value, is_quoted = "", text.startswith('"', pos)
        if is_quoted:
            while (end := text.find('"', pos + 1)) >= 0:
                value, pos = value + text[pos + 1 : end], end + 1
                if not text.startswith('"', pos):
                    break
                value += '"'
        while pos < len(text) and not text.startswith((",", "\n", "\r\n"), pos):
            if is_quoted:
                return None, (text + "\n").index("\n", start) + 1
            value, pos = value + text[pos], pos + 1
        fields.append(value)
        if not text.startswith(",", pos):
            return fields, (text + "\n").index("\n", pos) + 1
        pos += 1


def scan_file(content):
    text = content.removeprefix("\ufeff")
    pos = 0
    records = []
    while pos < len(text):
        is_empty = text.startswith(("\n", "\r\n"), pos)
        fields, pos = scan_record(text, pos)
        records += [] if is_empty else [fields]
    header, *records = records or [None]
    return header or [], records


def test_file_validation_accounts_for_every_record(
    spark, tmp_path, store, nothing_is_small
):
    rng, folder = random.Random(1), tmp_path / "files"
    header_with_duplicates = '\N{BYTE ORDER MARK}"title",,course_url,x,x,course_url\r\n'
    headers = ["course_url,title\n", header_with_duplicates, '"title"x\n', ""]
    fragments = ['"', '"', '""', ",", ",", "a", "b", "\n", "\n", "\r\n"]
    contents = ["", "\ufeff\n"]
    contents += [
        headers[n % 4] + "".join(rng.choices(fragments, k=n * n)) for n in range(30)
    ]
    folder.mkdir()
    for index, content in enumerate(contents):
        (folder / f"{index:02} é.csv").write_bytes(content.encode())

    expected_reports, expected_titles = [], []
    for header, records in map(scan_file, contents):
        well_formed = [record for record in records if record is not None]
        row_dicts = [dict(reversed([*zip(header, record)])) for record in well_formed]
        rows_with_url = [
            row
            for row in row_dicts
            if row.get("course_url", "").strip().strip('"').strip()
        ]
        expected_titles += [row.get("title") or None for row in rows_with_url]
        counts = (
            len(records),
            len(records) - len(well_formed),
            len(well_formed) - len(rows_with_url),
            len(rows_with_url),
        )
        field_count_diffs = [len(record) - len(header) for record in well_formed]
        known_columns = set(COLUMNS_BY_HEADER)
        column_diffs = sorted(known_columns - set(header)), sorted(
            set(header) - known_columns - {""}
        )
        expected_reports.append(
            (
                *column_diffs,
                *counts,
                sum(n < 0 for n in field_count_diffs),
                sum(n > 0 for n in field_count_diffs),
            )
        )

    rows = [
        {"file_id": n, "received_at": make_timestamp(), "content": text}
        for n, text in enumerate(contents)
    ]
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        lines = files.read_lines(spark, folder).toArrow()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "read_lines", lambda *_: spark.createDataFrame(lines))
        folder_files = CsvFiles.in_folder(spark, folder)
    for csv_files in (
        CsvFiles.in_contents(create_df(spark, "header_files", rows)),
        folder_files,
    ):
        report_df = screening.validate_files(store, csv_files)
        assert (
            report_df.orderBy("delivery_id").drop("delivery_id").collect()
            == expected_reports
        )
        importable_df = store.read(screening.IMPORTABLE_RECORDS_TABLE).orderBy(
            "record_id"
        )
        assert [row.title for row in importable_df.collect()] == expected_titles
        quarantined_count = store.read(screening.QUARANTINED_RECORDS_TABLE).count()
        assert quarantined_count + len(expected_titles) == sum(
            report[2] for report in expected_reports
        )


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        CsvFiles.in_folder(spark, tmp_path / "absent")


def test_catalog_json_requires_only_course_id(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"course_id": "a", "extra": 1}\n')
    (course,) = collect_rows(files.read_catalog_json(spark, tmp_path))
    assert [name for name, value in course.items() if value is not None] == [
        "course_id"
    ]

    (tmp_path / "b.json").write_text('{"title": "No id"}\n')
    with pytest.raises(PySparkException, match="no course_id"):
        files.read_catalog_json(spark, tmp_path).collect()
