"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from courseloom.queries.definitions import render_sql
from courseloom.schema import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)

# Treat small tables as large: disable size-based broadcasts and partition coalescing.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_timestamp(**offset):
    return BASE_TIMESTAMP + timedelta(**offset)


def course_id(number):
    return f"{number:024x}"


def course(number, **fields):
    return {
        "course_id": course_id(number),
        "title": f"Course {number}",
        "short_description": "",
        "keywords": [],
        "language": "English",
        "level": "Mixed",
        "source": {"name": "Market CSV", "url": "https://www.market.example"},
        "access_link": f"https://www.market.example/course/{number}",
        "external_id": str(number),
        "created_at": make_timestamp(days=-400, minutes=number),
        "updated_at": make_timestamp(days=-300),
        **fields,
    }


def create_arrow_table(name, rows):
    columns = TABLE_SCHEMAS[name].replace(
        "<name: string, url: string>", "(name string, url string)"
    )
    columns = (
        columns.replace("array<", "")
        .replace(">", "[]")
        .replace("timestamp", "timestamptz")
    )
    connection = duckdb.connect()
    connection.execute(f"CREATE TABLE shape ({columns})")
    return pa.Table.from_pylist(
        list(rows), connection.table("shape").to_arrow_table().schema
    )


def write_tables(folder, part=0, **tables):
    """Write one Parquet file per given table. Part 0 also creates the remaining tables as empty."""
    for name in TABLE_SCHEMAS if part == 0 else tables:
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            table_dir / f"{part}.parquet",
        )
    return str(folder)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def create_df(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows), TABLE_SCHEMAS[name])


def collect_rows(df):
    return df.toArrow().to_pylist()


def index_by_key(rows, key="course_id"):
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_sql(data_dir, statement):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
            name
        )
    return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir, query_name):
    return run_sql(data_dir, render_sql(query_name)).to_pylist()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal as multisets, rounding floats to nine decimals."""
    actual, expected = (
        Counter(map(_normalize_value, rows)) for rows in (actual, expected)
    )
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {sorted(unexpected, key=repr)[:2]}\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return value


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


@contextmanager
def session_setting(spark, name, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
