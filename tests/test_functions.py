"""Example-based and property-based tests for column expressions. Malformed values are synthetic."""

import re
import unicodedata
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courseloom.functions.csv import has_stray_quote, split_fields, split_records
from courseloom.functions.dates import iso_text, parse_date, utc_date, utc_hour
from courseloom.functions.labels import canonical_link, level_class
from courseloom.functions.requests import is_course_id, whole_number
from courseloom.functions.text import WHITESPACE, clean, fingerprint, trim
from courseloom.functions.words import ascii_tokens, fold


def evaluate_expression(spark, expression, values, value_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, value_type)}))
    return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()


def given_text_batches(alphabet):
    texts = st.lists(st.text(alphabet, max_size=12), min_size=40, max_size=60)
    batch_settings = settings(max_examples=8, deadline=None, database=None)
    return lambda test: batch_settings(given(texts=texts)(test))


CASES = {
    "clean": (
        clean,
        {None: "", '\t""Spark""\n': "Spark", '" a "': " a ", "a\ufeffb": "ab"},
    ),
    "canonical_link": (
        lambda url: canonical_link(url, "https://example.com"),
        {
            "/course/x/?ref=1#top": "https://example.com/course/x",
            "www.example.org/a//": "https://www.example.org/a/",
            "example.org/A/": "example.org/A",
            "/a #one\ntwo": "https://example.com/a",
            "/": "https://example.com",
            "-": "-",
            "?ref=1": None,
            None: None,
        },
    ),
    "level_class": (
        level_class,
        {"Advanced Beginner": "beginner", "All Levels": None, None: None},
    ),
    "has_stray_quote": (
        has_stray_quote,
        {
            '"u,t,d";;': True,
            '"a,b",c': True,
            '"u",t': False,
            '"u,t': False,
            'u,"t"': False,
        },
    ),
    "split_records": (
        split_records,
        {
            '\ufeffa\r\n\r\n"b\r\nc",d\ne\rf': ["a", '"b\r\nc",d', "e\rf"],
            "\ufeff": [],
            "": [],
        },
    ),
    "ascii_tokens": (
        ascii_tokens,
        {
            "Programación C++ don't a_b 3D": ["programaci", "don", "a_b", "3d"],
            "Εισαγωγή": [],
        },
    ),
    "whole_number": (
        lambda text: whole_number(text, 20),
        {
            " 7 ": 7,
            "-3": -3,
            "-0": 20,
            "1.5": 20,
            "7\n": 20,
            "٣": 20,
            "1234567890": 20,
            None: 20,
        },
    ),
    "is_course_id": (
        is_course_id,
        {"aB" * 12: True, "ab" * 12 + "\n": False, "g" * 24: False},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(spark, name):
    expression, cases = CASES[name]
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def test_parse_date_accepts_all_supported_formats(spark):
    cases = {
        "2021-03-04": "2021-03-04T00:00:00.000Z",
        "2021-03-14 02:30:00": "2021-03-14T02:30:00.000Z",
        "2021-03-04T05:06:07.8Z": "2021-03-04T05:06:07.800Z",
        "2021-03-04T05:06:07-05:30": "2021-03-04T10:36:07.000Z",
        "3/4/2021": "2021-03-04T00:00:00.000Z",
        "February 29, 2024": "2024-02-29T00:00:00.000Z",
    }
    assert evaluate_expression(
        spark, lambda text: iso_text(parse_date(text)), list(cases)
    ) == [*cases.values()]


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "nan",
        "12:30",
        "2021",
        "2021-03",
        "2023-02-30",
        "2/30/2023",
        "0000-01-01",
    ]
    texts += [
        "February 30, 2023",
        "2021-03-04T25:00:00",
        "2021-03-04 ",
        "2021-03-04\n",
        "today",
    ]
    assert evaluate_expression(spark, parse_date, texts) == [None] * len(texts)


def test_timestamps_are_truncated_in_utc(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)]
    timestamp_type = pa.timestamp("us", "UTC")
    assert evaluate_expression(spark, iso_text, timestamps, timestamp_type) == [
        "1969-12-31T23:59:59.999Z"
    ]
    assert evaluate_expression(spark, utc_date, timestamps, timestamp_type) == [
        timestamps[0].date()
    ]
    assert evaluate_expression(spark, utc_hour, timestamps, timestamp_type) == [
        datetime(1969, 12, 31, 23, tzinfo=UTC)
    ]


def test_whitespace_covers_every_unicode_separator(spark):
    separators = "".join(
        c for c in map(chr, range(0x10000)) if unicodedata.category(c)[0] == "Z"
    )
    assert set(WHITESPACE) == set(separators + "\t\n\v\f\r\ufeff")
    assert evaluate_expression(spark, trim, [f"{separators}a b\u200b{separators}"]) == [
        "a b\u200b"
    ]


def parse_fields_by_quote_split(line):
    """Parse CSV fields by splitting on quote characters.

    Odd-indexed segments are quoted. An empty segment between two of them is an escaped quote.
    """
    segments = line.split('"')
    delimited_segments = (
        (
            segment
            if index % 2
            else segment.replace(",", "\0") or '"' * (0 < index < len(segments) - 1)
        )
        for index, segment in enumerate(segments)
    )
    return "".join(delimited_segments).split("\0")


@given_text_batches('a,"\\$ ')
def test_split_fields_matches_reference_parser(spark, texts):
    assert evaluate_expression(spark, split_fields, texts) == [
        parse_fields_by_quote_split(text) for text in texts
    ]


def test_split_fields_does_not_truncate_long_field(spark):
    text = 'say ""hi"", ' * 100_000
    assert evaluate_expression(spark, split_fields, [f'a,"{text}"']) == [
        ["a", text.replace('""', '"')]
    ]


@given_text_batches(
    "aÉệǖñ\u0301\u0323ガカ\u3099Ώйक\u093f한가\u1112\u1161\u11ab豈\U0002f800🎓 "
)
def test_fold_matches_unicode_normalization(spark, texts):
    def normalize_text(text):
        decomposed = unicodedata.normalize("NFD", text.lower())
        without_marks = "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )
        return unicodedata.normalize("NFC", without_marks)

    assert evaluate_expression(spark, fold, texts) == [
        normalize_text(text) for text in texts
    ]


def test_fingerprint_distinguishes_nulls_and_element_boundaries(spark):
    values = [
        None,
        [],
        [None],
        [""],
        ["a", "b"],
        ["ab"],
        ["b", "a"],
        ["a", None],
        [None, "a"],
    ]
    digests = evaluate_expression(
        spark, lambda value: F.hex(fingerprint(value)), values, pa.list_(pa.string())
    )
    assert len(set(digests)) == len(values)
    assert all(re.fullmatch("[0-9A-F]{32}", digest) for digest in digests)
