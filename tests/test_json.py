"""Tests for parsing JSON bodies. Malformed and malicious bodies are synthetic test data."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courseloom.ingest.submissions import validate
from courseloom.queries import all_queries
from tests.support import (
    make_timestamp,
    index_by_key,
    course,
    create_df,
    collect_rows,
    write_tables,
)

DESCRIPTION = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda omicron sigma upsilon"
JSON_MEMBERS = f'"shortDescription":"{DESCRIPTION}","language":"English"'

JSON_FRAGMENTS = [
    '{"title":"a"}',
    "{}",
    *'{}[],:" \\',
    '"seal"',
    '"items"',
    "1",
    "01",
    "NaN",
    "\x01",
    "'",
]
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 9) | st.text('a"\\{é\n', max_size=3),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(
        st.sampled_from(["title", "source", "name", "k"]), children, max_size=3
    ),
    max_leaves=6,
)


@st.composite
def damaged_bodies(draw):
    body = json.dumps(
        {"source": draw(JSON_VALUES), "title": draw(JSON_VALUES)}
    ).replace("name", "k")
    for _ in range(draw(st.integers(0, 2))):
        start = draw(st.integers(0, len(body)) | st.just(len(body)))
        fragment = "".join(draw(st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=4)))
        body = body[:start] + fragment + body[start + draw(st.integers(0, 2)) :]
    return body


def is_json_object(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(body, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def make_submissions(bodies):
    return [
        {"submission_id": n, "submitted_at": make_timestamp(), "body": b}
        for n, b in enumerate(bodies)
    ]


def run_validation(spark, bodies):
    rows = collect_rows(
        validate(create_df(spark, "course_submissions", make_submissions(bodies)))
    )
    return sorted(rows, key=lambda row: row["submission_id"])


@settings(max_examples=12, deadline=None, database=None)
@given(
    bodies=st.lists(
        damaged_bodies() | JSON_VALUES.map(json.dumps), min_size=40, max_size=60
    )
)
def test_malformed_status_matches_strict_parser(spark, bodies):
    parseable_flags = [
        row["status"] != "malformed" for row in run_validation(spark, bodies)
    ]
    assert dict(zip(bodies, parseable_flags)) == {
        body: is_json_object(body) for body in bodies
    }


def test_duplicate_keys_use_last_value_and_json_types_are_distinguished(spark):
    bodies = [
        '{"title":{},"title":"{}","source":{"name":null,"name":2.5},"level":false}',
        '{"title":{"k":1,"k":2}}',
        '{"title":"null","keywords":["\\"a\\"",null,7]}',
    ]
    duplicated, nested, quoted = run_validation(spark, bodies)
    assert [duplicated[name] for name in ("title", "source_name", "level")] == [
        "{}",
        "2.5",
        "false",
    ]
    assert (nested["status"], nested["problem"]) == (
        "invalid",
        "unusable value in title",
    )
    assert (quoted["title"], quoted["keywords"]) == ("null", ['"a"', None, "7"])


@pytest.mark.parametrize(
    "name, expected",
    [
        ("insert_submissions", {0: "malformed", 1: "malformed", 2: "inserted"}),
        ("refused_submissions", {0: "malformed", 1: "malformed"}),
        ("stream_submission_intake", {2: None}),
        ("stream_new_course_neighbours", {2: None}),
    ],
)
def test_json_injection_cannot_escape_wrapper(spark, tmp_path, name, expected):
    bodies = [
        "{" + JSON_MEMBERS + "},{}]}",
        "{" + JSON_MEMBERS + '},{}],"x":[1',
        "{" + JSON_MEMBERS + ',"source":{"name":"a","x":{"k":1,"k":2}}}',
    ]
    data_dir = write_tables(
        tmp_path, courses=[course(1)], course_submissions=make_submissions(bodies)
    )
    rows = index_by_key(
        collect_rows(all_queries()[name](spark, data_dir)), "submission_id"
    )
    assert {
        submission_id: row.get("status") for submission_id, row in rows.items()
    } == expected
