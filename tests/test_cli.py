"""Test the CLI end to end, from synthetic feed files to browsing, recommendations and export."""

import json
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from courseloom.cli import build_parser, run
from tests.support import assert_same_rows, run_reference_query

PYTHON_DESCRIPTION = "Learn Python programming with functions, classes, modules, packages and small projects"
BAKING_DESCRIPTION = "Bake sourdough bread at home: starters, kneading, proofing, shaping, scoring and ovens"

MARKET_CSV = f"""title,course_url,desc,language,level
Python for Beginners,/course/python/?ref=1,"{PYTHON_DESCRIPTION}",English,Beginner Level
Bread,/course/bread,"{BAKING_DESCRIPTION}",English,All Levels
No link,,text,English,
"""
CAMPUS_CSV = (
    f'https://c.example/py,Python Revisited,Org,,,Code,,"{PYTHON_DESCRIPTION}",'
    "2 hours,English,Mixed,,5,3/4/2021;\r\n"
    "\r\n"
    "https://c.example/es,Python Uno,Org,,,Code,,Hola, mundo,2 hours,Spanish,Mixed,,5,-\r\n"
    "cut,short\r\n"
)


@pytest.fixture
def command(spark, tmp_path):
    output_ids = count()

    def run_command(*args, store=("--store", tmp_path / "store")):
        output_dir = tmp_path / f"output-{next(output_ids)}"
        run(
            spark,
            build_parser().parse_args(
                map(str, [*args, *store, "--output", output_dir])
            ),
        )
        return pq.read_table(output_dir).to_pylist()

    return run_command


@pytest.fixture
def feeds(tmp_path):
    (tmp_path / "market.csv").write_text(MARKET_CSV)
    (tmp_path / "campus.csv").write_bytes(CAMPUS_CSV.encode())
    return tmp_path / "market.csv", tmp_path / "campus.csv"


def get_titles(rows):
    return [row["title"] for row in rows]


def get_page_courses(responses):
    (response,) = responses
    return response["courses"]


def test_catalog_commands_end_to_end(command, feeds):
    for source, path, run_date in zip(
        ("Market", "CAMPUS"), feeds, ("2025-01-01", "2025-01-02")
    ):
        (report,) = command("import", source, path, "--run-time", run_date)
        assert (report["processed"], report["skipped"], report["upserted"]) == (3, 1, 2)

    first_page = command("browse", "--language", "English", "--page-size", 1)
    assert get_titles(get_page_courses(first_page)) == ["Python Revisited"]
    assert (first_page[0]["total"], first_page[0]["pages"]) == (3, 3)
    filtered_page = command("browse", "--category", "Code", "--language", "Spanish")
    assert get_titles(get_page_courses(filtered_page)) == ["Python Uno"]
    assert [row["n"] for row in command("stats") if row["dimension"] == "total"] == [4]

    command("index")
    matches = get_page_courses(
        command("search", "python -revisited", "--language", "English")
    )
    assert get_titles(matches) == ["Python for Beginners"]
    assert get_titles(command("course", matches[0]["course_id"].upper())) == get_titles(
        matches
    )
    assert [row["status"] for row in command("course", "no-id")] == ["invalid"]
    languages = [
        row["value"] for row in command("facets") if row["facet"] == "language"
    ]
    assert languages == ["English", "Spanish"]

    (export,) = command("export")
    part_files = Path(urlparse(export["folder"]).path).glob("*.json")
    documents = [
        json.loads(line)
        for part in part_files
        for line in part.read_text().splitlines()
    ]
    sources = sorted(document["source"]["name"] for document in documents)
    assert sources == ["Campus CSV"] * 2 + ["Market CSV"] * 2

    assert command("remove-source", "Campus CSV") == [{"deleted": 2}]
    assert get_titles(get_page_courses(command("search", "python"))) == [
        "Python for Beginners"
    ]
    assert [
        (row["records"], row["no_link"]) for row in command("screen", feeds[0])
    ] == [(3, 1)]


def test_recommendation_job_accepts_reader_options(command, tmp_path):
    texts = [PYTHON_DESCRIPTION, f"{PYTHON_DESCRIPTION} again", BAKING_DESCRIPTION]
    lines = [
        "key|language|short_description",
        *(f"{n}|en|{text}" for n, text in enumerate(texts)),
    ]
    (tmp_path / "catalog.csv").write_text("\n".join(lines))
    input_args = [
        "--input",
        tmp_path / "catalog.csv",
        "--input-format",
        "csv",
        "--id-column",
        "key",
    ]
    reader_options = ["--input-option", "header=true", "--input-option", "sep=|"]
    (report,) = command("recall", *input_args, *reader_options)
    assert (report["courses"], report["possible_hits"], report["recall"]) == (3, 2, 1)


def test_runs_table_persists_across_commands(command, awkward_dir, store):
    for _ in range(2):
        command("query", "catalog_listing", awkward_dir)
    assert store.read("runs").count() == 2


def test_recommendation_commands_end_to_end(command, feeds):
    summary = command("nightly", "--market", feeds[0], "--campus", feeds[1])
    assert {row["featurised"]: row["count"] for row in summary} == {True: 3, False: 1}
    for job_args in (
        ["recommend", "--hash-slots", 4096],
        ["recommend-capped", "--hash-tables", 8],
    ):
        assert sorted(
            len(row["similar_ids"]) for row in command(*job_args, "--k", 1)
        ) == [0, 1, 1]
    (market_course,) = get_page_courses(command("browse", "--level", "beginner"))
    assert get_titles(command("similar", market_course["course_id"])) == [
        "Python Revisited"
    ]


def test_sync_and_submit_start_from_given_catalog(command, awkward_dir):
    sync_log = command(
        "sync", awkward_dir, "--catalog", f"{awkward_dir}/courses.parquet"
    )
    assert_same_rows(sync_log, run_reference_query(awkward_dir, "sync_sources"))
    summary = command("submit", f"{awkward_dir}/course_submissions.parquet")
    assert {row["status"] for row in summary} == {
        "inserted",
        "duplicate",
        "invalid",
        "malformed",
    }


def test_runs_queries_and_streams_by_name(command, awkward_dir):
    assert command("query", "facet_cube", awkward_dir, store=())
    assert command("stream", "stream_sync_lag", awkward_dir)
