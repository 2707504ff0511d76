"""Tests for input scan counts and broadcasts in the physical plans of serving queries."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from courseloom.catalog import flatten
from courseloom.ingest.merge import upsert
from courseloom.operators.joins import skew_join
from courseloom.operators.sizing import fits_broadcast, is_estimated_broadcastable
from courseloom.queries import all_queries
from courseloom.queries.inputs import Inputs
from courseloom.serving.view import to_public_view
from tests.support import make_timestamp, course, course_id, write_tables


@pytest.fixture
def plans_of(spark, monkeypatch):
    """Return a function that captures the physical plans of a query's Parquet writes and result."""
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())

    def capture_and_write(writer, path):
        capture_plan(writer._df)
        write_parquet(writer, path)

    def get_query_plans(name, data_dir):
        capture_plan(all_queries()[name](spark, data_dir))
        return plans

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return get_query_plans


@pytest.mark.parametrize(
    "name",
    ["lookup_courses", "serve_similar_courses", "browse_catalog", "search_catalog"],
)
def test_requests_are_scanned_at_most_twice(
    sample_dir, nothing_is_small, plans_of, name
):
    plans = "\n".join(plans_of(name, sample_dir))
    assert (
        1
        <= len(re.findall(r"FileScan parquet \[[^\]]*\b(route|page_limit)#", plans))
        <= 2
    )
    if name == "search_catalog":
        # No join should emit a row per search hit. One cogroup pass computes the cutoffs,
        # and a second finds the matches above them.
        assert len(re.findall(r"Join \[term#\d+, filters#\d+", plans)) == 0
        assert len(re.findall("FlatMapCoGroupsInArrow", plans)) == 2


def test_threshold_sweep_does_not_materialize_pairs(sample_dir, plans_of):
    *write_plans, result_plan = plans_of("similarity_threshold_sweep", sample_dir)
    assert "dst#" in result_plan and not any("dst#" in plan for plan in write_plans)


def test_large_highly_compressible_text_is_not_broadcast(spark, tmp_path, plans_of):
    courses = [course(index, short_description="word " * 8_000) for index in range(600)]
    request = {
        "request_id": 1,
        "requested_at": make_timestamp(),
        "route": "detail",
        "course_id": course_id(1),
    }
    inputs = Inputs(
        spark, write_tables(tmp_path, courses=courses, course_requests=[request])
    )
    view_df = to_public_view(inputs.courses())
    assert is_estimated_broadcastable(view_df) and not fits_broadcast(view_df)

    joined_df = skew_join(inputs.table("course_requests"), view_df, "course_id", "left")
    assert len(joined_df.collect()) == 1
    assert (
        "SortMergeJoin"
        in joined_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    assert "Broadcast" not in plans_of("lookup_courses", inputs.data_dir)[0]


def test_index_changes_are_merged_for_only_one_table(tmp_path, plans_of):
    request = {"request_id": 1, "requested_at": make_timestamp(), "q": "spark"}
    courses = [course(1, short_description="spark")]
    data_dir = write_tables(tmp_path, courses=courses, browse_requests=[request])
    assert (
        sum(
            "changed_key#" in plan for plan in plans_of("search_after_writes", data_dir)
        )
        == 1
    )


def test_upsert_prunes_unselected_description_column(spark, sample_dir):
    courses_df = Inputs(spark, sample_dir).courses()
    incoming_df = flatten(courses_df).selectExpr("*", "CAST(NULL AS string) AS new_id")
    titles_df = upsert(courses_df, incoming_df).select("course_id", "action", "title")
    assert (
        "short_description"
        not in titles_df._jdf.queryExecution().sparkPlan().toString()
    )
