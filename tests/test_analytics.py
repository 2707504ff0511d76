"""Test approximate distinct counts and the catalog listing run history."""

import pytest

from courseloom.plans.publishing import list_catalog
from courseloom.queries.analytics import approx_catalog_cardinalities
from tests.support import (
    make_timestamp,
    course,
    create_df,
    collect_rows,
    read_table_rows,
)


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    courses_by_scope = {("all", None): read_table_rows(data_dir, "courses")}
    for row in courses_by_scope["all", None]:
        courses_by_scope.setdefault(
            ("source", (row["source"] or {}).get("name")), []
        ).append(row)

    estimates = collect_rows(approx_catalog_cardinalities(spark, data_dir))
    assert len(estimates) == len(courses_by_scope)
    for estimate in estimates:
        courses = courses_by_scope.pop((estimate["scope"], estimate["source_name"]))
        distinct_values = {
            "links": {row["access_link"] for row in courses},
            "titles": {row["title"] for row in courses},
            "keywords": {
                keyword for row in courses for keyword in row["keywords"] or []
            },
        }
        assert estimate["courses"] == len(courses)
        for name, values in distinct_values.items():
            assert estimate[name] == pytest.approx(len(values - {None}), rel=0.03)


def test_every_listing_run_is_recorded(spark, store):
    for size in (1, 2):
        list_catalog(
            store,
            create_df(spark, "courses", map(course, range(size))),
            make_timestamp(days=size),
        )
    assert collect_rows(store.read("runs").orderBy("run_at")) == [
        {"status": "ok", "run_at": make_timestamp(days=size), "total": size}
        for size in (1, 2)
    ]
