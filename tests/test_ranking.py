"""Tests that row numbering across range slices matches numbering each group sequentially."""

import random
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courseloom.operators.ranking import (
    SLICE_COL,
    add_row_numbers,
    add_run_ids,
    assign_range_slices,
    top_k,
)
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("nothing_is_small")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    return [
        {
            "key": rng.choice(keys),
            "turn": index,
            "value": 0 if index < 1500 else rng.randrange(2),
        }
        for index in range(2500)
    ]


def groups(rows):
    return [
        [row for row in rows if row["key"] == key]
        for key in {row["key"] for row in rows}
    ]


def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows[::-1]))


def test_hot_key_is_split_across_range_slices(spark, rows):
    sliced_df = assign_range_slices(table(spark, rows), ["key", "turn"])
    assert sliced_df.filter("key = 'hot'").select(SLICE_COL).distinct().count() >= 4


def test_row_numbers_are_sequential_per_group(spark, rows):
    expected = [
        {**row, "position": n}
        for group in groups(rows)
        for n, row in enumerate(group, 1)
    ]
    assert_same_rows(
        collect_rows(add_row_numbers(table(spark, rows), ["key"], ["turn"])), expected
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_below_and_above_limit_pushdown_threshold(spark, rows, k):
    expected = [
        {**row, "position": n}
        for group in groups(rows)
        for n, row in enumerate(group[::-1][:k], 1)
    ]
    assert_same_rows(
        collect_rows(top_k(table(spark, rows), ["key"], [F.desc("turn")], k)), expected
    )


def test_run_ids_continue_across_slices(spark, rows):
    expected = [
        {**row, "run": run_id}
        for group in groups(rows)
        for run_id, (_, run) in enumerate(groupby(group, itemgetter("value")), 1)
        for row in run
    ]
    runs_df = add_run_ids(table(spark, rows), ["key"], ["turn"], "value", "run")
    assert_same_rows(collect_rows(runs_df), expected)
