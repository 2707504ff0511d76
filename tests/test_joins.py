"""Tests that skew-safe joins match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from courseloom.operators.joins import assign_tiles, skew_join, tiled_join
from tests.support import assert_same_rows, collect_rows


def create_skewed_df(spark, num_rows, value_col):
    """Create a DataFrame where 50% of rows have key 0, 10% a null key and the rest unique keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id END"
    return spark.range(num_rows).selectExpr(f"{key_expr} AS key", f"id AS {value_col}")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, nothing_is_small, how):
    facts_df = create_skewed_df(spark, 400, "fact")
    lookup_df = spark.range(200).selectExpr("id DIV 2 AS key", "id AS value")
    salted_df = skew_join(facts_df, lookup_df, "key", how, shard_rows=10)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(facts_df.join(lookup_df, "key", how))
    )


def test_skew_join_spreads_hot_key_across_partitions(spark, nothing_is_small):
    joined_df = skew_join(
        create_skewed_df(spark, 4000, "fact"),
        spark.range(1).toDF("key"),
        "key",
        shard_rows=20,
    )
    partition_sizes = [
        row["count"]
        for row in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 2000 / 4


def test_tiled_join_matches_plain_join(spark, nothing_is_small):
    left_df = create_skewed_df(spark, 120, "left")
    right_df = create_skewed_df(spark, 70, "right")
    joined_df = tiled_join(left_df, right_df, "key", spread_by=["left"], tile_rows=8)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "key"))
    )


def test_tile_sizes_are_bounded_and_cold_keys_are_not_replicated(spark):
    left_df = create_skewed_df(spark, 2000, "left")
    right_df = create_skewed_df(spark, 1000, "right")
    *tiled_dfs, tile_cols = assign_tiles(left_df, right_df, ["key"], tile_rows=100)
    for tiled_df, original_df in zip(tiled_dfs, (left_df, right_df)):
        assert tiled_df.groupBy(*tile_cols).count().agg(F.max("count")).first()[0] < 150
        assert (
            tiled_df.filter("key > 0").count() == original_df.filter("key > 0").count()
        )


def test_unmatched_hot_key_does_not_skew_tiles(spark):
    hot_df = create_skewed_df(spark, 2000, "hot")
    cold_df = create_skewed_df(spark, 1000, "cold").filter("key > 0")
    for left_df, right_df in ((hot_df, cold_df), (cold_df, hot_df)):
        *tiled_dfs, tile_cols = assign_tiles(left_df, right_df, ["key"], tile_rows=100)
        for tiled_df in tiled_dfs:
            assert (
                tiled_df.groupBy(*tile_cols).count().agg(F.max("count")).first()[0] == 1
            )
