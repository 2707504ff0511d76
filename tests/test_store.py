"""Tests that store commits are atomic and scratch tables stay in the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from courseloom.sources import store as store_module
from courseloom.sources.scratch import materialize, get_scratch_folder, scratch_scope
from courseloom.sources.store import Store
from tests.support import collect_rows


def collect_sorted_ids(df):
    return sorted(row["id"] for row in collect_rows(df))


def test_replace_and_append(spark, store):
    for start in (0, 10):
        with store.commit("run") as txn:
            txn.replace("latest", spark.range(start, start + 2))
            txn.append("log", spark.range(start, start + 2))
    assert collect_sorted_ids(store.read("latest")) == [10, 11]
    assert collect_sorted_ids(store.read("log")) == [0, 1, 10, 11]


def test_interrupted_commit_leaves_store_unchanged(spark, store):
    store = store.seeded(table=spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.commit("stopped") as txn:
        txn.replace("table", spark.range(5))
        raise KeyboardInterrupt
    assert collect_sorted_ids(store.read("table")) == [0]
    assert not store.has_version("stopped")

    with store.commit("stopped") as txn:
        txn.replace("table", store.read("table").selectExpr("id + 1 AS id"))
    assert collect_sorted_ids(Store(spark, store.location).read("table")) == [1]


def test_upserts_apply_in_order_without_rewriting_base_table(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_WIDTH", 3)
    with store.commit("start") as txn:
        txn.replace(
            "table", spark.range(1_000).selectExpr("int(id) AS key", "-1 AS step")
        )
    base = store.folders("table").whole
    expected = dict.fromkeys(range(1_000), -1)
    for step, keys in enumerate([(1, None), (1, 2), (3,), (None, 3), (5_000,)] * 4):
        values = ", ".join(f"({key or 'NULL'}, {step})" for key in keys)
        with store.commit("step") as txn:
            txn.upsert("table", spark.sql(f"VALUES {values} AS t(key, step)"), ["key"])
        expected |= dict.fromkeys(keys, step)
        rows = store.read("table", ["key"]).collect()
        assert dict(rows) == expected and len(rows) == len(expected)
    folders = store.folders("table")
    assert folders.whole == base and [level for level, _ in folders.upserts] == [
        2,
        2,
        0,
        0,
    ]
    assert spark.read.parquet(f"{store.location}/*-step/table*").count() < 60
    with pytest.raises(ValueError, match="keys"):
        store.read("table")


def test_existing_reader_sees_newly_committed_versions(spark, store):
    reader = Store(spark, store.location)
    for row_count in (1, 2):
        for _ in range(2):
            with store.commit("run") as txn:
                txn.replace("table", spark.range(row_count))
        assert reader.read("table").count() == row_count


def test_reading_unknown_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope(spark):
        materialize(spark.range(3), "inner")
        inner_folder = Path(get_scratch_folder(spark))
        assert inner_folder.is_dir()
    assert not inner_folder.exists()
    assert collect_sorted_ids(outer_df) == [0, 1, 2]


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_scratch_folder_requires_shared_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_scratch_folder(session).startswith("hdfs:///shared/courseloom-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(make_fake_cluster_session({}))
