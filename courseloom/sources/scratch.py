"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts a plan's lineage, outlives any executor and, unlike a cached one, tells the
planner its true size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.sources.filesystem import resolve_hadoop_path

# Spark's default maximum number of buckets per table.
MAX_BUCKETS = 100_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_current_folder = ContextVar("scratch_folder", default=f"courseloom-{uuid.uuid4().hex}")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the scratch directory of the active `scratch_scope`, or the process-wide default."""
    return f"{_get_scratch_root(spark)}/{_current_folder.get()}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Generate a unique path in the scratch directory."""
    return f"{get_scratch_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory within the block and delete it on exit.

    Results that depend on scratch tables must be written or collected inside the block.
    """
    token = _current_folder.set(f"courseloom-{uuid.uuid4().hex}")
    filesystem, scratch_path = resolve_hadoop_path(spark, get_scratch_folder(spark))
    try:
        yield
    finally:
        _current_folder.reset(token)
        filesystem.delete(scratch_path, True)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each table write within the block."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(
    df: DataFrame, name: str, partition_col: str | None = None
) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once.

    If `partition_col` is given, the table is partitioned by it to allow partition pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    writer = df.write.option(_SUCCESS_MARKER_KEY, False)
    (writer.partitionBy(partition_col) if partition_col else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, name: str, num_buckets: int, *keys: str
) -> DataFrame:
    """Materialize `df` bucketed by `keys`, so grouping or joining on them needs no shuffle.

    Each task writes one file per bucket it has rows for, so an input partition should span few
    buckets. The table is dropped from Spark's catalog once its bucketing metadata has been read.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    writer = df.write.option(_SUCCESS_MARKER_KEY, False).bucketBy(num_buckets, *keys)
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, name))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metric(
    df: DataFrame, name: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize `df` and return it with the value of `metric`, a small aggregate."""
    # An Observation would avoid this scan, but hangs if a busy listener bus drops its event.
    materialized_df = materialize(df, name)
    return materialized_df, materialized_df.agg(metric).first()[0]


def materialize_with_count(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count."""
    return materialize_with_metric(df, name, F.count("*"))
