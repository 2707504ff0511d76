"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match `pattern`."""
    filesystem, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it exists."""
    filesystem, path = resolve_hadoop_path(spark, location)
    filesystem.create(path, False).close()
