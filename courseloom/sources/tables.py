"""Batch and streaming readers for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from courseloom.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream an input table, reading up to `max_files_per_trigger` new files per micro-batch."""
    # The streaming file source rejects a single file path but accepts a glob that matches one.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    # The default maxFileAge would skip files more than a week older than the newest one.
    options = {"maxFilesPerTrigger": max_files_per_trigger, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options).parquet(pattern)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literal values."""
    columns = (F.lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)


def read_documents(
    spark: SparkSession,
    path: str | None,
    data_format: str = "parquet",
    id_column: str = "course_id",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a catalog in any Spark format using the source schema. Only `id_column` is required."""
    documents = spark.read.load(path, format=data_format, **(options or {}))
    require_column(documents, id_column)
    return documents


def require_column(df: DataFrame, col_name: str) -> None:
    """Raise ValueError if `df` does not have the column."""
    if col_name not in df.columns:
        raise ValueError(f"The input has no column {col_name!r}; it has {df.columns}.")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver. Raise rather than truncate if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return rows
