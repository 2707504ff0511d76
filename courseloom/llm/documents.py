"""Helpers for selecting, sampling and staging the tables used by the operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courseloom.llm.words import split_text_batches
from courseloom.operators.shipping import Batches
from courseloom.sources.scratch import materialize

# Broadcasting this many ids takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and Python hold several off-heap copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_SAMPLE_RESOLUTION = 1 << 40


def texts(docs_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select doc_id, text and the `carry` columns, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs_df.select(F.col("doc_id").cast("long"), text.alias("text"), *carry)


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Drop null ids and keep the maximum row per doc_id, ordered by text and then other columns.

    The ids are checked first so that the text is shuffled only if there are duplicates.
    """
    valid_df = docs_df.filter(F.col("doc_id").isNotNull())
    max_rows_per_id = valid_df.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    if max_rows_per_id is None or max_rows_per_id == 1:
        return valid_df
    other_cols = [name for name in docs_df.columns if name not in ("doc_id", "text")]
    deduped_df = valid_df.groupBy("doc_id").agg(
        F.max(F.struct("text", *other_cols)).alias("row")
    )
    return deduped_df.select("doc_id", "row.*").select(*docs_df.columns)


def exclude_ids(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows whose doc_id is not in `excluded_df`.

    The text is shuffled only if there are too many excluded ids to broadcast.
    """
    ids_df = write_staging_table(excluded_df.select("doc_id"), "dropped-ids")
    can_broadcast = ids_df.count() <= MAX_BROADCAST_IDS
    return docs_df.join(
        F.broadcast(ids_df) if can_broadcast else ids_df, "doc_id", "left_anti"
    )


def map_documents(
    docs_df: DataFrame,
    mapper_factory: Callable[[], Callable[[pa.RecordBatch], Sequence]],
    added_schema: str,
    carry: Sequence[str] = (),
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Map each row to its doc_id, `carry` columns and `added_schema` columns, without a shuffle.

    Each task calls `mapper_factory` once and applies the returned function to every batch slice.
    """
    added_fields = StructType.fromDDL(added_schema)
    added_cols = {name.lower() for name in added_fields.names}
    passthrough_cols = [
        name
        for name in dict.fromkeys(["doc_id", *carry])
        if name.lower() not in added_cols
    ]
    other_cols = [
        name for name in dict.fromkeys(carry) if name not in ("doc_id", "text")
    ]
    input_df = docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *other_cols
    )
    schema = StructType(
        [*(input_df.schema[name] for name in passthrough_cols), *added_fields]
    )

    def map_partition(batches: Batches) -> Batches:
        mapper = None
        for batch in split_text_batches(batches, slice_bytes):
            mapper = mapper or mapper_factory()
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *mapper(batch)], schema.names
            )

    return input_df.mapInArrow(map_partition, schema)


def bounded_sample(
    df: DataFrame, stratum_col: str, max_rows: int, balanced: bool
) -> DataFrame:
    """Sample at most `max_rows` rows by hashing doc_id, independently of the partitioning.

    A `balanced` sample gives each value of `stratum_col` the same quota; otherwise the strata keep
    their proportions. Rows are filtered within their partitions, so only about `max_rows` of them
    are shuffled.
    """
    stratum_counts = dict(df.groupBy(stratum_col).count().take(max_rows + 1))
    if len(stratum_counts) > max_rows:
        raise ValueError(
            f"There are more values of {stratum_col} than the sample has rows."
        )
    total_rows = sum(stratum_counts.values())
    fraction = F.lit(0.0)
    for stratum, count in stratum_counts.items():
        stratum_fraction = max_rows / (
            len(stratum_counts) * count if balanced else total_rows
        )
        fraction = F.when(F.col(stratum_col) == stratum, stratum_fraction).otherwise(
            fraction
        )
    unit_hash = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_RESOLUTION)) / _SAMPLE_RESOLUTION
    )
    return (
        df.filter(unit_hash < fraction)
        .orderBy(unit_hash / fraction, "doc_id")
        .limit(max_rows)
    )


def write_staging_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a shared scratch table and clean up its upstream shuffle files."""
    with staging(df.sparkSession):
        return materialize(df, name)


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches and shuffle file cleanup for tables written in this context."""
    conf = spark.conf
    original_settings = {key: conf.get(key) for key in _STAGE_SETTINGS}
    try:
        for key, value in _STAGE_SETTINGS.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)
