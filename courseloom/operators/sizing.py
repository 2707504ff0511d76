"""Table size estimation for broadcast and partitioning decisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)
_BYTES_PER_TASK = 8 << 20
_TEXT_BYTES_PER_TASK = 2 << 20
_MAX_TASKS = 1 << 20
_FEW_ROW_GROUPS_BYTE_RANGE = range(1 << 20, 256 << 20)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which uses file sizes and is far too high after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_estimated_broadcastable(df: DataFrame) -> bool:
    """Whether the planner takes `rows` to be within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame, distinct_keys: Sequence[str] = ()) -> bool:
    """Check whether the uncompressed size of `df` is within the session's broadcast threshold.

    The planner uses compressed file sizes, which understate long repeated strings, and ignores
    rows added by `explode`. Its estimate is therefore trusted only for fixed-width values with
    nearly distinct keys. Any other table estimated to be small is measured directly.
    """
    if df.isStreaming or not is_estimated_broadcastable(df):
        return False
    value_types = [
        field.dataType for field in df.schema if field.name not in distinct_keys
    ]
    is_fixed_width = all(isinstance(dtype, _FIXED_WIDTH_TYPES) for dtype in value_types)
    if (
        is_fixed_width
        and "Generate" not in df._jdf.queryExecution().optimizedPlan().toString()
    ):
        return True
    size_bytes = df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0]
    return (size_bytes or 0) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before work that is compute-intensive relative to its input size.

    The partition count is explicit because adaptive query execution considers only data size and
    would coalesce a small table into a single partition.
    """
    return df.repartition(_estimate_partitions(df), *keys)


def repartition_for_tokenizing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before counting words, which uses many times the raw text's memory."""
    return df.repartition(estimate_text_partitions(df), *keys)


def estimate_text_partitions(df: DataFrame) -> int:
    """Estimate the partition count that gives each task a fixed number of source file bytes.

    The result may exceed `spark.sql.shuffle.partitions`. The planner's output size estimate is
    unreliable here because it assumes every string is 20 bytes long.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = (
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    unknown_size = df.sparkSession._jconf.defaultSizeInBytes()
    num_partitions = (
        sum(size for size in leaf_sizes if size < unknown_size) // _TEXT_BYTES_PER_TASK
    )
    return max(_estimate_partitions(df), min(num_partitions, _MAX_TASKS))


def _estimate_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _BYTES_PER_TASK,
    )
    return min(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_if_few_splits(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before parsing if `df` warrants several tasks but may be a single row group.

    Larger tables already have enough input splits and are not shuffled.
    """
    if df.isStreaming or estimate_size_bytes(df) not in _FEW_ROW_GROUPS_BYTE_RANGE:
        return df
    return repartition_for_compute(df, *keys)
