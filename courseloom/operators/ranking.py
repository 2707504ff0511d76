"""Ranking and row numbering within arbitrarily large groups.

A standard window function sorts each group in a single task. These operators first range-partition
the rows into evenly sized slices. Windows then run per group and slice, and only one summary row
for each is compared across slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courseloom.operators.sizing import fits_broadcast
from courseloom.sources.scratch import materialize

SortOrder = Sequence[Column | str]

SLICE_COL = "_slice"

# Up to this limit, Spark pushes a rank filter down to each task before the shuffle.
MAX_PUSHDOWN_LIMIT = 1000


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    position: str = "position",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1."""
    if k > MAX_PUSHDOWN_LIMIT:
        ranked = add_row_numbers(df, keys, order_by, position)
    else:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = df.withColumn(position, F.row_number().over(window))
    return ranked.filter(F.col(position) <= k).withColumn(
        position, F.col(position).cast("long")
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, position: str = "position"
) -> DataFrame:
    """Add 1-based row numbers within each group. Null keys are grouped like any other value."""
    if fits_broadcast(df):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn(position, F.row_number().over(window).cast("long"))
    sliced = assign_range_slices(df, [*keys, *order_by])
    return add_row_numbers_from_offsets(
        sliced, compute_slice_offsets(sliced, keys), keys, order_by, position
    ).drop(SLICE_COL)


def assign_range_slices(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add SLICE_COL, a range partition id that is non-decreasing along `order_by`.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    sliced = df.repartitionByRange(*order_by).withColumn(
        SLICE_COL, F.spark_partition_id()
    )
    return materialize(sliced, "slices")


def compute_slice_offsets(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each group's rows in each slice (`slice_rows`) and in preceding slices (`offset`)."""
    cumulative_window = Window.partitionBy(*keys).orderBy(SLICE_COL)
    slice_counts = sliced.groupBy(*keys, SLICE_COL).agg(
        F.count("*").alias("slice_rows")
    )
    return slice_counts.withColumn(
        "offset", F.sum("slice_rows").over(cumulative_window) - F.col("slice_rows")
    )


def add_row_numbers_from_offsets(
    sliced: DataFrame,
    offsets: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    position: str = "position",
) -> DataFrame:
    """Add row numbers for the groups and slices in `offsets`, dropping all other rows."""
    slice_window = Window.partitionBy("_cell").orderBy(*order_by)
    return (
        _join_slice_summaries(sliced, offsets, keys)
        .withColumn(position, F.col("offset") + F.row_number().over(slice_window))
        .drop("_cell", "offset", "slice_rows")
    )


def add_run_ids(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    run_id_col: str,
) -> DataFrame:
    """Assign 1-based ids to each group's runs of consecutive equal, non-null `value_col` values."""
    sliced = assign_range_slices(df, [*keys, *order_by])
    slice_window = Window.partitionBy(*keys, SLICE_COL).orderBy(*order_by)
    changed = F.col(value_col) != F.lag(value_col).over(slice_window)
    with_changes = sliced.withColumn("_changed", changed).withColumn(
        "_changes", F.count_if("_changed").over(slice_window)
    )
    with_changes = materialize(with_changes.drop("_changed"), "runs")

    sort_key = F.struct(*order_by)
    summaries = with_changes.groupBy(*keys, SLICE_COL).agg(
        F.min_by(value_col, sort_key).alias("head"),
        F.max_by(value_col, sort_key).alias("tail"),
        F.max("_changes").alias("changes"),
    )
    cumulative_window = Window.partitionBy(*keys).orderBy(SLICE_COL)
    starts_new_run = ~F.col("head").eqNullSafe(F.lag("tail").over(cumulative_window))
    first_run_id = F.sum("new_runs").over(cumulative_window) - F.col("changes")
    run_offsets = summaries.withColumn(
        "new_runs", starts_new_run.cast("long") + F.col("changes")
    ).select(*keys, SLICE_COL, first_run_id.alias("_first_run"))
    return (
        _join_slice_summaries(with_changes, run_offsets, keys)
        .withColumn(run_id_col, F.col("_first_run") + F.col("_changes"))
        .drop("_cell", SLICE_COL, "_first_run", "_changes")
    )


def _join_slice_summaries(
    sliced: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*keys, SLICE_COL).alias("_cell")
    return sliced.select("*", join_key).join(
        summaries.select("*", join_key).drop(*keys, SLICE_COL), "_cell"
    )
