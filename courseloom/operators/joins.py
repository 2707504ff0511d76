"""Skew-aware equi-joins that split hot keys across tasks.

`skew_join` and `tiled_join` broadcast one side if it is small enough. Otherwise they count rows per
key and salt only the keys that are too large for one task, so other rows are never replicated.
Salts are row hashes, which keeps partitioning deterministic across task retries. Counting requires
an extra scan of the keys, so in a chain of joins prefer plain joins and `attach`, which rely on
adaptive query execution (AQE) to handle skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from courseloom.operators.sizing import (
    fits_broadcast,
    is_estimated_broadcastable,
    repartition_for_compute,
    estimate_text_partitions,
)

# The hot key list is broadcast, at 16 bytes per key. Any key beyond this limit accounts for less
# than 1 / MAX_SPLIT_KEYS of the work and is joined without salting.
MAX_SPLIT_KEYS = 100_000
MAX_SHARDS = 10_000

# Maximum number of distinct key values in a batch to push down into a table scan.
MAX_PUSHDOWN_VALUES = 1_000

BLOCK_COL = "_block"


def attach(
    facts: DataFrame, table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join a `table` of texts or vectors. It is scanned once and never broadcast."""
    return facts.join(table.hint("merge"), on, how)


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `table` whose keys occur in the materialized `batch`.

    For a small batch, the values of the last key are also pushed down as a filter, so Parquet can
    skip non-matching pages of a sorted table. A large batch justifies a full scan.
    """
    # Unlike collect(), Arrow returns timezone-aware timestamps, which avoids DST ambiguity.
    key_values = (
        batch.select(keys[-1])
        .distinct()
        .limit(MAX_PUSHDOWN_VALUES + 1)
        .toArrow()
        .column(0)
    )
    if len(key_values) <= MAX_PUSHDOWN_VALUES:
        table = table.filter(F.col(keys[-1]).isin(key_values.to_pylist()))
    return table.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def skew_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    shard_rows: int = 20_000,
) -> DataFrame:
    """Join `facts`, which may have hot keys, to a lookup `table` with few rows per key.

    `how` is inner, left, left_semi or left_anti.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table, keys):
        return facts.join(F.broadcast(table), keys, how)

    shard_counts = facts.groupBy(_key_hash(keys)).agg(
        _num_shards(F.count("*"), shard_rows).alias("_shards")
    )
    hot_keys = _select_hot_keys(shard_counts, F.col("_shards"))
    num_shards = F.coalesce("_shards", F.lit(1))
    salted = _add_salt_columns(
        facts, hot_keys, keys, _shard=_hash_to_shard(facts, num_shards)
    )
    replicated = _add_salt_columns(
        table, hot_keys, keys, _shard=_explode_shards(num_shards)
    )
    return salted.join(
        _join_without_broadcast(replicated, table), [*keys, "_shard"], how
    ).drop("_shard")


def skew_join_in_blocks(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], group_col: str
) -> DataFrame:
    """Left-join a `table` with one row per key, partitioning for a later groupBy on `group_col`.

    `facts` is shuffled once into blocks of bounded size, and each `table` row is replicated to the
    blocks that reference it. This avoids join key skew, and grouping by BLOCK_COL and `group_col`
    needs no further shuffle.
    """
    keys, num_partitions = list(keys), estimate_text_partitions(facts)
    if fits_broadcast(table, keys):
        blocked_facts = facts.repartition(num_partitions, group_col).withColumn(
            BLOCK_COL, F.lit(0)
        )
        return blocked_facts.join(F.broadcast(table), keys, "left")

    blocked_facts = facts.withColumn(
        BLOCK_COL, F.pmod(F.xxhash64(group_col), F.lit(num_partitions)).cast("int")
    )
    block_lookup = (
        blocked_facts.select(BLOCK_COL, *keys)
        .distinct()
        .join(table.hint("merge"), keys)
    )
    key_window = Window.partitionBy(*keys, BLOCK_COL)
    value_cols = [name for name in table.columns if name not in keys]
    return (
        blocked_facts.withColumn("_is_fact", F.lit(True))
        .unionByName(block_lookup, allowMissingColumns=True)
        .repartitionById(num_partitions, BLOCK_COL)
        .withColumns(
            {
                name: F.first(name, ignorenulls=True).over(key_window)
                for name in value_cols
            }
        )
        .filter("_is_fact")
        .drop("_is_fact")
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    spread_by: Sequence[str],
    tile_rows: int = 4_000,
) -> DataFrame:
    """Perform a many-to-many inner join in which both sides may be skewed.

    If `right` can be broadcast, `left` is repartitioned by the evenly distributed `spread_by`
    columns, and a downstream aggregation on those columns needs no shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right):
        return repartition_for_compute(left, *spread_by).join(F.broadcast(right), keys)
    left, right, tile_keys = assign_tiles(left, right, keys, tile_rows)
    return (
        repartition_for_compute(left, *tile_keys)
        .join(repartition_for_compute(right, *tile_keys), tile_keys)
        .drop("_row", "_column")
    )


def assign_tiles(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Replicate rows to their tiles, and return both sides and the tile key columns.

    A hot key is split into tiles of about `tile_rows` by `tile_rows` rows, with each left-right
    pair in exactly one tile. A hot key missing from either side has no pairs and no tiles. Every
    other key forms a single tile.
    """
    tagged_keys = left.select(_key_hash(keys), F.lit(True).alias("_is_left")).union(
        right.select(_key_hash(keys), F.lit(False))
    )
    shard_counts = tagged_keys.groupBy("_key").agg(
        _num_shards(F.count_if("_is_left"), tile_rows).alias("_rows"),
        _num_shards(F.count_if(~F.col("_is_left")), tile_rows).alias("_columns"),
    )
    hot_keys = _select_hot_keys(
        shard_counts, F.expr("greatest(_rows, 1) * greatest(_columns, 1)")
    )
    grid_rows = F.coalesce("_rows", F.lit(1))
    grid_cols = F.coalesce("_columns", F.lit(1))
    left_tiles = _add_salt_columns(
        left,
        hot_keys,
        keys,
        _row=_hash_to_shard(left, grid_rows),
        _column=_explode_shards(grid_cols),
    )
    right_tiles = _add_salt_columns(
        right,
        hot_keys,
        keys,
        _row=_explode_shards(grid_rows),
        _column=_hash_to_shard(right, grid_cols),
    )
    return left_tiles, right_tiles, [*keys, "_row", "_column"]


def _join_without_broadcast(salted: DataFrame, table: DataFrame) -> DataFrame:
    """Add a merge hint to prevent broadcasting a table whose size the planner underestimates."""
    return salted.hint("merge") if is_estimated_broadcastable(table) else salted


def _key_hash(keys: list[str]) -> Column:
    return F.xxhash64(*keys).alias("_key")


def _num_shards(row_count: Column, shard_rows: int) -> Column:
    return F.least(F.ceil(row_count / shard_rows), F.lit(MAX_SHARDS)).cast("int")


def _select_hot_keys(shard_counts: DataFrame, num_tasks: Column) -> DataFrame:
    return F.broadcast(
        shard_counts.filter(num_tasks > 1)
        .orderBy(num_tasks.desc(), "_key")
        .limit(MAX_SPLIT_KEYS)
    )


def _add_salt_columns(
    df: DataFrame, hot_keys: DataFrame, keys: list[str], **salts: Column
) -> DataFrame:
    with_shard_counts = df.select("*", _key_hash(keys)).join(hot_keys, "_key", "left")
    return with_shard_counts.select(
        *df.columns, *(salt.alias(name) for name, salt in salts.items())
    )


def _hash_to_shard(df: DataFrame, num_shards: Column) -> Column:
    return F.pmod(F.xxhash64(*_get_cheap_hash_columns(df)), num_shards).cast("int")


def _explode_shards(num_shards: Column) -> Column:
    return F.explode(F.when(num_shards > 0, F.sequence(F.lit(0), num_shards - 1)))


def _get_cheap_hash_columns(df: DataFrame) -> list[str]:
    """Return the atomic columns (cheap to hash, and including ids), or all columns if none exist."""
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return atomic_cols or df.columns
