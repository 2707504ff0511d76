"""Versioned Parquet store for job output.

    <location>/00000001-import/courses/            full table snapshot
    <location>/00000001-import/import_log.added/   appended rows
    <location>/00000002-stream/courses.upserts0/   rows upserted by key
    <location>/00000002-stream/_COMMITTED

Plain Parquet cannot be overwritten while it is being read, and an interrupted overwrite loses data.
Each run therefore writes a new version and adds a commit marker last; readers ignore uncommitted
versions. All tables of a run are committed atomically, and nothing is ever deleted. A store
supports only one writer at a time.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseloom.sources.filesystem import glob, touch
from courseloom.sources.scratch import new_scratch_path

_COMMITTED = "_COMMITTED"
_APPENDS_SUFFIX = ".added"
_UPSERTS_SUFFIX = ".upserts"
_VERSION_COL = "_version"

# Number of upsert segments at one level that are compacted into one at the next. Reads thus scan
# few segments, and a changed row is rewritten once per level. Compaction never rewrites snapshots.
MERGE_WIDTH = 8


class TableFolders(NamedTuple):
    """Paths of a table's latest snapshot, if any, and later appends and upserts, oldest first."""

    whole: str | None
    added: list[str]
    upserts: list[tuple[int, str]]


class Store:
    """Versioned tables at one location. A table without a snapshot starts from its seed data."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        seeds: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.seeds = dict(seeds or {})
        self._listed: dict[str, set[str]] = {}

    def seeded(self, **seeds: DataFrame) -> "Store":
        """Return a Store at the same location with `seeds` added. Existing seeds take priority."""
        return Store(self.spark, self.location, {**seeds, **self.seeds})

    def has_version(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(version.partition("-")[2] == label for version in self._committed())

    def has_table(self, table: str) -> bool:
        """Return whether `table` has seed data or committed data."""
        return table in self.seeds or any(self.folders(table))

    def folders(self, table: str) -> TableFolders:
        """Return the table's current paths. Upsert segments supersede earlier, lower-level ones."""
        snapshot_path, append_paths, upsert_segments = None, [], []
        for version, names in self._committed().items():
            version_dir = f"{self.location}/{version}"
            if table in names:
                snapshot_path, append_paths, upsert_segments = (
                    f"{version_dir}/{table}",
                    [],
                    [],
                )
            if table + _APPENDS_SUFFIX in names:
                append_paths.append(f"{version_dir}/{table}{_APPENDS_SUFFIX}")
            for name in (
                name for name in names if name.startswith(table + _UPSERTS_SUFFIX)
            ):
                level = int(name.removeprefix(table + _UPSERTS_SUFFIX))
                upsert_segments = [
                    segment for segment in upsert_segments if segment[0] >= level
                ]
                upsert_segments.append((level, f"{version_dir}/{name}"))
        return TableFolders(snapshot_path, append_paths, upsert_segments)

    def read(self, table: str, keys: Sequence[str] = ()) -> DataFrame:
        """Read the current rows of `table`. `keys` is required if the table has upserts."""
        snapshot_path, append_paths, upsert_segments = self.folders(table)
        df = (
            self.spark.read.parquet(snapshot_path)
            if snapshot_path
            else self.seeds.get(table)
        )
        if append_paths:
            appends = self.spark.read.parquet(*append_paths)
            df = appends if df is None else df.unionByName(appends)
        if upsert_segments:
            if not keys:
                raise ValueError(
                    f"Table {table!r} is kept by upserts; give its keys to read it."
                )
            upserts = self.spark.read.parquet(*(path for _, path in upsert_segments))
            changes = (
                _get_latest_records(upserts, keys) if upsert_segments[1:] else upserts
            ).drop(_VERSION_COL)
            df = changes if df is None else upsert_rows(df, changes, keys)
        if df is None:
            raise FileNotFoundError(f"There is no table {table!r} in {self.location}.")
        return df

    @contextmanager
    def commit(self, label: str) -> Iterator["Draft"]:
        """Open a new version and commit it only if the block exits without an exception."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label takes letters, digits, '_' and '-', not {label!r}."
            )
        version_number = _get_latest_version_number(self._versions()) + 1
        draft = Draft(
            self, version_number, f"{self.location}/{version_number:08d}-{label}"
        )
        yield draft
        touch(self.spark, draft.path(_COMMITTED))

    def _versions(self) -> dict[str, set[str]]:
        """List each version's entries. Only the latest can change, so older listings are cached."""
        if not self._listed:
            self._list("[0-9]" * 8)
        version_number = _get_latest_version_number(self._listed)
        while self._list(f"{version_number:08d}"):
            version_number += 1
        return self._listed

    def _list(self, numbers: str) -> bool:
        paths = glob(self.spark, f"{self.location}/{numbers}-*/*")
        for path in paths:
            version, name = path.split("/")[-2:]
            self._listed.setdefault(version, set()).add(name)
        return bool(paths)

    def _committed(self) -> dict[str, set[str]]:
        return {
            version: names
            for version, names in self._versions().items()
            if _COMMITTED in names
        }


class Draft:
    """An in-progress version, invisible to readers until it is committed."""

    def __init__(self, store: Store, version_number: int, folder: str):
        self._store = store
        self._number = version_number
        self._folder = folder

    def path(self, name: str) -> str:
        """Return the path of `name` in this version, for writing non-Parquet output."""
        return f"{self._folder}/{name}"

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Write `df` as a full snapshot of the table and return the written rows."""
        df.write.parquet(self.path(table))
        return self._store.spark.read.schema(df.schema).parquet(self.path(table))

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the written rows."""
        return self.replace(table + _APPENDS_SUFFIX, df)

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert or update one row per key. Only changed rows are written, sorted by key."""
        segment, level = df.withColumn(_VERSION_COL, F.lit(self._number)), 0
        existing_segments = self._store.folders(table).upserts
        while (
            len(
                level_paths := [
                    path
                    for segment_level, path in existing_segments
                    if segment_level == level
                ]
            )
            >= MERGE_WIDTH - 1
        ):
            segment, level = (
                segment.unionByName(self._store.spark.read.parquet(*level_paths)),
                level + 1,
            )
        segment = _get_latest_records(segment, keys) if level else segment
        self.replace(
            f"{table}{_UPSERTS_SUFFIX}{level}", segment.sortWithinPartitions(*keys)
        )


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_record = F.max_by(F.struct(*df.columns), _VERSION_COL)
    return df.groupBy(*keys).agg(latest_record.alias("row")).select("row.*")


def _get_latest_version_number(versions: Iterable[str]) -> int:
    return int(max(versions, default="0").partition("-")[0])


def upsert_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `changes` into `target`, matching on `keys` with null-safe equality."""
    changed_keys = changes.select(F.struct(*keys).alias("changed_key"))
    unchanged_rows = target.join(
        changed_keys, F.struct(*keys) == F.col("changed_key"), "left_anti"
    )
    return unchanged_rows.unionByName(changes)


def create_scratch_store(spark: SparkSession, **seeds: DataFrame) -> Store:
    """Create a store in the current run's scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"), seeds)
