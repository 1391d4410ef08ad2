"""A Parquet table with atomic appends, upserts and compaction.

Plain Parquet directories support none of these, and Spark's file sink is append-only. Each write therefore
goes to a new directory, and becomes visible once a versioned manifest that lists it is committed::

    versions/7.json                                  the active directories, and each writer's last batch
    data/commit=<id>/event_date=2025-03-10/*.parquet

Upserts are merge-on-read: an upsert is an append to a table whose ``TableSpec`` defines ``merge``.
Its cost depends on the new rows rather than the table size, and readers see the merged rows.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import pairwise
from operator import or_
from time import monotonic
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewire.functions import time
from tidewire.sinks.files import HadoopDirectory
from tidewire.sinks.merges import MergeFunction

# Compact once a partition has this many directories at the same level. Tiering limits write amplification.
_COMPACTION_THRESHOLD = 8

# Retention period for directories superseded by compaction. Reads must finish within this time.
RETENTION_SECONDS_CONF = "spark.tidewire.keepSupersededSeconds"
_DEFAULT_RETENTION_SECONDS = 6 * 3600

# Maximum number of time ranges in a scan filter. Above this, ranges are merged across the smallest gaps.
_MAX_RANGES = 64


class CommitConflictError(RuntimeError):
    """Raised when a concurrent job has already rewritten the same directories."""


class BatchId(NamedTuple):
    """An idempotency key for a write, which lets a table skip replayed batches."""

    writer: str
    number: int


@dataclass(frozen=True)
class TableSpec:
    """The schema, physical layout and merge strategy of a table.

    ``day`` is the date partition column and ``sort_by`` is the sort order within files; together they
    enable partition pruning and data skipping. ``merge`` reduces rows to one per key. It must preserve
    the schema, and its result must not depend on how rows are ordered or grouped.
    Setting ``merge`` or ``fold`` enables auto-compaction; otherwise the table is compacted only by
    calling ``compact``. The ``optional`` columns may be omitted on write and default to null.
    """

    schema: str
    day: str | None = None
    sort_by: tuple[str, ...] = ()
    merge: MergeFunction | None = None
    fold: bool = False
    optional: tuple[str, ...] = ()


@dataclass
class Manifest:
    """A table version: its data directories with their compaction levels, and each writer's progress."""

    version: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def has_applied(self, batch: BatchId | None) -> bool:
        return batch is not None and self.marks.get(batch.writer, -1) >= batch.number


class Table:
    """A versioned Parquet table at ``path``. A table with no commits reads as empty.

    Concurrent writers are safe only where rename fails if the destination exists, as on HDFS. On other
    file systems, use a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.layout = layout
        self._folder = HadoopDirectory(spark, path)
        self._schema = StructType.fromDDL(layout.schema)
        self._manifest = Manifest()
        self._superseded: deque[tuple[float, str]] = deque()

    @property
    def path(self) -> str:
        return self._folder.path

    @property
    def columns(self) -> list[str]:
        return list(self._schema.names)

    def manifest(self) -> Manifest:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        latest = self._manifest
        version, step = latest.version, 1
        while step:
            if self._folder.exists(f"versions/{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != latest.version:
            latest = self._manifest = Manifest(
                **json.loads(self._folder.read(f"versions/{version}.json"))
            )
        return latest

    def is_new(self) -> bool:
        """Return whether the table has no commits."""
        return self.manifest().version == 0

    def days(self) -> set[str]:
        """Return the dates of the non-empty partitions as ISO strings."""
        return {_parse_partition_date(folder) for folder in self.manifest().folders}

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the latest version, optionally limited to the given date partitions.

        Later commits don't affect the snapshot, and its files are retained for at least ``RETENTION_SECONDS_CONF``.
        """
        folders = [
            folder
            for folder in self.manifest().folders
            if days is None or _parse_partition_date(folder) in days
        ]
        df = self._scan(folders)
        is_merged = len(folders) == len(
            {_parse_partition_date(folder) for folder in folders}
        )
        return df if is_merged else self._merge(df)

    def read_near(self, df: DataFrame, column: str, reach: int = 0) -> DataFrame:
        """Read the stored rows within ``reach`` microseconds of any minute that occurs in ``df``.

        ``column`` is a timetoken or timestamp column in both ``df`` and the table. Its range filters are pushed
        down, so a table sorted by it skips the rest of each partition. The result may include extra rows.
        """
        is_timestamp = self._schema[column].dataType.simpleString() == "timestamp"
        micros = F.unix_micros(column) if is_timestamp else time.event_micros(column)
        minutes = collect_epoch_minutes(df, micros)
        if not minutes:
            return self.read(())

        def to_literal(epoch_micros: int) -> Column:
            if is_timestamp:
                return F.timestamp_micros(F.lit(epoch_micros))
            return F.lit(
                max(-(2**63), min(epoch_micros * time.TICKS_PER_MICROSECOND, 2**63 - 1))
            )

        range_filters = (
            F.col(column).between(to_literal(start - reach), to_literal(end + reach))
            for start, end in build_covering_ranges(minutes)
        )
        days = {
            day
            for minute in minutes
            for day in range(
                (minute * time.MINUTE - reach) // time.DAY,
                (minute * time.MINUTE + reach) // time.DAY + 1,
            )
        }
        # Keep nulls: rows written before the column was added may still fall within the ranges.
        return self.read(self.days_where(days.__contains__)).where(
            reduce(or_, range_filters, F.isnull(column))
        )

    def days_where(self, predicate: Callable[[int], bool]) -> set[str]:
        """Return the partition dates whose epoch day matches ``predicate``, plus any outside the years 1 to 9999."""
        return {
            day
            for day in self.days()
            if (epoch_day := time.day_number(day)) is None or predicate(epoch_day)
        }

    def append(self, df: DataFrame, batch: BatchId | None = None, **marks: int) -> None:
        """Append rows, or upsert them if the table has a merge function. Already applied batches are skipped.

        ``marks`` are caller-defined counters, committed atomically with the rows.
        """
        if self.manifest().has_applied(batch):
            return
        self._commit(
            dict.fromkeys(self._write(self._merge(df)), 0), batch=batch, **marks
        )
        if self.layout.merge or self.layout.fold:
            self._fold()

    def replace(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Overwrite the table with ``df``."""
        current_folders = list(self.manifest().folders)
        self._commit(
            dict.fromkeys(self._write(self._merge(df)), 0), current_folders, batch
        )

    def remove(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Delete one identical row per row of ``df`` by rewriting the table. Already applied batches are skipped."""
        current = self.manifest()
        if not current.has_applied(batch):
            remaining_df = self._merge(self._scan(list(current.folders))).exceptAll(
                df.select(*self.columns)
            )
            self._commit(
                dict.fromkeys(self._write(remaining_df), 0), current.folders, batch
            )

    def drop_days(self, days: Collection[str]) -> None:
        """Drop the given date partitions in a metadata-only commit."""
        if folders := [
            folder
            for folder in self.manifest().folders
            if _parse_partition_date(folder) in days
        ]:
            self._commit({}, removed=folders)

    def compact(self) -> None:
        """Rewrite every partition with new rows since its last compaction, clustering files by ``sort_by``."""
        levels = self.manifest().folders
        uncompacted = [
            folders
            for folders in _group_folders(levels, _parse_partition_date)
            if len(folders) > 1 or levels[folders[0]] == 0
        ]
        self._rewrite([folder for folders in uncompacted for folder in folders])

    def purge(self) -> None:
        """Delete directories this instance wrote and superseded, once the retention period for readers expires."""
        retention_seconds = float(
            self.spark.conf.get(RETENTION_SECONDS_CONF, str(_DEFAULT_RETENTION_SECONDS))
        )
        while (
            self._superseded
            and self._superseded[0][0] + retention_seconds <= monotonic()
        ):
            self._folder.remove_own(self._superseded.popleft()[1])

    def unused_folders(self) -> list[str]:
        """List the orphaned data directories, which were either superseded or never committed.

        The library doesn't delete data written by another run. Clean these up with the storage system's
        own tools, while no job is writing to the table or reading an earlier version.
        """
        folders = (
            [f"data/{name}" for name in self._folder.subfolders("data")]
            if self._folder.exists("data")
            else []
        )
        if self.layout.day:
            folders = [
                f"{commit_folder}/{name}"
                for commit_folder in folders
                for name in self._folder.subfolders(commit_folder)
            ]
        active_folders = self.manifest().folders
        return sorted(
            f"{self.path}/{folder}"
            for folder in folders
            if folder not in active_folders
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return self.layout.merge(df).select(*self.columns) if self.layout.merge else df

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(self._schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        reader = self.spark.read.schema(f"{self.layout.schema}, commit string").option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            *self.columns
        )

    def _write(self, df: DataFrame, cluster: bool = False) -> list[str]:
        partition_column = self.layout.day
        if missing_columns := [
            name for name in self.layout.optional if name not in df.columns
        ]:
            df = df.withColumns(dict.fromkeys(missing_columns, F.lit(None)))
        df = df.select(
            *(F.col(column.name).cast(column.dataType) for column in self._schema)
        )
        sort_columns = (
            [partition_column, *self.layout.sort_by]
            if partition_column
            else self.layout.sort_by
        )
        if cluster and self.layout.sort_by:
            # Use row position as a tiebreaker, so equal sort keys (e.g. duplicate messages) can span partitions.
            df = df.withColumn("_position", F.monotonically_increasing_id())
            df = df.repartitionByRange(*sort_columns, "_position").drop("_position")
        elif partition_column and cluster:
            df = df.hint("rebalance", partition_column)
        commit_folder = self._folder.write_parquet(
            "data/commit=",
            df.sortWithinPartitions(*sort_columns) if sort_columns else df,
            partition_column,
        )
        return (
            [
                f"{commit_folder}/{name}"
                for name in self._folder.subfolders(commit_folder)
            ]
            if partition_column
            else [commit_folder]
        )

    def _fold(self) -> None:
        levels = self.manifest().folders
        groups = _group_folders(
            levels, lambda folder: (_parse_partition_date(folder), levels[folder])
        )
        if groups_to_compact := [
            folders for folders in groups if len(folders) >= _COMPACTION_THRESHOLD
        ]:
            # A conflict is harmless here: a concurrent job has already compacted these directories.
            with suppress(CommitConflictError):
                self._rewrite(
                    [folder for folders in groups_to_compact for folder in folders]
                )
        self.purge()

    def _rewrite(self, folders: list[str]) -> None:
        if not folders:
            return
        levels = self.manifest().folders
        next_level = {
            _parse_partition_date(folder): levels[folder] + 1
            for folder in sorted(folders, key=levels.get)
        }
        new_folders = self._write(self._merge(self._scan(folders)), cluster=True)
        self._commit(
            {
                folder: next_level[_parse_partition_date(folder)]
                for folder in new_folders
            },
            removed=folders,
        )

    def _commit(
        self,
        added: dict[str, int],
        removed: Collection[str] = (),
        batch: BatchId | None = None,
        **marks: int,
    ) -> None:
        """Commit the next version optimistically. If a concurrent job commits first, retry on top of its version."""
        removed = set(removed)
        if batch:
            marks[batch.writer] = batch.number
        while not (current := self.manifest()).has_applied(batch):
            if not removed <= current.folders.keys():
                raise CommitConflictError(
                    f"another job rewrote {self.path} meanwhile; nothing was changed"
                )
            retained = {
                folder: level
                for folder, level in current.folders.items()
                if folder not in removed
            }
            manifest = Manifest(
                current.version + 1, retained | added, current.marks | marks
            )
            name = f"versions/{manifest.version}.json"
            if self._folder.create(
                name, json.dumps(asdict(manifest), indent=1).encode()
            ):
                self._manifest = manifest
                self._superseded += (
                    (monotonic(), folder) for folder in sorted(removed)
                )
                return
            if not self._folder.exists(name):
                raise OSError(f"could not create {self.path}/{name}")


def collect_epoch_minutes(df: DataFrame, micros: Column) -> list[int]:
    """Collect the distinct epoch minutes of ``micros`` in ascending order."""
    minutes_df = df.select(time.floor_div(micros, time.MINUTE)).distinct().dropna()
    return sorted(minute for (minute,) in minutes_df.collect())


def build_covering_ranges(minutes: list[int]) -> list[tuple[int, int]]:
    """Cover a sorted, non-empty list of minutes with at most ``_MAX_RANGES`` microsecond ranges for a scan filter."""
    gaps = sorted(
        (pair for pair in pairwise(minutes) if pair[1] - pair[0] > 1),
        key=lambda pair: pair[0] - pair[1],
    )
    bounds = [
        minutes[0],
        *(minute for gap in sorted(gaps[: _MAX_RANGES - 1]) for minute in gap),
        minutes[-1],
    ]
    return [
        (first * time.MINUTE, (last + 1) * time.MINUTE)
        for first, last in zip(bounds[::2], bounds[1::2])
    ]


def collect_dates_within(df: DataFrame, micros: Column, reach: int = 0) -> set[str]:
    """Collect the UTC dates within ``reach`` microseconds of ``micros``, for partition pruning in ``Table.read``."""
    days = F.sequence(
        time.floor_div(micros - reach, time.DAY),
        time.floor_div(micros + reach, time.DAY),
    )
    days_df = df.select(F.explode(days).alias("day")).distinct()
    return {
        row[0]
        for row in days_df.select(
            time.day_number_to_date(F.col("day")).cast("string")
        ).collect()
    }


def _parse_partition_date(folder: str) -> str:
    """Return the date in ``data/commit=<id>/<column>=<date>``, or an empty string for an unpartitioned table."""
    return folder.split("/")[2].partition("=")[2] if folder.count("/") == 2 else ""


def _group_folders(
    folders: Iterable[str], key: Callable[[str], object]
) -> list[list[str]]:
    groups = defaultdict(list)
    for folder in folders:
        groups[key(folder)].append(folder)
    return list(groups.values())
