"""Adapters that connect the ``channel_feed`` source to a remote feed.

The source handles offsets, partitioning and reconnection; an adapter handles the transport.
"""

from __future__ import annotations

import math
import posixpath
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow.fs import FileSelector
from pyspark.sql.datasource import InputPartition

from tidewire.options import Subscription
from tidewire.sources.ledger import FileLedger, LedgerOffset, RowGroup, locate
from tidewire.sources.members import GroupMembers

ENVELOPE_ARROW_SCHEMA = pa.schema(
    [
        ("channel", pa.string()),
        ("timetoken", pa.int64()),
        ("publisher", pa.string()),
        ("payload", pa.string()),
        ("subscription", pa.string()),
    ]
)

# The envelope plus optional delivery metadata. Adapters omit metadata columns that their feed doesn't provide.
DELIVERY_ARROW_SCHEMA = pa.schema(
    [
        *ENVELOPE_ARROW_SCHEMA,
        ("delivery_id", pa.int64()),
        ("received_at", pa.timestamp("us", "UTC")),
        ("cipher_mode", pa.string()),
    ]
)

_TICKS_PER_SECOND = 10_000_000
_FILES_PER_PAGE = 1024
_FOOTER_THREADS = 16


@dataclass
class ChannelSlice(InputPartition):
    """An input partition for one channel's messages with ``after < timetoken <= until``."""

    channel: str
    after: int
    until: int


@dataclass
class GroupSlice(InputPartition):
    """Like ``ChannelSlice``, but for one shard (``share`` of ``shares``) of the groups' member channels."""

    share: int
    shares: int
    after: int
    until: int


class FeedAdapter(ABC):
    """Base class for feeds that are replayable by timetoken range. Each process creates its own instance.

    ``subscription`` holds the subscriber key and the TLS, timeout and proxy settings for the connection.
    ``options`` holds all source options, including adapter-specific ones; a stream fails to start if any
    of ``required_options`` is missing. An adapter signals a lost connection by raising ``OSError``,
    which includes ``ConnectionError`` and ``TimeoutError``. These are retried under the reconnection
    policy; any other exception fails immediately.

    By default the stream offset is the latest timetoken, so late-arriving messages would be missed. An
    adapter for a feed with late data must override ``position``, ``advance``, ``plan`` and ``read``
    to track arrival order, as ``ParquetLogAdapter`` does.
    """

    required_options: tuple[str, ...] = ()
    default_slice_rows = 50_000

    def __init__(self, subscription: Subscription, options: Mapping[str, str]):
        self.subscription = subscription
        self.options = options
        self.slice_rows = int(options.get("slice-rows", self.default_slice_rows))
        self.slice_channels = int(options.get("slice-channels", 100))
        self.max_slices = int(options.get("max-slices", 1000))
        self.members = GroupMembers(options)

    @abstractmethod
    def head(self) -> int:
        """Return the highest timetoken so far. It must never decrease."""

    @abstractmethod
    def fetch(self, channel: str, after: int, until: int) -> Iterator[pa.RecordBatch]:
        """Fetch the channel's messages with ``after < timetoken <= until`` as record batches of delivery columns.

        Must be deterministic: the same range always returns the same rows in the same order.
        """

    def cuts(self, after: int, until: int) -> list[int]:
        """Return split points for a timetoken range, so that a high-volume channel can be read in parallel.

        By default slices are ``slice-seconds`` long, and the older half of ``max-slices`` successively double
        in length, so that a start offset far in the past doesn't put all traffic into one slice.
        """
        slice_ticks = int(self.options.get("slice-seconds", 600)) * _TICKS_PER_SECOND
        split_points = []
        split_point = until - slice_ticks
        while split_point > after and len(split_points) < self.max_slices - 1:
            split_points.append(split_point)
            if len(split_points) >= self.max_slices // 2:
                slice_ticks *= 2
            split_point -= slice_ticks
        return split_points

    def position(self) -> dict:
        """Return the feed's latest offset as a JSON-serializable dict. It always includes the head as ``timetoken``."""
        return {"timetoken": self.head()}

    def advance(self, start: dict, end: dict, max_rows: int) -> dict:
        """Return an offset in ``(start, end]`` that limits the batch to about ``max_rows`` rows.

        By default each slice is assumed to hold ``slice-rows`` rows. If ``end`` has fields other than
        ``timetoken``, it is returned without applying the limit.
        """
        if end.keys() != {"timetoken"}:
            return end
        bounds = self._bounds(start, end)
        tasks_per_range = len(self._own_channels()) + self._shares()
        num_ranges = max(max_rows // (self.slice_rows * max(tasks_per_range, 1)), 1)
        return {"timetoken": bounds[num_ranges]} if num_ranges < len(bounds) else end

    def plan(self, start: dict, end: dict) -> Sequence[InputPartition]:
        """Plan the input partitions between two offsets. A user-specified start offset has only a ``timetoken``."""
        ranges = list(pairwise(self._bounds(start, end)))
        num_shards = self._shares()
        channel_slices = [
            ChannelSlice(channel, *bounds)
            for channel in self._own_channels()
            for bounds in ranges
        ]
        return channel_slices + [
            GroupSlice(shard, num_shards, *bounds)
            for shard in range(num_shards)
            for bounds in ranges
        ]

    def divide(self, partition: InputPartition) -> Sequence[InputPartition]:
        """Divide a partition into splits that are read in order. A reconnection rereads only the current split."""
        if not isinstance(partition, GroupSlice):
            return [partition]
        channels = self.members.share(partition.share, partition.shares).difference(
            self._own_channels()
        )
        return [
            ChannelSlice(channel, partition.after, partition.until)
            for channel in sorted(channels)
        ]

    def read(self, split: InputPartition) -> Iterator[pa.RecordBatch]:
        """Read one split of a partition, always returning the same rows in the same order."""
        return self.fetch(split.channel, split.after, split.until)

    def _own_channels(self) -> list[str]:
        return sorted(set(self.subscription.channel_names))

    def _shares(self) -> int:
        """Return the number of shards for the groups' channels. Once it reaches ``max-slices``, shards grow instead."""
        if not self.members.paths:
            return 0
        return min(
            max(math.ceil(self.members.count() / self.slice_channels), 1),
            self.max_slices,
        )

    def _bounds(self, start: dict, end: dict) -> list[int]:
        after = start["timetoken"]
        until = end["timetoken"]
        return sorted(
            {
                bound
                for bound in (after, until, *self.cuts(after, until))
                if after <= bound <= until
            }
        )


@dataclass
class LogSlice(InputPartition):
    """An input partition of log row groups, filtered to timetokens greater than ``after``."""

    row_groups: list[RowGroup]
    after: int | None


class ParquetLogAdapter(FeedAdapter):
    """Streams the growing Parquet log at the ``log-path`` option, from any file system Arrow supports.

    Its offsets point into the ``FileLedger`` at ``ledger-path``, which must be kept with the stream's
    checkpoint. Each file is therefore delivered once, including late messages, regardless of its name, its
    modification time or the deletion of other files. Files must be written atomically and be immutable; a known
    name with a different size counts as a new file. Each task reads about ``slice-rows`` rows across all channels.

    A file that is deleted between listing and reading fails the stream, unless
    ``skip-missing-files`` is ``true``.
    """

    required_options = ("log-path", "ledger-path")
    default_slice_rows = 1_000_000

    def __init__(self, subscription: Subscription, options: Mapping[str, str]):
        super().__init__(subscription, options)
        self._system, self._root = locate(options["log-path"])

    def head(self) -> int:
        return self.position()["timetoken"]

    def fetch(self, channel: str, after: int, until: int) -> Iterator[pa.RecordBatch]:
        timetoken = ds.field("timetoken")
        predicate = (
            (ds.field("channel") == channel)
            & (timetoken > after)
            & (timetoken <= until)
        )
        return ds.dataset(
            self._root, DELIVERY_ARROW_SCHEMA, "parquet", self._system
        ).to_batches(filter=predicate)

    def position(self) -> dict:
        """List the log once, record new files and return the latest offset. Only new files' footers are read."""
        files = self._list()
        new_keys = [
            key
            for key, is_known in zip(files, self._ledger.knows(list(files)))
            if not is_known
        ]
        with ThreadPoolExecutor(_FOOTER_THREADS) as pool:
            for page_start in range(0, len(new_keys), _FILES_PER_PAGE):
                page_keys = new_keys[page_start : page_start + _FILES_PER_PAGE]
                footers = pool.map(self._row_groups, map(files.get, page_keys))
                self._ledger.record(
                    page_keys, [group for footer in footers for group in footer]
                )
        return self._position_at(self._ledger.end, self._ledger.head)

    def advance(self, start: dict, end: dict, max_rows: int) -> dict:
        """Advance by one or more whole row groups. Rows from all channels count toward ``max_rows``."""
        after = self._after(start)
        max_timetoken = start["timetoken"]
        row_count = 0
        last_offset = None
        for group, ledger_offset in self._ledger.between(
            self._place_of(start), self._place_of(end)
        ):
            if after is None or group.newest > after:
                if row_count and row_count + group.n_rows > max_rows:
                    return self._position_at(last_offset, max_timetoken)
                row_count += group.n_rows
            max_timetoken = max(max_timetoken, group.newest)
            last_offset = ledger_offset
        return end

    def plan(self, start: dict, end: dict) -> Sequence[LogSlice]:
        after = self._after(start)
        slices = []
        row_count = 0
        for group, _ in self._ledger.between(
            self._place_of(start), self._place_of(end)
        ):
            if after is None or group.newest > after:
                if not slices or row_count >= self.slice_rows:
                    slices.append(LogSlice([], after))
                    row_count = 0
                slices[-1].row_groups.append(group)
                row_count += group.n_rows
        return slices

    def divide(self, partition: LogSlice) -> Sequence[LogSlice]:
        return [LogSlice([group], partition.after) for group in partition.row_groups]

    def read(self, split: LogSlice) -> Iterator[pa.RecordBatch]:
        # Channel groups can be arbitrarily large, so their channels are filtered by a downstream Spark join.
        channel = ds.field("channel")
        subscribed_channels = pa.array(self.subscription.channel_names, pa.string())
        predicate = (
            channel.is_valid()
            if "membership-paths" in self.options
            else channel.isin(subscribed_channels)
        )
        if split.after is not None:
            predicate &= ds.field("timetoken") > split.after
        for group in split.row_groups:
            try:
                fragment = self._fragment(group.file, [group.number])
                yield from fragment.to_batches(
                    get_source_schema(self.options), filter=predicate
                )
            except FileNotFoundError:
                if not is_option_enabled(self.options, "skip-missing-files"):
                    raise

    @cached_property
    def _ledger(self) -> FileLedger:
        return FileLedger(self.options["ledger-path"])

    def _position_at(self, ledger_offset: LedgerOffset, timetoken: int) -> dict:
        return {
            "timetoken": timetoken,
            "ledger": self._ledger.identity,
            **ledger_offset._asdict(),
        }

    def _place_of(self, offset: dict) -> LedgerOffset:
        if offset.keys() == {"timetoken"}:
            return LedgerOffset()
        if (
            offset.get("ledger") != self._ledger.identity
            or offset["page"] > self._ledger.end.page
        ):
            raise ValueError(
                "the saved position isn't in this ledger; restore the ledger, or start a new checkpoint"
            )
        return LedgerOffset(offset["page"], offset["entry"])

    def _after(self, start: dict) -> int | None:
        start_timetoken = (
            self.options.get("start-timetoken")
            if "ledger" in start
            else start["timetoken"]
        )
        return None if start_timetoken is None else int(start_timetoken)

    def _list(self) -> dict[str, str]:
        """Return the relative paths of the log's non-hidden files, oldest first, keyed by size and path."""
        root = self._system.get_file_info(self._root)
        entries = (
            [root]
            if root.is_file
            else self._system.get_file_info(FileSelector(self._root, recursive=True))
        )
        files = sorted(
            (file for file in entries if file.is_file),
            key=lambda file: (file.mtime_ns, file.path),
        )
        names = (
            (file.path[len(self._root) :].lstrip("/"), file.size) for file in files
        )
        return {
            f"{size} {name}": name
            for name, size in names
            if "/." not in f"/{name}" and "/_" not in f"/{name}"
        }

    def _fragment(
        self, name: str, row_groups: list[int] | None = None
    ) -> ds.ParquetFileFragment:
        path = posixpath.join(self._root, name) if name else self._root
        return ds.ParquetFileFormat().make_fragment(
            path, self._system, row_groups=row_groups
        )

    def _row_groups(self, name: str) -> list[RowGroup]:
        fragment, row_groups = self._fragment(name), []
        for group in filter(lambda group: group.num_rows, fragment.row_groups):
            max_timetoken = group.statistics.get("timetoken", {}).get("max")
            if max_timetoken is None:
                timetokens = fragment.subset(row_group_ids=[group.id]).to_table(
                    columns=["timetoken"]
                )["timetoken"]
                max_timetoken = pc.max(timetokens).as_py() or 0
            row_groups.append(RowGroup(name, group.id, group.num_rows, max_timetoken))
        return row_groups


def is_option_enabled(options: Mapping[str, str], flag: str) -> bool:
    return options.get(flag, "false").lower() == "true"


def get_source_schema(options: Mapping[str, str]) -> pa.Schema:
    """Return the source's output schema for the given options."""
    return (
        DELIVERY_ARROW_SCHEMA
        if is_option_enabled(options, "delivery-details")
        else ENVELOPE_ARROW_SCHEMA
    )
