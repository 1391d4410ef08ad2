"""Hash-partitioned lookup of the channels in a subscription's groups.

Groups can be arbitrarily large, so the stream planner only counts channels and each task loads its own
partition. Partitioning by name means a channel is fetched once, however many groups and changes reference it.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds

from tidewire.sources.ledger import locate

_MEMBERSHIP_ARROW_SCHEMA = pa.schema(
    [("group_name", pa.string()), ("channel", pa.string())]
)


class GroupMembers:
    """Every channel that the tables at ``membership-paths`` have so far named for one of ``channel-groups``.

    Without that option, all groups count. Spark decides which of them held a channel at the time of each message.
    """

    def __init__(self, options: Mapping[str, str]):
        self.paths: list[str] = json.loads(options.get("membership-paths", "[]"))
        groups = json.loads(options.get("channel-groups", "null"))
        group_field = ds.field("group_name")
        is_subscribed = (
            group_field.is_valid()
            if groups is None
            else group_field.isin(pa.array(groups, pa.string()))
        )
        self._wanted = is_subscribed & ds.field("channel").is_valid()
        self._rows_by_file: dict[str, int] = {}

    def count(self) -> int:
        """Count matching membership rows, including duplicates. Only files added since the last call are read."""
        cached_counts = self._rows_by_file
        self._rows_by_file = {
            file: cached_counts[file] if file in cached_counts else scanner.count_rows()
            for file, scanner in self._scans()
        }
        return sum(self._rows_by_file.values())

    def share(self, partition_id: int, num_partitions: int) -> set[str]:
        """Return the channels in one hash partition, holding only those and one record batch in memory."""
        batches = (
            batch for _, scanner in self._scans() for batch in scanner.to_batches()
        )
        channels = (
            channel
            for batch in batches
            for channel in pc.unique(batch["channel"]).to_pylist()
        )
        return {
            channel
            for channel in channels
            if zlib.crc32(channel.encode()) % num_partitions == partition_id
        }

    def _scans(self) -> Iterator[tuple[str, ds.Scanner]]:
        for filesystem, path in map(locate, self.paths):
            for fragment in ds.dataset(
                path, _MEMBERSHIP_ARROW_SCHEMA, "parquet", filesystem
            ).get_fragments():
                yield fragment.path, fragment.scanner(
                    _MEMBERSHIP_ARROW_SCHEMA, columns=["channel"], filter=self._wanted
                )
