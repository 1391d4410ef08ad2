"""Sparse all-reduce: sum counts across all corpus chunks and return to each chunk the totals for its keys.

In an all-to-all exchange, the number of messages per chunk and per key bucket would both grow with the
corpus. Counts are instead routed through a butterfly network (Zhao and Canny, 2014). A node's address
has one digit per level. At each level, a node sums the counts it received and forwards each key to the
address formed by replacing the next digit of its own with that of the key's bucket. Totals return along
the same path. Regardless of key skew, each node handles about as many keys as one chunk and communicates
with a bounded number of nodes. A corpus of up to ``MAX_FANOUT`` chunks needs only one level.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tidewire.llm import arrays
from tidewire.llm.jobs import Workspace

MAX_FANOUT = 512

_ENDPOINT_FIELDS = [("sender", pa.int64()), ("node", pa.int64())]
REQUEST_SCHEMA = pa.schema(
    [*_ENDPOINT_FIELDS, ("keys", pa.binary()), ("counts", pa.binary())]
)
_RESPONSE_SCHEMA = pa.schema(
    [*_ENDPOINT_FIELDS, ("totals", pa.binary()), ("distinct", pa.int64())]
)


@dataclass(frozen=True)
class ButterflyNetwork:
    """A butterfly network in which each node fans out to ``fan`` nodes on the next level."""

    fan: int
    levels: int

    @classmethod
    def of(cls, n_buckets: int, max_fan: int = MAX_FANOUT) -> ButterflyNetwork:
        """Build the shallowest network with at least ``n_buckets`` buckets. Use at least one bucket per chunk."""
        if max_fan < 2:
            raise ValueError("max_fan must be at least 2")
        levels = next(levels for levels in count(1) if max_fan**levels >= n_buckets)
        return cls(
            bisect_left(
                range(max_fan), n_buckets, lo=2, key=lambda fanout: fanout**levels
            ),
            levels,
        )

    @property
    def nodes(self) -> int:
        """The number of nodes per level."""
        return self.fan**self.levels

    def address_of(self, values: np.ndarray, buckets_per_node: int = 1) -> np.ndarray:
        """Hash each 64-bit integer to a pseudorandom address.

        ``buckets_per_node`` adds a leading digit that identifies a bucket within its node and is ignored in routing.
        """
        return (
            arrays.mix(values.view(np.uint64))
            % np.uint64(self.nodes * buckets_per_node)
        ).astype(np.int64)

    def step(self, address: int, level: int, buckets: np.ndarray) -> np.ndarray:
        """Return the next hop from the node at ``address`` for each destination bucket."""
        stride = self.fan ** (self.levels - 1 - level)
        return (
            address
            + (buckets // stride % self.fan - address // stride % self.fan) * stride
        )

    def ask(
        self, chunk_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build a chunk's ``REQUEST_SCHEMA`` rows from its distinct 64-bit hashes, sorted ascending, and their counts."""
        return self._parcels(
            chunk_id, self.address_of(np.array([chunk_id]))[0], 0, keys, counts
        )

    def answer(
        self, requests_df: DataFrame, workspace: Workspace, level: int = 0
    ) -> DataFrame:
        """Compute and materialise the responses. Use ``unpack_totals`` to read those for a single ``sender``.

        The ``distinct`` column sums to the number of keys with a nonzero total.
        """
        schema = from_arrow_schema(_RESPONSE_SCHEMA)
        if level == self.levels - 1:
            return workspace.store(
                requests_df.groupBy("node").applyInArrow(_respond_to_bucket, schema)
            )

        def forward_requests(asked: pa.Table) -> pa.Table:
            node, (keys, _, counts) = asked["node"][0].as_py(), _aggregate_requests(
                asked
            )
            return pa.table(self._parcels(node, node, level + 1, keys, counts))

        stored_requests_df = workspace.store(requests_df)
        forwarded_df = stored_requests_df.groupBy("node").applyInArrow(
            forward_requests, from_arrow_schema(REQUEST_SCHEMA)
        )
        next_responses_df = self.answer(forwarded_df, workspace, level + 1)
        responses_df = workspace.store(
            stored_requests_df.groupBy("node")
            .cogroup(next_responses_df.groupBy("sender"))
            .applyInArrow(_relay_responses, schema)
        )
        workspace.discard(stored_requests_df, next_responses_df)
        return responses_df

    def _parcels(
        self,
        sender: int,
        address: int,
        level: int,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        nodes = self.step(
            address,
            level,
            (keys // np.uint64(2**64 // self.nodes + 1)).astype(np.int64),
        )
        starts = np.flatnonzero(arrays.changes(nodes))
        packed = (
            [arrays.pack(part) for part in np.split(values, starts[1:])]
            for values in (keys, counts)
        )
        return pa.record_batch(
            [np.full(len(starts), sender), nodes[starts], *packed],
            schema=REQUEST_SCHEMA,
        )


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Return the totals for one sender's keys, in request order."""
    return np.concatenate(
        [
            arrays.unpack(part)
            for part in responses.sort_by("node")["totals"].to_pylist()
        ]
    )


def _aggregate_requests(
    asked: pa.Table,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return a node's distinct keys, each request's indices into them, and the summed count per key."""
    parts = [arrays.unpack(part, np.uint64) for part in asked["keys"].to_pylist()]
    keys, key_indices = np.unique(np.concatenate(parts), return_inverse=True)
    counts = np.bincount(
        key_indices,
        np.concatenate([arrays.unpack(part) for part in asked["counts"].to_pylist()]),
    )
    return (
        keys,
        np.split(key_indices, np.cumsum([len(part) for part in parts])[:-1]),
        counts.astype(np.int64),
    )


def _respond_to_bucket(asked: pa.Table) -> pa.Table:
    _, key_indices, totals = _aggregate_requests(asked)
    return _build_responses(asked, key_indices, totals, np.count_nonzero(totals))


def _relay_responses(asked: pa.Table, answered: pa.Table) -> pa.Table:
    return _build_responses(
        asked,
        _aggregate_requests(asked)[1],
        unpack_totals(answered),
        answered["distinct"].to_numpy().sum(),
    )


def _build_responses(
    asked: pa.Table, key_indices: list[np.ndarray], totals: np.ndarray, n_distinct: int
) -> pa.Table:
    packed = [arrays.pack(totals[indices]) for indices in key_indices]
    return pa.table(
        [
            asked["sender"],
            asked["node"],
            packed,
            [n_distinct] + [0] * (len(key_indices) - 1),
        ],
        schema=_RESPONSE_SCHEMA,
    )
