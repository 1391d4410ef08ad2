"""Store a corpus as a single stream of token ids, compressed with a canonical Huffman code.

::

    code/*.parquet                    each observed token id, with its corpus frequency and code length
    segments/part=000007/*.parquet    segments of whole documents; partitions are numbered in stream order

Each segment stores its ``start`` offset in the stream, its document ids and lengths, the encoded ``bits``
with their CRC-32, and ``checkpoints``, the bit offset of each block of ``block_ids`` tokens. Parquet is only
the container: Spark's commit protocol handles executor loss, and range reads can skip whole files.

The texts are shuffled once, to sort by document id, and tokenized once. The Huffman code is built from
token counts over the whole corpus; the number of counts is bounded by the vocabulary size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewire.llm import arrays
from tidewire.llm.huffman import HuffmanCode, code_lengths
from tidewire.llm.jobs import Workspace, map_batches
from tidewire.llm.ordering import add_range_offsets
from tidewire.llm.tokenizing import Encoder

# Approximate size of the input text in each segment.
_SEGMENT_BYTES = 2 * 2**20

_INT64_LIST = pa.list_(pa.int64())
_DOCUMENT_FIELDS = [
    ("n_tokens", pa.int64()),
    ("doc_ids", _INT64_LIST),
    ("lengths", _INT64_LIST),
]
_TOKENIZED_SCHEMA = pa.schema(
    [("end", pa.int64()), *_DOCUMENT_FIELDS, ("ids", pa.binary())]
)
_ENCODED_FIELDS = [
    ("block_ids", pa.int32()),
    ("checkpoints", _INT64_LIST),
    ("bits", pa.binary()),
    ("crc32", pa.int64()),
]
_SEGMENT_SCHEMA = pa.schema(
    [("part", pa.string()), ("start", pa.int64()), *_DOCUMENT_FIELDS, *_ENCODED_FIELDS]
)
_TOKEN_COUNT_SCHEMA = pa.schema([("id", pa.int64()), ("count", pa.int64())])


class TokenFiles:
    """Reader for the output of ``write_token_files`` at ``path``. Decoding a corrupt segment raises an error."""

    def __init__(self, spark: SparkSession, path: str):
        self.code = spark.read.parquet(f"{path}/code")
        self.segments = spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
            f"{path}/segments"
        )
        self._huffman = HuffmanCode(
            _to_dense_array(self.code.toArrow(), "length").astype(np.uint8)
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``, including the end token.

        ``ids`` is an array column, or a binary column of little-endian 32-bit integers if ``packed`` is set.
        """
        int_columns = ("doc_id", "start", "n_tokens")
        schema = pa.schema(
            [*((name, pa.int64()) for name in int_columns), ("ids", _ids_type(packed))]
        )
        return map_batches(
            self.segments,
            partial(_decode_documents, code=self._huffman, schema=schema),
            schema,
        )

    def between(self, start: int, end: int) -> DataFrame:
        """Return the tokens in ``[start, end)``, as one row of ``start`` and ``ids`` per overlapping segment.

        Only the blocks that overlap the range are decoded.
        """
        code = self._huffman
        schema = pa.schema([("start", pa.int64()), ("ids", _ids_type(False))])

        def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in _rows(batches):
                local_start = max(start - segment["start"], 0)
                local_end = min(end - segment["start"], segment["n_tokens"])
                if local_start < local_end:
                    ids = _decode_segment(segment, code, local_start, local_end)
                    yield pa.record_batch(
                        [[segment["start"] + local_start], [ids.view(np.int32)]],
                        schema=schema,
                    )

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        return map_batches(
            self.segments.where(overlaps & (F.col("start") > start - self._longest())),
            decode_range,
            schema,
        )

    def _longest(self) -> int:
        """Return the maximum segment length in tokens, which gives a lower bound on ``start`` for predicate pushdown."""
        return self.segments.agg(F.max("n_tokens")).first()[0] or 0


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    end_id: int = 0,
    max_bits: int = 20,
    block_ids: int = 256,
    segment_bytes: int = _SEGMENT_BYTES,
) -> TokenFiles:
    """Tokenize each document, append ``end_id``, and write the token stream in ascending ``doc_id`` order.

    ``path`` must not already contain token files. Code lengths are capped at ``max_bits``, so the decoding
    table has at most ``2 ** max_bits`` entries.

    A null or empty text produces only ``end_id``, and a very long text produces an oversized segment. Null
    document ids sort last, ties are broken by text hash, and duplicate rows are preserved. Empty input
    produces files with no documents.
    """
    if block_ids < 1 or not 0 <= end_id < 2**24:
        raise ValueError(
            "block_ids must be at least 1, and end_id from 0 to below 2**24"
        )
    spark = docs.sparkSession
    workspace = Workspace(spark, "tokens")
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    # The input partition id breaks ties between duplicate rows and is stable across task retries.
    texts = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("hash")
    )
    sort_keys = (F.asc_nulls_last("doc_id"), "hash", "origin")
    sorted_docs = (
        texts.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenized = workspace.store(
        map_batches(
            sorted_docs.select("doc_id", "text"),
            lambda batches: _tokenize(
                arrays.pieces(batches, segment_bytes), broadcast_encoder.value, end_id
            ),
            _TOKENIZED_SCHEMA,
        ).withColumn("part", F.spark_partition_id())
    )

    counts = map_batches(
        tokenized.select("n_tokens", "ids"), _count_tokens, _TOKEN_COUNT_SCHEMA
    )
    counts = _to_dense_array(
        counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow(), "count"
    )
    code = HuffmanCode(code_lengths(counts, max_bits))

    with_offsets = add_range_offsets(
        tokenized.withColumn("range", F.col("part")), "range", "end"
    )
    segments = map_batches(
        with_offsets,
        partial(_encode_segments, code=code, block_ids=block_ids),
        _SEGMENT_SCHEMA,
    )
    segments.sortWithinPartitions("part", "start").write.parquet(
        f"{path}/segments", partitionBy="part"
    )
    # Write the code table last, so that output with missing segments can't be opened.
    observed_ids = np.flatnonzero(counts)
    code_table = pa.table(
        {
            "id": observed_ids,
            "count": counts[observed_ids],
            "length": code.lengths[observed_ids].astype(np.int32),
        }
    )
    spark.createDataFrame(code_table).coalesce(1).write.parquet(f"{path}/code")
    workspace.discard(tokenized)
    return TokenFiles(spark, path)


def _tokenize(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield one segment per batch, with token ids in the smallest dtype that fits and a partition-local ``end`` offset."""
    end = 0
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(
            ids.astype(np.min_scalar_type(ids.max(initial=end_id))), offsets[1:], end_id
        )
        end += len(ids)
        row = (
            end,
            len(ids),
            batch["doc_id"].to_pylist(),
            np.diff(offsets) + 1,
            arrays.compress(ids.tobytes()),
        )
        yield pa.record_batch([[value] for value in row], schema=_TOKENIZED_SCHEMA)


def _read_raw_ids(segment: dict) -> np.ndarray:
    id_bytes = arrays.decompress(segment["ids"])
    return np.frombuffer(id_bytes, f"u{len(id_bytes) // segment['n_tokens']}")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for segment in _rows(batches):
        prev_counts = counts
        counts = np.bincount(_read_raw_ids(segment), minlength=len(counts))
        counts[: len(prev_counts)] += prev_counts
    yield pa.record_batch(
        [np.flatnonzero(counts), counts[counts > 0]], schema=_TOKEN_COUNT_SCHEMA
    )


def _encode_segments(
    batches: Iterator[pa.RecordBatch], code: HuffmanCode, block_ids: int
) -> Iterator[pa.RecordBatch]:
    for segment in _rows(batches):
        bits, checkpoints = code.encode(_read_raw_ids(segment), block_ids)
        segment.update(
            part=f"{segment['part']:06}", start=segment["end"] - segment["n_tokens"]
        )
        segment.update(
            block_ids=block_ids,
            checkpoints=checkpoints,
            bits=bits,
            crc32=zlib.crc32(bits),
        )
        yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)


def _decode_segment(
    segment: dict, code: HuffmanCode, start: int, end: int
) -> np.ndarray:
    """Verify the checksum and decode the token ids in the segment-relative range ``[start, end)``."""
    if zlib.crc32(segment["bits"]) != segment["crc32"]:
        raise ValueError(
            f"the segment that starts at token {segment['start']} is damaged"
        )
    block_size = segment["block_ids"]
    checkpoints = np.array(
        segment["checkpoints"][start // block_size : (end - 1) // block_size + 1]
    )
    return code.decode(segment["bits"], checkpoints, block_size)[start % block_size :][
        : end - start
    ]


def _decode_documents(
    batches: Iterator[pa.RecordBatch], code: HuffmanCode, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for segment in _rows(batches):
        ids = _decode_segment(segment, code, 0, segment["n_tokens"])
        offsets = arrays.lengths_to_offsets(segment["lengths"])
        if schema.field("ids").type == pa.binary():
            buffers = [
                None,
                pa.py_buffer(4 * offsets),
                pa.py_buffer(ids.astype("<u4", copy=False)),
            ]
            ids_per_doc = pa.Array.from_buffers(
                pa.large_binary(), len(offsets) - 1, buffers
            ).cast(pa.binary())
        else:
            ids_per_doc = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
        starts = segment["start"] + offsets[:-1]
        yield pa.record_batch(
            [segment["doc_ids"], starts, segment["lengths"], ids_per_doc], schema=schema
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over rows as dicts, converting one at a time because segments are few and large."""
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _ids_type(packed: bool) -> pa.DataType:
    return pa.binary() if packed else pa.list_(pa.int32())


def _to_dense_array(table: pa.Table, column: str) -> np.ndarray:
    ids = table["id"].to_numpy()
    values = np.zeros(ids.max(initial=0) + 1, np.int64)
    values[ids] = table[column].to_numpy()
    return values
