import os
import zlib
from collections import Counter
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidewire.llm import queries, tokenizing
from tidewire.llm.huffman import HuffmanCode, code_lengths
from tidewire.llm.token_files import write_token_files
from tidewire.llm.tokenizing import Encoder

TEXT_FRAGMENTS = [
    *"a7é漢😀.,!'-    \n\n\t\r\x0b\x1c\0\x85\xa0\u2003\u3000“",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def load_reference_tokenizer(name=queries.TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def both():
    return Encoder.from_file(queries.TOKENIZER), load_reference_tokenizer()


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_piecewise_encoding_matches_full_text_tokenization(both, texts):
    assert encode_texts(both[0], texts) == reference_token_ids(both[1], texts)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_encoder_supports_special_tokens_as_text_and_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 1000)
    encoder = Encoder.from_file(name, specials_as_text=True)
    tokenizer = load_reference_tokenizer(name)
    tokenizer.encode_special_tokens = True
    for texts in (
        ["The <|endoftext|> end.", None],
        [generate_text(700, 0), ""],
        [generate_text(800, 0)],
    ):
        assert encode_texts(encoder, texts) == reference_token_ids(tokenizer, texts)


@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 3, 8, 30, 200]), min_size=1, max_size=8),
    st.integers(3, 6),
)
@settings(deadline=None, database=None)
def test_length_limited_huffman_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits).tolist()
    nonzero_counts = sorted(filter(None, counts), reverse=True)
    candidates = combinations_with_replacement(
        range(1, max_bits + 1), len(nonzero_counts)
    )
    min_total_bits = min(
        np.dot(nonzero_counts, candidate)
        for candidate in candidates
        if sum(2.0**-length for length in candidate) <= 1
    )
    assert np.dot(counts, lengths) == min_total_bits and max(lengths) <= max_bits
    assert [bool(length) for length in lengths] == [bool(count) for count in counts]
    assert sum(2.0**-length for length in lengths if length) <= 1


def test_codes_are_canonical_and_blocks_decode_independently():
    lengths = code_lengths(
        np.array([2 ** (token_id * 7 % 40) for token_id in range(40)]), 25
    )
    codewords, next_code, previous_length = {}, 0, 0
    for length, token_id in sorted(
        (length, token_id) for token_id, length in enumerate(lengths.tolist())
    ):
        next_code <<= length - previous_length
        codewords[token_id], next_code, previous_length = (
            f"{next_code:0{length}b}",
            next_code + 1,
            length,
        )
    ids = np.random.default_rng(0).integers(0, 40, 1003)
    code = HuffmanCode(lengths)
    bits, checkpoints = code.encode(ids, 10)
    assert previous_length == 25
    assert "".join(f"{byte:08b}" for byte in bits) == "".join(
        codewords[token_id] for token_id in ids
    ).ljust(8 * len(bits), "0")
    for block, start in enumerate(range(0, len(ids), 10)):
        expected = ids[start : start + 10].tolist()
        assert (
            code.decode(bits, checkpoints[block : block + 1], 10)[
                : len(expected)
            ].tolist()
            == expected
        )
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, np.int64), 3)


def test_round_trip_with_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_edge_case_rows() + [
        (500 - seed, generate_text(seed, seed, 99)) for seed in range(120)
    ]
    docs_df = with_conflicting_columns(documents(session, rows))
    encoder = Encoder.from_file(queries.TOKENIZER)
    files = write_token_files(
        docs_df,
        encoder,
        str(tmp_path),
        end_id=70_000,
        max_bits=10,
        block_ids=16,
        segment_bytes=900,
    )

    actual = sorted(files.documents().collect(), key=lambda row: row.start)
    expected = zip(
        rows, reference_token_ids(load_reference_tokenizer(), [row[1] for row in rows])
    )
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(
        (row[0], *ids, 70_000) for row, ids in expected
    )
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )

    token_stream = [token_id for row in actual for token_id in row.ids]
    assert {row.id: row["count"] for row in files.code.collect()} == Counter(
        token_stream
    )
    assert files.code.agg(F.max("length")).first()[0] == 10
    part_files = sorted(tmp_path.glob("segments/part=*/*.parquet"))
    starts = [
        start
        for part_file in part_files
        for start in pq.ParquetFile(part_file).read()["start"].to_pylist()
    ]
    assert len(part_files) > 1 and starts == sorted(starts)
    for start, end in (
        (0, 1),
        (50_003, 50_100),
        (len(token_stream) - 5000, len(token_stream) + 9),
        (40, 40),
    ):
        range_rows = sorted(files.between(start, end).collect())
        assert [token_id for row in range_rows for token_id in row.ids] == token_stream[
            start:end
        ]


def test_handles_empty_input_single_token_id_and_corrupt_data(spark, tmp_path):
    encoder = Encoder.from_file(queries.TOKENIZER)
    assert (
        write_token_files(documents(spark, []), encoder, str(tmp_path / "none"))
        .documents()
        .collect()
        == []
    )
    files = write_token_files(
        documents(spark, [None, ""]), encoder, str(tmp_path / "ends")
    )
    assert sorted(map(tuple, files.documents().collect())) == [
        (0, 0, 1, [0]),
        (1, 1, 1, [0]),
    ]
    # Deliberately corrupt the encoded bits.
    files.segments = files.segments.withColumn("bits", F.lit(b"\1"))
    with pytest.raises(PythonException, match="damaged"):
        files.documents().collect()


def test_query_matches_reference_tokenizer(spark, data_dir):
    docs = sorted(
        queries.read_table(spark, data_dir).select("doc_id", "text").collect()
    )
    expected, start = [], 0
    for row, ids in zip(
        docs,
        reference_token_ids(load_reference_tokenizer(), [row.text for row in docs]),
    ):
        expected.append(
            (row.doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        start += len(ids) + 1
    assert (
        sorted(map(tuple, queries.token_stream(spark, data_dir).collect())) == expected
    )
