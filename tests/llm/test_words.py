import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, words
from tidewire.llm import arrays
from tidewire.llm.words import Words, split_words

TEXTS = st.lists(st.none() | st.text("ab é\x00\t\n 😀", max_size=60), max_size=8)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_hashes_match_reference_split(texts):
    actual = Words.of(pa.array([""] + texts, pa.string())[1:])
    expected = [word for text in texts for word in words(text)]
    assert actual.counts.tolist() == [len(words(text)) for text in texts]
    assert actual.spaced()[0].decode() == "".join(f"{word} " for word in expected)
    hashes = actual.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_spark_splits_words_on_ascii_whitespace_only(spark):
    docs_df = documents(
        spark,
        [
            None,
            "",
            " \r\n ",
            " a  b ",
            "x".join(map(chr, range(0x3001))),
            "😀\x0b\x0c😀\t",
        ],
    )
    assert all(
        actual == words(text)
        for text, actual in docs_df.select(
            "text", split_words(docs_df["text"])
        ).collect()
    )


def test_long_words_differing_in_last_character_have_distinct_hashes():
    texts = [
        f"{'a' * length}{suffix}"
        for length in (7, 8, 15, 16, 31, 32, 33, 5000)
        for suffix in "xy"
    ]
    assert len(set(Words.of(pa.array(texts)).hashes())) == len(texts)


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
@settings(deadline=None, database=None)
def test_pack_unpack_round_trip(values):
    assert arrays.unpack(arrays.pack(np.array(values, np.int64))).tolist() == values


def test_groups_span_batch_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3])
    ]
    assert [sum(map(len, group)) for group in arrays.groups(batches, "key")] == [
        2,
        3,
        1,
    ]
