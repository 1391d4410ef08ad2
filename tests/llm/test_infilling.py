import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
)
from tidewire.llm import queries
from tidewire.llm.fenwick import FenwickTree
from tidewire.llm.infilling import (
    UNITS,
    FimSentinels,
    fill_in_middle,
    restore_original_text,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)^\s+|\S+\s*",
    "line": r"[^\n]*\n|[^\n]+",
}
COLUMNS = (
    "doc_id",
    "n_units",
    "form",
    "prefix_chars",
    "middle_chars",
    "output",
    "restored",
)


def reference_fim_example(doc_id, text, unit):
    """Build the expected fill-in-the-middle example by splitting the text into units and slicing the list."""
    text = text or ""
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    units = re.findall(UNIT_PATTERNS[unit], text)
    hashes = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hashes[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    if hashes[3] % 100 < 20:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
            text,
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
        text,
    )


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=70)
)
@settings(deadline=None, database=None)
def test_fenwick_tree_matches_prefix_sums(rows):
    counts = np.array(rows)
    tree = FenwickTree(counts)
    prefix_sums = np.cumsum(counts, axis=0) - counts
    assert tree.totals_before(np.arange(len(counts))).tolist() == prefix_sums.tolist()
    expected_blocks = np.repeat(np.arange(len(counts)), counts[:, 0])
    blocks, offsets = tree.descend(np.arange(len(expected_blocks)))
    assert (
        blocks.tolist() == expected_blocks.tolist()
        and offsets.tolist() == prefix_sums[expected_blocks].tolist()
    )


@pytest.mark.parametrize("unit", UNITS)
def test_matches_reference_with_edge_case_rows_and_conflicting_columns(spark, unit):
    rng = random.Random(0)
    fragments = [*"aé漢😀<>PSM \n\t", "\r\n", "e\u0301", "x" * 300]
    rows = [
        (100 + n, "".join(rng.choices(fragments, k=rng.choice([1, 2, 9, 90]))))
        for n in range(600)
    ]
    rows += [row[:2] for row in make_edge_case_rows()] + [
        (7, "a <M> b"),
        (8, "é" * 64),
        (9, "😀" * 600_000),
    ]
    examples_df = fill_in_middle(with_conflicting_columns(documents(spark, rows)), unit)
    result_df = examples_df.withColumn(
        "restored", restore_original_text(F.col("output"), F.col("form"))
    ).select(*COLUMNS, "cuts")
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*reference_fim_example(*row, unit), "extra") for row in rows
    )


def test_rates_and_sentinels_are_configurable(spark):
    sentinels = FimSentinels("<|before|>", "<|after|>", "<|gap|>")
    docs = documents(spark, ["one <P> two <|gap"] * 400)
    examples_df = fill_in_middle(docs, percent=50, spm_percent=100, markers=sentinels)
    rows = examples_df.withColumn(
        "restored", restore_original_text(F.col("output"), F.col("form"), sentinels)
    ).collect()
    form_counts = Counter(row.form for row in rows)
    assert set(form_counts) == {"plain", "spm"} and 160 < form_counts["spm"] < 240
    assert all(
        row.restored == row.text
        and row.output.startswith("<|after|>") == (row.form == "spm")
        for row in rows
    )
    for ambiguous in (
        ("##", "<S>", "<M>"),
        ("<P>", "<P>", "<M>"),
        ("<P", "P>", "<M>"),
        ("", "<S>", "<M>"),
    ):
        with pytest.raises(ValueError):
            FimSentinels(*ambiguous)


def test_handles_empty_input(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


def test_query_matches_sql_without_a_shuffle(spark, data_dir):
    result_df = queries.infilling_examples(spark, data_dir)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert_matches_sql(result_df, queries.MOVED_MIDDLES_SQL, data_dir)
