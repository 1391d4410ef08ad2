"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), using a Fenwick tree to find split points.

Each text is split at two random points and its middle is moved to the end, so that a left-to-right model
learns infilling. The UTF-8 bytes of a batch of texts are divided into fixed-size blocks, and the tree
stores each block's unit and code point counts. A tree descent finds the block containing a split point,
and only that block is scanned. The Python UDF returns only positions; Spark assembles the output text.
"""

from __future__ import annotations

import string
from dataclasses import astuple, dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm import arrays
from tidewire.llm.draws import seeded_random_int
from tidewire.llm.fenwick import FenwickTree
from tidewire.llm.jobs import make_text_udf, unique_column_name

UNITS = ("code_point", "word", "line")

_BLOCK_BYTES = 128
_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_SPLITS_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in (
            "n_units",
            "prefix_chars",
            "middle_chars",
            "prefix_bytes",
            "middle_bytes",
        )
    ]
)


@dataclass(frozen=True)
class FimSentinels:
    """Sentinel tokens that precede each segment. They must not overlap, or segment boundaries could be ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        pairs = product(astuple(self), repeat=2)
        has_overlap = any(
            left.endswith(right[:end])
            for left, right in pairs
            for end in range(1, len(right))
        )
        if has_overlap or any(
            left in right for left, right in permutations(astuple(self), 2)
        ):
            raise ValueError("no marker may hold another, or end as one begins")


def fill_in_middle(
    docs: DataFrame,
    unit: str = "code_point",
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    markers: FimSentinels = FimSentinels(),
) -> DataFrame:
    """Apply FIM, adding ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text.

    About ``percent`` of the texts are split at two unit boundaries. A unit is a code point, a word with
    its trailing whitespace, or a line with its line feed. Of the split texts, ``spm_percent`` use the
    ``spm`` form (suffix, prefix, middle) and the rest use ``psm``. Unsplit texts are ``plain`` and unchanged.

    Texts that are null, empty or contain a sentinel are also plain; null text produces an empty output.
    Segment lengths are in code points, and are null for plain texts. Random choices are determined by
    ``seed`` and ``doc_id``, so duplicate rows get identical results and all null IDs share the same random
    values. Equal split points give an empty middle. Texts are never truncated or shuffled, so this also
    works on streaming DataFrames. Empty input produces empty output.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}, not {unit!r}")
    text = F.coalesce("text", F.lit(""))
    splits_col = unique_column_name(docs, "cuts")
    split_udf = make_text_udf(
        docs.sparkSession, partial(_find_split_points, unit=unit), _SPLITS_TYPE
    )
    is_ineligible = (
        (text == "")
        | text.contains(markers.prefix)
        | text.contains(markers.suffix)
        | text.contains(markers.middle)
    )
    form = F.when(
        is_ineligible | (seeded_random_int(seed, 2) % 100 >= percent), "plain"
    ).when(seeded_random_int(seed, 3) % 100 < spm_percent, "spm")
    splits_df = docs.withColumns(
        {
            splits_col: split_udf(
                text, seeded_random_int(seed, 0), seeded_random_int(seed, 1)
            ),
            "form": form.otherwise("psm"),
        }
    )

    def build_segment(marker: str, start: Column, length: Column) -> Column:
        content = F.substring(
            text.cast("binary"), (start + 1).cast("int"), length.cast("int")
        )
        return F.concat(F.lit(marker), content.cast("string"))

    splits, form = F.col(splits_col), F.col("form")
    prefix = build_segment(markers.prefix, F.lit(0), splits["prefix_bytes"])
    middle = build_segment(
        markers.middle, splits["prefix_bytes"], splits["middle_bytes"]
    )
    suffix = build_segment(
        markers.suffix,
        splits["prefix_bytes"] + splits["middle_bytes"],
        F.octet_length(text),
    )
    fim_text = F.when(form == "psm", F.concat(prefix, suffix, middle)).otherwise(
        F.concat(suffix, prefix, middle)
    )
    return splits_df.withColumns(
        {
            "n_units": splits["n_units"],
            **{
                name: F.when(form != "plain", splits[name])
                for name in ("prefix_chars", "middle_chars")
            },
            "output": F.when(form == "plain", text).otherwise(fim_text),
        }
    ).drop(splits_col)


def restore_original_text(
    output: Column, form: Column, markers: FimSentinels = FimSentinels()
) -> Column:
    """Reconstruct the original text from the output of ``fill_in_middle``."""

    def extract_after(marker: str) -> Column:
        return F.substring_index(output, marker, -1)

    def reassemble(prefix_terminator: str, suffix_terminator: str) -> Column:
        return F.concat(
            F.substring_index(extract_after(markers.prefix), prefix_terminator, 1),
            extract_after(markers.middle),
            F.substring_index(extract_after(markers.suffix), suffix_terminator, 1),
        )

    return (
        F.when(form == "psm", reassemble(markers.suffix, markers.middle))
        .when(form == "spm", reassemble(markers.middle, markers.prefix))
        .otherwise(output)
    )


class _TextBlockIndex:
    """Index of text bytes in fixed-size blocks, flagging the first byte of each unit and each code point.

    Units and code points are numbered consecutively across all texts. One extra of each marks the end of the data.
    """

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray, unit: str):
        flags = np.zeros((2, (len(data) // _BLOCK_BYTES + 1) * _BLOCK_BYTES), bool)
        is_unit_start, is_code_point_start = flags[:, : len(data)]
        np.not_equal(data & 0xC0, 0x80, out=is_code_point_start)
        if unit == "code_point":
            is_unit_start[:] = is_code_point_start
        elif unit == "line":
            is_unit_start[1:] = data[:-1] == ord("\n")
        else:
            is_space = _IS_SPACE[data]
            is_unit_start[1:] = is_space[:-1] & ~is_space[1:]
        flags[:, text_offsets] = True
        self._flags = flags.reshape(2, -1, _BLOCK_BYTES)
        self._tree = FenwickTree(np.bitwise_count(self._flags.view(np.uint64)).sum(2).T)

    def units_before(self, offsets: np.ndarray) -> np.ndarray:
        blocks, offsets_in_block = np.divmod(offsets, _BLOCK_BYTES)
        return self._tree.totals_before(blocks)[:, 0] + _count_before(
            self._flags[0, blocks], offsets_in_block
        )

    def locate(self, unit_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the code point offset and byte offset of each unit."""
        blocks, prefix_sums = self._tree.descend(unit_indices)
        offsets_in_block = (
            self._flags[0, blocks].cumsum(1, np.int16)
            > (unit_indices - prefix_sums[:, 0])[:, None]
        ).argmax(1)
        return (
            prefix_sums[:, 1] + _count_before(self._flags[1, blocks], offsets_in_block),
            blocks * _BLOCK_BYTES + offsets_in_block,
        )


def _count_before(flags: np.ndarray, offsets_in_block: np.ndarray) -> np.ndarray:
    return (flags & (np.arange(_BLOCK_BYTES) < offsets_in_block[:, None])).sum(1)


def _find_split_points(
    texts: pa.Array, one_draw: pa.Array, other_draw: pa.Array, unit: str
) -> pa.Array:
    data, text_offsets = arrays.text_bytes(texts)
    index = _TextBlockIndex(data, text_offsets, unit)
    unit_offsets = index.units_before(text_offsets)
    n_units = np.diff(unit_offsets)
    split_points = np.sort(
        np.stack([np.zeros_like(n_units), one_draw, other_draw]) % (n_units + 1), axis=0
    )
    char_lengths, byte_lengths = (
        np.diff(offsets.reshape(3, -1), axis=0)
        for offsets in index.locate((unit_offsets[:-1] + split_points).ravel())
    )
    return pa.StructArray.from_arrays(
        [n_units, *char_lengths, *byte_lengths], fields=list(_SPLITS_TYPE)
    )
