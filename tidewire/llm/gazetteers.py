"""Gazetteers: lookup tables that provide evidence for or against a span being personal data.

A table has the columns ``kind``, ``entry`` and ``vote`` (1 or -1). Entries are matched in lowercase:

``maria *``     the span's first word
``* schmidt``   its last word
``bank``        any of its words
``37#``         its leading digits, up to four
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import arrays
from tidewire.llm.personal_data_rules import MONTHS, STREET_SUFFIXES

# Each entry uses nine bytes of memory in every task.
MAX_ENTRIES = 2**23
_SPARK_HASH_SEED = 42

# Common English, French, German and Spanish given names and surnames.
_GIVEN_NAMES = """
    Alice Ana Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen Catherine Charles Christopher Claire Daniel
    David Elena Elizabeth Emily Emma Francisco Hans Isabel James Jane Javier Jean Jennifer Jessica John Jose Joseph
    Juan Julia Karen Klaus Laura Linda Luis Lukas Manuel Maria Marie Mary Matthew Michael Michel Monika Nicolas Olivia
    Patricia Paul Peter Pierre Richard Robert Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
_SURNAMES = """
    Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernandez Fischer Garcia Gonzalez Johnson Jones Lee
    Lopez Martin Martinez Meyer Miller Moore Moreau Müller Perez Rodriguez Sanchez Schmidt Schneider Smith Taylor
    Wagner Weber Williams Wilson
"""
# Capitalised words that refer to places, organisations or documents, or that precede a name.
_NON_NAME_WORDS = """
    All Ask Avenue Bank Call City College Commons Company Contact Corp Customer Dear Foundation Frau General Hello Herr
    Inc Institute Lake License Ltd Madame Monsieur Mount New North Policy Public Road Saint San Service South Street
    Support Team Thanks The This United University
"""

# (kind, vote, entry template, words) for each word list.
_BUILT_IN_WORD_LISTS = (
    ("name", 1, "{} *", _GIVEN_NAMES),
    ("name", 1, "* {}", _SURNAMES),
    ("name", -1, "{}", _NON_NAME_WORDS),
    ("address", 1, "{}", STREET_SUFFIXES),
    ("address", -1, "{}", MONTHS),
    (
        "email",
        1,
        "{}",
        "aol gmail gmx hotmail icloud orange outlook proton protonmail web yahoo",
    ),
    (
        "email",
        -1,
        "{} *",
        "abuse admin help info noreply postmaster sales support webmaster",
    ),
    ("ip", 1, "{} *", "2001 2002 2003 2400 2600 2601 2607 2a00 2a01 2a02"),
    ("ip", -1, "{} *", "fe80 ff01 ff02 ff05"),
    ("card", 1, "{}#", "4 34 37 51 52 53 54 55 6011"),
    ("card", -1, "{}#", "0 978 979"),
    ("phone", 1, "{}#", "015 016 017 06 07"),
    ("phone", -1, "{}#", "800 833 844 855 866 877 888"),
    ("national_id", -1, "{}#", "000 666 9"),
)


def built_in_entries(spark: SparkSession) -> DataFrame:
    """Return the small built-in gazetteer table. Union it with larger tables to extend it."""
    rows = [
        (kind, template.format(word), vote)
        for kind, vote, template, words in _BUILT_IN_WORD_LISTS
        for word in words.split()
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=["kind", "entry", "vote"])
    )


@dataclass(frozen=True)
class Gazetteer:
    """An in-memory gazetteer for use in tasks: sorted ``(kind, entry)`` hashes and their votes."""

    hashes: np.ndarray
    votes: np.ndarray

    @classmethod
    def of(cls, entries_df: DataFrame) -> Gazetteer:
        """Build a gazetteer, dropping rows with nulls. Raises ``ValueError`` above ``MAX_ENTRIES`` distinct entries."""
        entry_hash = F.xxhash64(F.concat_ws(" ", "kind", F.lower("entry"))).alias(
            "hash"
        )
        distinct_df = (
            entries_df.select("kind", "entry", "vote")
            .dropna()
            .groupBy(entry_hash)
            .agg(F.min("vote").alias("vote"))
        )
        if (size := distinct_df.count()) > MAX_ENTRIES:
            raise ValueError(
                f"a gazetteer may have {MAX_ENTRIES} entries, and this one has {size}"
            )
        table = distinct_df.toArrow().sort_by("hash")
        return cls(
            table["hash"].to_numpy(), np.sign(table["vote"].to_numpy()).astype(np.int8)
        )

    def vote(self, kind: str, span_texts: Sequence[str]) -> np.ndarray:
        """Return a vote per span: -1 if any negative entry matches, else 1 if any positive entry matches, else 0."""
        keys = [[f"{kind} {key}" for key in _keys(text)] for text in span_texts]
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(key.encode(), _SPARK_HASH_SEED)
                for span_keys in keys
                for key in span_keys
            ],
            "u8",
        )
        found, entry_indices = arrays.find_sorted(self.hashes, hashes.view(np.int64))
        span_indices = np.repeat(
            np.arange(len(keys)), [len(span_keys) for span_keys in keys]
        )[found]
        votes = np.zeros(len(span_texts), np.int32)
        for vote in (1, -1):
            votes[span_indices[self.votes[entry_indices] == vote]] = vote
        return votes


def _keys(text: str) -> Iterator[str]:
    words = re.findall(r"\w+", text.lower())
    digits = re.sub("[^0-9]+", "", text)[:4]
    yield from (*words, f"{words[0]} *", f"* {words[-1]}")
    yield from (f"{digits[: length + 1]}#" for length in range(len(digits)))
