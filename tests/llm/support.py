"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(count, seed, vocab_size=10**9):
    """Generate random words. Different seeds share no words unless the vocabulary is small."""
    rng = random.Random(seed)
    return [
        "".join(
            "bdfgklmnpr"[int(digit)] + "a" for digit in str(rng.randrange(vocab_size))
        )
        for _ in range(count)
    ]


def generate_text(count, seed, vocab_size=10**9):
    return " ".join(generate_words(count, seed, vocab_size))


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from texts (assigned sequential ids) or tuples (lang and source are optional)."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [row + ("en", "web")[len(row) - 2 :] for row in rows], SCHEMA
    ).repartition(num_partitions)


def make_edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row and an id collision."""
    duplicate_row = (5, generate_text(80, 1), "en", "web")
    return [
        (0, None, "en", "web"),
        (1, "", None, "web"),
        (2, " \t\r\n\x0b\x0c ", "en", None),
        (None, generate_text(70, 2), "en", "web"),
        (None, None, None, None),
        (3, "x" * 300_000, "en", "books"),
        (4, generate_text(60_000, 3), "en", "books"),
        duplicate_row,
        duplicate_row,
        (6, generate_text(60, 4), "en", "web"),
        (6, generate_text(65, 5), "fr", ""),
        (-7, "Ünï cödé 😀 \x00 text", "fr", "web"),
    ]


def with_conflicting_columns(docs):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = """
        fields facts own_keys key content queue size words epoch shard slot row_number range_id earlier id variant
        repeats kept n_words score label cell row span count training item_id personal_data secrets held_out part
        cuts form output n_units weight rank position n_features start end ids hash origin own first clue rivals
    """
    return docs.withColumns(dict.fromkeys([*names.split(), "a.b"], F.lit("extra")))


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that the DataFrame matches the DuckDB query result on the query's columns, ignoring row order."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        assert sorted(
            map(tuple, result_df.select(*expected.columns).collect())
        ) == sorted(expected.fetchall())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
