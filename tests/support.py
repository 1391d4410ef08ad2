"""Helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tidewire.sinks.table import Table

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TICKS_PER_SECOND = 10_000_000

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def timetoken(text: str) -> int:
    return (parse_utc_timestamp(text) - EPOCH) // timedelta(microseconds=1) * 10


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema string and tuple or dict rows. Dicts may omit null columns."""
    scalar_ddl, _, struct_ddl = schema.partition(" array<struct<")
    columns = [column.split() for column in scalar_ddl.split(", ")]
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in (columns[:-1] if struct_ddl else columns)
    ]
    if struct_ddl:
        struct_fields = (
            field.split(": ") for field in struct_ddl.removesuffix(">>").split(", ")
        )
        fields.append(
            (
                columns[-1][0],
                pa.list_(
                    pa.struct(
                        [(name, _ARROW_TYPES[dtype]) for name, dtype in struct_fields]
                    )
                ),
            )
        )
    arrow_schema = pa.schema(fields)
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema: str, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def records(df) -> list[dict]:
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of tuples to a multiset, ignoring order but preserving duplicates."""
    return (
        Counter(tuple(row.values()) for row in records(rows))
        if hasattr(rows, "toArrow")
        else Counter(rows)
    )


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def append_log_file(log_dir, table: pa.Table) -> None:
    """Atomically add one Parquet file to a log directory."""
    Path(log_dir).mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(Path(log_dir).iterdir()))}.parquet"
    temp_path = Path(log_dir, ".incomplete")
    pq.write_table(table, temp_path)
    temp_path.rename(Path(log_dir, file_name))


def get_query_plan(df) -> str:
    return df._jdf.queryExecution().toString()


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as ``sql`` run in DuckDB on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        actual = df.toArrow()
        expected = connection.sql(sql).to_arrow_table()
        assert actual.column_names == expected.column_names
        assert expected.num_rows > 0
        connection.register("actual", actual)
        connection.register("expected", expected)
        normalizers = {
            "double": "printf('%.9g', \"{}\")",
            "timestamp": 'epoch_us("{}")',
        }
        columns = ", ".join(
            normalizers.get(dtype, '"{}"').format(name) for name, dtype in df.dtypes
        )
        for left, right in (("actual", "expected"), ("expected", "actual")):
            extra_rows = connection.sql(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            )
            assert (
                extra_rows.to_arrow_table().num_rows == 0
            ), f"only in {left}:\n{extra_rows}"


@contextmanager
def crash_at_commit(number: int, after_it: bool = False):
    """Inject a crash at the ``number``-th table commit, after its files are written, and expect the job to fail."""
    original_commit, call_count = Table._commit, 0

    def failing_commit(table, *args, **kwargs):
        nonlocal call_count
        call_count += 1
        if call_count != number or after_it:
            original_commit(table, *args, **kwargs)
        if call_count == number:
            raise InterruptedError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_commit", failing_commit)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="made-up crash"
        ):
            yield
