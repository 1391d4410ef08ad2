"""Tests for atomic commits, idempotent batch writes and safe file cleanup in ``Table``."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, crash_at_commit, make_df, timetoken
from tidewire.schemas import ENVELOPE_SCHEMA
from tidewire.sinks.merges import aggregate_by_key
from tidewire.sinks.messages import MessageTable
from tidewire.sinks.table import RETENTION_SECONDS_CONF, BatchId, TableSpec, Table

SCHEMA = "key string, n bigint, day date"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
APPEND_LAYOUT = TableSpec(SCHEMA, day="day", sort_by=("key",))
SUM_LAYOUT = TableSpec(
    SCHEMA, day="day", merge=aggregate_by_key(["key", "day"], n=F.sum)
)


@pytest.fixture
def rows(spark):
    return make_df(spark, SCHEMA, [("a", 1, MONDAY), (None, 2, TUESDAY)])


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a table")


def test_new_table_is_empty_with_declared_schema(spark, path, rows):
    table = Table(spark, path, APPEND_LAYOUT)
    assert (table.is_new(), table.read().dtypes, table.read().count()) == (
        True,
        rows.dtypes,
        0,
    )
    table.append(rows.limit(0))
    assert (table.is_new(), table.read().count(), table.unused_folders()) == (
        False,
        0,
        [],
    )


def test_replayed_batch_is_ignored_after_restart(spark, path, rows):
    Table(spark, path, APPEND_LAYOUT).append(rows, BatchId("first", 0))
    restarted = Table(spark, path, APPEND_LAYOUT)
    restarted.append(rows, BatchId("first", 0))
    assert to_multiset(restarted.read()) == to_multiset(rows)
    restarted.append(rows, BatchId("second", 0))
    assert to_multiset(restarted.read()) == to_multiset(rows) + to_multiset(rows)


def test_read_ignores_uncommitted_files(spark, path, rows):
    table = Table(spark, path, APPEND_LAYOUT)
    table.append(rows)
    with crash_at_commit(1):
        table.append(rows)
    assert to_multiset(Table(spark, path, APPEND_LAYOUT).read()) == to_multiset(rows)
    assert len(table.unused_folders()) == 2


def test_reads_have_snapshot_isolation(spark, path, rows):
    table = Table(spark, path, APPEND_LAYOUT)
    table.append(rows)
    snapshot_df = table.read()
    table.replace(rows.where("n = 1"))
    assert (snapshot_df.count(), table.read().count()) == (2, 1)


def test_upserts_are_merged_and_auto_compacted(spark, path, rows):
    table = Table(spark, path, SUM_LAYOUT)
    for batch_number in range(10):
        table.append(
            rows.where("n = 1") if batch_number else rows,
            BatchId("writer", batch_number),
        )
    assert to_multiset(table.read()) == to_multiset(
        [("a", 10, MONDAY), (None, 2, TUESDAY)]
    )
    assert to_multiset(table.read(days=[TUESDAY.isoformat()])) == to_multiset(
        [(None, 2, TUESDAY)]
    )
    assert len(table.manifest().folders) == 4


def test_fold_option_auto_compacts_without_merging_rows(spark, path, rows):
    table = Table(spark, path, TableSpec(SCHEMA, day="day", fold=True))
    for _ in range(9):
        table.append(rows)
    assert (len(table.manifest().folders), to_multiset(table.read())) == (
        4,
        to_multiset(list(to_multiset(rows)) * 9),
    )


def test_message_table_auto_compacts_without_breaking_readers(spark, path):
    table = MessageTable(spark, path)
    start = timetoken("2025-03-03")
    message_df = make_df(spark, ENVELOPE_SCHEMA, [("a", start, None, None, None)])
    table.add(message_df)
    snapshot_df = table.read()
    for _ in range(49):
        table.add(message_df)
    assert (
        snapshot_df.count(),
        table.read().count(),
        len(table.manifest().folders),
    ) == (1, 50, 8)
    assert table.replay(until=start - 1).inputFiles() == []


def test_read_near_pushes_down_range_filters_for_small_batch(spark, path):
    schema = "timetoken bigint, day date"
    start = timetoken("2025-03-03")
    second = 10**7
    table = Table(spark, path, TableSpec(schema, day="day", sort_by=("timetoken",)))
    table.append(
        spark.range(start, start + 86_400 * second, second)
        .toDF("timetoken")
        .withColumn("day", F.lit(MONDAY))
    )
    batch_df = make_df(
        spark, "timetoken bigint", [(start + 630 * second,), (start + 80_010 * second,)]
    )
    nearby_df = table.read_near(batch_df, "timetoken", reach=10_000_000)
    assert to_multiset(nearby_df.select("timetoken")) == to_multiset(
        (start + offset * second,)
        for first in (590, 79_970)
        for offset in range(first, first + 81)
    )
    assert (
        "PushedFilters: [Or("
        in nearby_df._jdf.queryExecution().executedPlan().toString()
    )
    assert table.read_near(batch_df.limit(0), "timetoken").isEmpty()


def test_compaction_distributes_duplicate_rows_across_tasks(spark, path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Table(session, path, APPEND_LAYOUT)
    table.append(
        session.range(8000).select(
            F.lit("a").alias("key"), F.lit(1).alias("n"), F.lit(MONDAY).alias("day")
        )
    )
    table.compact()
    assert (
        max(
            count
            for _, count in table.read().groupBy(F.input_file_name()).count().collect()
        )
        <= 2000
    )


def test_purge_deletes_only_folders_from_current_run(spark, path, rows):
    previous_run = Table(spark, path, APPEND_LAYOUT)
    previous_run.append(rows)
    previous_folders = [
        f"{previous_run.path}/{folder}"
        for folder in sorted(previous_run.manifest().folders)
    ]
    zero_retention_session = spark.newSession()
    zero_retention_session.conf.set(RETENTION_SECONDS_CONF, "0")
    table = Table(zero_retention_session, path, APPEND_LAYOUT)
    table.append(rows)
    table.compact()
    table.purge()
    assert table.unused_folders() == previous_folders
    assert to_multiset(table.read()) == to_multiset(rows) + to_multiset(rows)
    assert len(list(Path(path).glob("data/*/day=*"))) == 4


def test_append_retries_after_commit_conflict(spark, path, rows, monkeypatch):
    table = Table(spark, path, APPEND_LAYOUT)
    other = Table(spark, path, APPEND_LAYOUT)
    create = table._folder.create

    def create_after_concurrent_commit(name, content):
        if other.is_new():
            other.append(rows)
        return create(name, content)

    monkeypatch.setattr(table._folder, "create", create_after_concurrent_commit)
    table.append(rows)
    assert to_multiset(other.read()) == to_multiset(rows) + to_multiset(rows)


def test_concurrent_appends_of_same_batch_are_idempotent(
    spark, path, rows, monkeypatch
):
    table = Table(spark, path, APPEND_LAYOUT)
    other = Table(spark, path, APPEND_LAYOUT)
    batch = BatchId("writer", 0)
    write_parquet = table._folder.write_parquet

    def write_after_concurrent_commit(*args):
        other.append(rows, batch)
        return write_parquet(*args)

    monkeypatch.setattr(table._folder, "write_parquet", write_after_concurrent_commit)
    table.append(rows, batch)
    assert to_multiset(table.read()) == to_multiset(rows)


def test_concurrent_compactions_do_not_duplicate_rows(spark, path, rows, monkeypatch):
    table = Table(spark, path, APPEND_LAYOUT)
    other = Table(spark, path, APPEND_LAYOUT)
    table.append(rows)
    write_parquet = table._folder.write_parquet
    monkeypatch.setattr(
        table._folder,
        "write_parquet",
        lambda *args: other.compact() or write_parquet(*args),
    )
    with pytest.raises(RuntimeError, match="another job"):
        table.compact()
    assert to_multiset(table.read()) == to_multiset(rows)
