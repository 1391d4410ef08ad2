"""Tests that batch jobs write the expected output and are idempotent."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    crash_at_commit,
    make_df,
    read_parquet_rows,
    timetoken,
)
from tidewire.jobs import archives, maintenance
from tidewire.jobs.deployment import Deployment
from tidewire.jobs.loading import DumpLoader, import_events
from tidewire.operators.definitions import validate_subscriptions
from tidewire.options import OPTION_COLUMNS
from tidewire.schemas import ENVELOPE_SCHEMA
from tidewire.sinks.json_lines import export_json_lines, read_export
from tidewire.sinks.messages import MessageTable
from tidewire.sources.logs import read_dump_files, read_table


@pytest.fixture
def table_named(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


def test_redeploy_leaves_registry_unchanged(spark, table_named, tmp_path):
    configs_df = table_named("subscription_configs")
    deployment = Deployment(spark, str(tmp_path))
    deployment.deploy(configs_df.where("reference_name = 'a'"))
    accepted_df = (
        deployment.deploy(configs_df)
        .where("accepted")
        .select("dataset", F.lit(ENVELOPE_SCHEMA))
        .distinct()
    )
    version = deployment.datasets.manifest().version
    Deployment(spark, str(tmp_path)).deploy(configs_df)
    assert deployment.datasets.manifest().version == version
    assert to_multiset(deployment.datasets.read()) == to_multiset(accepted_df)
    assert to_multiset(deployment.rejected.read()) == to_multiset(
        validate_subscriptions(configs_df)
    )
    assert not any(
        b"made-up" in path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def test_requests_are_either_bound_or_quarantined(spark, data_dir, tmp_path):
    requests_df = read_table(spark, data_dir, "deploy_requests")
    deployment = Deployment(spark, str(tmp_path))
    for _ in range(2):
        report_df = deployment.bind(requests_df)
    bound_df = deployment.bound.read()
    quarantined_df = deployment.quarantine.read()
    assert bound_df.count() + quarantined_df.count() == requests_df.count()
    assert quarantined_df.count() == report_df.where("bad_properties <> ''").count() > 0
    assert (
        set(OPTION_COLUMNS) <= set(bound_df.columns)
        and bound_df.where("cipher_key IS NOT NULL").count() > 0
    )
    assert not {"cipher_key", "proxy_password"} & {
        *quarantined_df.columns,
        *report_df.columns,
    }


def test_recount_lineage_overwrites_previous_counts(spark, table_named, tmp_path):
    feed_df = table_named("feed_messages")
    configs_df = table_named("subscription_configs")
    deployment = Deployment(spark, str(tmp_path))
    deployment.recount_lineage(feed_df.unionByName(feed_df), configs_df)
    recounted_df = deployment.recount_lineage(feed_df, configs_df)
    assert to_multiset(recounted_df) == to_multiset(
        Deployment(spark, str(tmp_path / "fresh")).recount_lineage(feed_df, configs_df)
    )


def test_reloading_dump_file_loads_only_appended_lines(spark, tmp_path):
    dump_path = tmp_path / "dump.jsonl"
    loader = DumpLoader(spark, str(tmp_path / "out"))
    # The malformed lines are synthetic test data.
    lines = ['{"timestamp":1}', "bad", '{"timestamp":1}', "bad", '{"timestamp":2}']
    for line_count in (2, 5, 5):
        dump_path.write_text("\n".join(lines[:line_count]))
        loader.load(read_dump_files(spark, str(dump_path)))
    assert to_multiset(loader.records.read().select("timetoken")) == to_multiset(
        [(1,), (1,), (2,)]
    )
    assert (loader.quarantine.read().count(), loader.files.manifest().version) == (2, 2)


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_dump_files_are_loaded_exactly_once_after_crash(spark, tmp_path, commit):
    dump_dir = tmp_path / "dumps" / "2025-03-03"
    dump_dir.mkdir(parents=True)
    # The invalid lines are synthetic test data.
    (dump_dir / "one.jsonl").write_text(
        '{"timestamp":1}\n{"timestamp":1}\n\n{"timestamp":"soon"}\n'
    )

    def load_dumps(path=dump_dir.parent):
        loader = DumpLoader(spark, str(tmp_path / "out"))
        loader.load(read_dump_files(spark, str(path)))
        return loader

    with crash_at_commit(commit):
        load_dumps()
    (dump_dir / "two.jsonl").write_text('{"timestamp":2}\n')
    load_dumps(dump_dir / "two.jsonl")
    load_dumps()
    loader = load_dumps()
    basename_col = F.substring_index("file_name", "/", -1)
    assert to_multiset(
        loader.records.read().select(basename_col, "timetoken")
    ) == to_multiset([("one.jsonl", 1), ("one.jsonl", 1), ("two.jsonl", 2)])
    assert to_multiset(
        loader.quarantine.read().select(basename_col, "line", "error")
    ) == to_multiset(
        [
            ("one.jsonl", "", "malformed"),
            ("one.jsonl", '{"timestamp":"soon"}', "invalid_timetoken"),
        ]
    )


def test_events_without_timestamp_are_quarantined(spark, table_named, tmp_path):
    envelopes_df = import_events(
        table_named("events"), {"timetoken": "ts"}, str(tmp_path / "quarantine")
    )
    assert envelopes_df.count() == 6
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "event.event_id", "error"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [(0, "missing_timetoken"), (2, "missing_timetoken")]
    )


def test_backfill_is_idempotent(spark, table_named, tmp_path):
    table = MessageTable(spark, str(tmp_path))
    table.add(table_named("feed_messages"))
    maintenance.backfill_from_history(table, table_named("history_pages"))
    backfilled_rows = to_multiset(
        table.read().where("origin = 'history'").drop("event_date")
    )
    maintenance.backfill_from_history(table, table_named("history_pages"))
    assert (
        backfilled_rows
        and to_multiset(table.read().where("origin = 'history'").drop("event_date"))
        == backfilled_rows
    )


def test_maintenance_expires_compacts_and_recovers_from_crash(
    spark, awkward_dir, table_named, tmp_path
):
    table = MessageTable(spark, str(tmp_path))
    for batch_index in range(3):
        table.add(
            table_named("feed_messages").where(
                F.pmod("delivery_id", F.lit(3)) == batch_index
            )
        )
    retained_ids = to_multiset(
        (row["delivery_id"],)
        for row in read_parquet_rows(awkward_dir, "feed_messages")
        if row["timetoken"] >= timetoken("2025-03-10")
    )
    file_count_before = len(
        table.read().where("event_date >= '2025-03-10'").inputFiles()
    )

    table = MessageTable(spark, str(tmp_path))
    with crash_at_commit(2):
        maintenance.expire_and_compact(table, date(2025, 3, 31), 21)
    assert (
        to_multiset(MessageTable(spark, str(tmp_path)).read().select("delivery_id"))
        == retained_ids
    )

    maintenance.expire_and_compact(table, date(2025, 3, 31), 21)
    version = table.manifest().version
    unreferenced_paths = maintenance.expire_and_compact(table, date(2025, 3, 31), 21)
    assert table.manifest().version == version
    assert to_multiset(table.read().select("delivery_id")) == retained_ids
    assert len(table.read().inputFiles()) == len(table.days()) < file_count_before
    expired_paths = {
        f"file:{partition_dir}"
        for partition_dir in Path(tmp_path).glob("data/*/event_date=2025-03-0*")
    }
    assert expired_paths and expired_paths <= set(unreferenced_paths)
    assert not any(
        file.replace("///", "/").startswith(tuple(unreferenced_paths))
        for file in table.read().inputFiles()
    )


def test_export_overwrites_only_affected_date_partitions(spark, tmp_path):
    def export_messages(*messages):
        export_json_lines(
            make_df(
                spark,
                ENVELOPE_SCHEMA,
                [
                    (channel, timetoken(day), None, None, None)
                    for channel, day in messages
                ],
            ),
            str(tmp_path),
        )

    export_messages(("old", "2025-03-03"), ("old", "2025-03-04"))
    export_messages(("new", "2025-03-04"))
    assert to_multiset(
        read_export(spark, str(tmp_path)).select("event_date", "channel")
    ) == to_multiset([(date(2025, 3, 3), "old"), (date(2025, 3, 4), "new")])


def test_archive_write_fails_if_path_exists(table_named, tmp_path):
    (tmp_path / "earlier").touch()
    with pytest.raises(Exception, match="already exists"):
        archives.write_readings(table_named("feed_messages"), str(tmp_path))
