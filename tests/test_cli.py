"""End-to-end tests that run the jobs through the CLI."""

from pathlib import Path

from tests.support import assert_matches_sql, to_multiset
from tidewire.jobs.deployment import Deployment
from tidewire.queries.index import QUERIES, sql_of
from tidewire.sinks.json_lines import read_export
from tidewire.sinks.messages import MessageTable
from tidewire.sources.logs import read_table
from tidewire.streaming.fanout import SubscriptionRunner
from tidewire.streaming.ingest import SealedReceiver


def test_list_prints_every_query_with_description(run, capsys):
    assert run("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES) and all(
        line.endswith(".") for line in lines
    )


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


def test_query_writes_result_to_output_path(spark, run, awkward_dir, tmp_path):
    assert (
        run("query", "channel_summary", awkward_dir, "--output", tmp_path / "out") == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        sql_of("channel_summary"),
        awkward_dir,
    )


def test_subscribe_backfill_maintain_and_export(
    spark, run, awkward_dir, tmp_path, capsys
):
    table_path = tmp_path / "news" / "messages"
    run(
        "subscribe",
        "news",
        "lobby,alerts",
        f"{awkward_dir}/feed_messages.parquet",
        tmp_path / "news",
    )
    run(
        "backfill",
        table_path,
        f"{awkward_dir}/history_pages.parquet",
        "--channels",
        "lobby,alerts",
    )
    run("maintain", table_path, 21, "--today", "2025-03-31")
    assert "event_date=2025-03-03" in capsys.readouterr().out
    run("export", table_path, tmp_path / "export")
    expected_sql = f"""
        SELECT channel, timetoken FROM ({sql_of("backfill_from_history")})
        WHERE channel IN ('lobby', 'alerts') AND timetoken >= 17415648000000000
    """
    assert_matches_sql(
        read_export(spark, str(tmp_path / "export")).select("channel", "timetoken"),
        expected_sql,
        awkward_dir,
    )


def test_verify_and_subscribe_to_encrypted_signed_log(
    spark, run, awkward_dir, tmp_path
):
    # Dummy keys, for tests only.
    for key_name in ("key", "other"):
        (tmp_path / key_name).write_text(f"made-up-{key_name}\n")
    run(
        "encrypt",
        f"{awkward_dir}/feed_messages.parquet",
        tmp_path / "key",
        tmp_path / "encrypted",
    )
    run("sign", tmp_path / "encrypted", tmp_path / "other", tmp_path / "log")
    feed_df = read_table(spark, awkward_dir, "feed_messages")
    for key_name, expected_failures in (("other", 0), ("key", feed_df.count())):
        run(
            "verify",
            tmp_path / "log",
            tmp_path / key_name,
            "--output",
            tmp_path / f"suspect-{key_name}",
        )
        assert (
            spark.read.parquet(str(tmp_path / f"suspect-{key_name}")).count()
            == expected_failures
        )

    def subscribe_and_collect_payloads(key_name, *flags):
        run(
            "subscribe",
            "news",
            "lobby",
            tmp_path / "log",
            tmp_path / f"with-{key_name}",
            "--cipher-key-file",
            tmp_path / key_name,
            *flags,
        )
        return to_multiset(
            MessageTable(spark, str(tmp_path / f"with-{key_name}" / "messages"))
            .replay()
            .select("payload")
        )

    lobby_df = feed_df.where("channel = 'lobby'").select("payload")
    assert subscribe_and_collect_payloads("key") == to_multiset(lobby_df)
    assert subscribe_and_collect_payloads(
        "other", "--undecryptable", "drop"
    ) == to_multiset(lobby_df.where("payload IS NULL"))


def test_key_rotation_preserves_all_decryptable_messages(
    spark, run, awkward_dir, tmp_path
):
    configs_path, encrypted_path = (
        f"{awkward_dir}/{name}.parquet"
        for name in ("subscription_configs", "sealed_messages")
    )
    (tmp_path / "key").write_text("made-up-next-key")
    run(
        "rotate-key",
        configs_path,
        encrypted_path,
        tmp_path / "key",
        tmp_path / "rotated",
    )
    run("decrypt", configs_path, encrypted_path, tmp_path / "opened")
    undecryptable_df = (
        SealedReceiver(spark, str(tmp_path / "opened"))
        .quarantine.read()
        .where("error = 'undecryptable'")
    )
    not_rotated_df = spark.read.parquet(str(tmp_path / "rotated")).where(
        "status = 'undecryptable'"
    )
    assert (
        to_multiset(not_rotated_df.select("sealed_id"))
        == to_multiset(undecryptable_df.select("sealed_id"))
        != to_multiset([])
    )


def test_bind_deploy_and_serve_subscriptions(spark, run, awkward_dir, tmp_path):
    configs_path = f"{awkward_dir}/subscription_configs.parquet"
    run("bind", f"{awkward_dir}/deploy_requests.parquet", tmp_path / "deployed")
    run("deploy", configs_path, tmp_path / "deployed", "--output", tmp_path / "report")
    run(
        "serve",
        configs_path,
        f"{awkward_dir}/feed_messages.parquet",
        tmp_path / "served",
    )
    deployment = Deployment(spark, str(tmp_path / "deployed"))
    assert deployment.bound.read().count() + deployment.quarantine.read().count() == 80
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "report")),
        sql_of("deploy_subscriptions"),
        awkward_dir,
    )
    totals_df = SubscriptionRunner(spark, str(tmp_path / "served")).totals()
    assert_matches_sql(totals_df, sql_of("run_subscriptions"), awkward_dir)


def test_merges_changes_without_printing_secrets(
    spark, run, awkward_dir, tmp_path, capsys
):
    group_paths = (
        f"{awkward_dir}/{name}.parquet" for name in ("channel_groups", "group_changes")
    )
    run(
        "merge-changes",
        "groups",
        *group_paths,
        tmp_path / "groups",
        "--output",
        tmp_path / "members",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "members")),
        sql_of("merge_group_changes"),
        awkward_dir,
    )
    config_paths = (
        f"{awkward_dir}/{name}.parquet"
        for name in ("subscription_configs", "config_changes")
    )
    run("merge-changes", "definitions", *config_paths, tmp_path / "definitions")
    stdout = capsys.readouterr().out
    assert (
        "last_change_id" in stdout
        and "made-up-key" not in stdout
        and "made-up-password" not in stdout
    )


def test_watch_writes_streaming_window_counts(spark, run, awkward_dir, tmp_path):
    run(
        "watch",
        "window-counts",
        f"{awkward_dir}/feed_messages.parquet",
        tmp_path / "view",
        "--output",
        tmp_path / "out",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        sql_of("stream_window_counts"),
        awkward_dir,
    )


def test_reports_invalid_options_on_stderr(run, tmp_path, capsys):
    assert run("subscribe", "not a name", "lobby", tmp_path, tmp_path) == 2
    assert "referenceName (invalid_name)" in capsys.readouterr().err
