"""Run the library's jobs from the command line. Tables are Parquet files or folders unless noted."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidewire.functions.crypto import CIPHERS, GCM, PER_MESSAGE
from tidewire.jobs import archives, maintenance
from tidewire.jobs.deployment import Deployment
from tidewire.jobs.loading import DumpLoader
from tidewire.jobs.redrive import Redrive
from tidewire.operators.encryption import verify_signatures
from tidewire.operators.recovery import extract_keys_from_changes
from tidewire.options import OPTIONS, InvalidOptions, Subscription, split_channels
from tidewire.queries.index import QUERIES
from tidewire.schemas import ENVELOPE_SCHEMA, TABLE_SCHEMAS
from tidewire.session import build_session
from tidewire.sinks.json_lines import export_json_lines
from tidewire.sinks.messages import MessageTable
from tidewire.sources.logs import read_dump_files, stream_log
from tidewire.streaming import dedupe, state, traffic
from tidewire.streaming.changes import DefinitionStore, MembershipStore
from tidewire.streaming.fanout import SubscriptionRunner
from tidewire.streaming.groups import ChannelGroups
from tidewire.streaming.ingest import SealedReceiver, Subscriber
from tidewire.streaming.typed import TypedTables

# A single comma parses to no channels, whereas an empty string parses to one channel with an empty name.
_NO_CHANNELS = ","

_VIEWS = {
    "distinct-messages": (dedupe.DistinctMessages, "feed_messages"),
    "reading-rollup": (dedupe.ReadingRollup, "feed_messages"),
    "window-counts": (traffic.WindowCounts, "feed_messages"),
    "publisher-floods": (traffic.PublisherFloods, "feed_messages"),
    "publisher-sessions": (traffic.PublisherSessions, "feed_messages"),
    "channel-silences": (traffic.ChannelSilences, "feed_messages"),
    "latest-messages": (state.LatestMessages, "feed_messages"),
    "command-acks": (state.CommandAcks, "feed_messages"),
    "connection-states": (state.ConnectionStates, "connection_events"),
}

# Store name -> (store class, initial snapshot table, change log table).
_STORES = {
    "definitions": (DefinitionStore, "subscription_configs", "config_changes"),
    "groups": (MembershipStore, "channel_groups", "group_changes"),
}

# Commands that quarantine messages per definition, mapped to the class that manages their tables.
_RECEIVERS = {"decrypt": SealedReceiver, "serve": SubscriptionRunner}

_ARGUMENTS = {
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "one of the names that 'list' prints",
    },
    "view": {"choices": _VIEWS},
    "store": {"choices": _STORES},
    "written_by": {
        "choices": _RECEIVERS,
        "help": "the command that wrote the destination",
    },
    "data_dir": {"help": "the folder that holds NAME.parquet for each table"},
    "reference_name": {"help": "the name under which lineage is recorded"},
    "channels": {"help": "a comma list of channels"},
    "source": {"help": "the file or folder to read"},
    "destination": {"help": "the folder that the job writes to"},
    "definitions": {"help": "a table of subscription definitions"},
    "requests": {"help": "a table of submitted name/value properties"},
    "starting_rows": {"help": "the table as it stood before any change"},
    "changes": {"help": "a growing log of changes"},
    "key_file": {
        "type": Path,
        "help": "a file that holds the secret, so that no process list shows it",
    },
    "options_file": {
        "type": Path,
        "help": "a JSON object of source options, kept in a file as some are secret",
    },
    "table": {"help": "a landed table, such as DESTINATION/messages of 'subscribe'"},
    "history": {"help": "a table of history pages"},
    "retention_days": {"type": int},
    "--today": {
        "type": date.fromisoformat,
        "help": "the UTC date to count back from (default: today)",
    },
    "--file-format": {"choices": ("parquet", "json")},
    "--cipher-key-file": {
        "type": Path,
        "help": "decrypt payloads under the key in this file",
    },
    "--undecryptable": {"choices": ("fail", "drop", "quarantine")},
    "--cipher": {
        "choices": CIPHERS,
        "help": "the mode in which payloads were encrypted (default: %(default)s)",
    },
    "--decrypt": {
        "action": "store_true",
        "help": "give each definition plaintext, under its own cipher key",
    },
    "--groups": {"help": "a comma list of channel groups (default: all)"},
    "schemas_file": {
        "type": Path,
        "help": "a JSON object with the members of each type, such as 'text string'",
    },
    "--channels": {"help": "a comma list of channels (default: all)"},
    "--after": {"type": int, "help": "only timetokens greater than this"},
    "--until": {"type": int, "help": "only timetokens up to this"},
    "--every": {
        "help": "keep running at an interval such as '1 minute' (default: catch up and stop)"
    },
    "--output": {
        "help": "write the result to this new Parquet folder (default: print some rows)"
    },
}


def query(
    spark: SparkSession, query: str, data_dir: str, output: str | None = None
) -> None:
    """Run a built-in query on a data folder."""
    _write_or_show(QUERIES[query](spark, data_dir), output)


def subscribe(
    spark: SparkSession,
    reference_name: str,
    channels: str,
    source: str,
    destination: str,
    file_format: str = "parquet",
    cipher_key_file: Path | None = None,
    cipher: str = GCM,
    undecryptable: str = "fail",
    after: int | None = None,
    every: str | None = None,
) -> None:
    """Ingest the selected channels from a streaming message log."""
    subscription = Subscription(
        reference_name,
        channels,
        cipher_key=cipher_key_file and _read_secret(cipher_key_file),
    )
    read_options = {
        "file_format": file_format,
        "after": after,
        "undecryptable": undecryptable,
        "cipher": cipher,
    }
    Subscriber(spark, destination).follow_log(
        subscription, source, every, **read_options
    ).awaitTermination()


def subscribe_groups(
    spark: SparkSession,
    reference_name: str,
    source: str,
    starting_rows: str,
    changes: str,
    destination: str,
    groups: str | None = None,
    channels: str | None = None,
    cipher_key_file: Path | None = None,
    cipher: str = GCM,
    every: str | None = None,
) -> None:
    """Ingest channel groups and any additional --channels from a message log, tracking membership changes."""
    key = cipher_key_file and _read_secret(cipher_key_file)
    subscription = Subscription(
        reference_name, _NO_CHANNELS if channels is None else channels, cipher_key=key
    )
    names = None if groups is None else split_channels(groups)
    subscriber = Subscriber(spark, destination)
    subscriber.follow_groups(
        subscription, source, starting_rows, changes, names, every, cipher
    ).awaitTermination()


def pull(
    spark: SparkSession,
    options_file: Path,
    destination: str,
    cipher: str = GCM,
    undecryptable: str = "fail",
    every: str | None = None,
) -> None:
    """Ingest the selected channels from a remote feed."""
    Subscriber(spark, destination).follow_feed(
        _options(options_file), every, undecryptable, cipher
    ).awaitTermination()


def pull_groups(
    spark: SparkSession,
    options_file: Path,
    starting_rows: str,
    changes: str,
    destination: str,
    groups: str | None = None,
    cipher: str = GCM,
    every: str | None = None,
) -> None:
    """Ingest channel groups and any listed channels from a remote feed, tracking membership changes."""
    options = {"channels": _NO_CHANNELS} | _options(options_file)
    channel_groups = ChannelGroups(
        starting_rows, changes, None if groups is None else split_channels(groups)
    )
    Subscriber(spark, destination).follow_feed_groups(
        options, channel_groups, every, cipher
    ).awaitTermination()


def redrive(
    spark: SparkSession, destination: str, key_file: Path, cipher: str = PER_MESSAGE
) -> None:
    """Retry a subscription's quarantined messages with another key or mode, and print the number recovered."""
    subscriber = Subscriber(spark, destination)
    print(
        Redrive(subscriber.quarantine, subscriber.messages).with_key(
            _read_secret(key_file), cipher
        )
    )


def redrive_definitions(
    spark: SparkSession, written_by: str, destination: str, changes: str
) -> None:
    """Retry quarantined messages with keys from the definition change log, and print the number recovered."""
    receiver = _RECEIVERS[written_by](spark, destination)
    keys = extract_keys_from_changes(_read(spark, changes, "config_changes"))
    print(Redrive(receiver.quarantine, receiver.records).with_definition_keys(keys))


def bind(spark: SparkSession, requests: str, destination: str) -> None:
    """Parse submitted properties into typed options, and quarantine invalid requests."""
    Deployment(spark, destination).bind(_read(spark, requests, "deploy_requests"))


def deploy(
    spark: SparkSession, definitions: str, destination: str, output: str | None = None
) -> None:
    """Validate definitions, register the valid ones and record rejections."""
    _write_or_show(
        Deployment(spark, destination).deploy(
            _read(spark, definitions, "subscription_configs")
        ),
        output,
    )


def serve(
    spark: SparkSession,
    definitions: str,
    source: str,
    destination: str,
    decrypt: bool = False,
    every: str | None = None,
) -> None:
    """Fan out a message log to all valid subscription definitions in one pass."""
    definitions_df = _read(spark, definitions, "subscription_configs")
    feed_df = stream_log(
        spark, source, f"delivery_id bigint, {ENVELOPE_SCHEMA}, cipher_mode string"
    )
    SubscriptionRunner(spark, destination).start(
        definitions_df, feed_df, every, decrypt
    ).awaitTermination()


def split_types(
    spark: SparkSession,
    schemas_file: Path,
    source: str,
    destination: str,
    every: str | None = None,
) -> None:
    """Route each message in a streaming log to the table for its type, or to quarantine."""
    tables = TypedTables(spark, destination, json.loads(schemas_file.read_text()))
    tables.start(stream_log(spark, source), every).awaitTermination()


def merge_changes(
    spark: SparkSession,
    store: str,
    starting_rows: str,
    changes: str,
    destination: str,
    every: str | None = None,
    output: str | None = None,
) -> None:
    """Merge a change log into the stored definitions or channel groups."""
    store_cls, snapshot_table, change_table = _STORES[store]
    target = store_cls(spark, destination)
    if target.is_new():
        target.seed(_read(spark, starting_rows, snapshot_table))
    target.follow(
        stream_log(spark, changes, TABLE_SCHEMAS[change_table]), every
    ).awaitTermination()
    _write_or_show(
        target.current().drop(*(option.column for option in OPTIONS if option.secret)),
        output,
    )


def decrypt(
    spark: SparkSession,
    definitions: str,
    source: str,
    destination: str,
    every: str | None = None,
) -> None:
    """Decrypt a streaming message log with each definition's key, and quarantine undecryptable messages."""
    encrypted = stream_log(spark, source, TABLE_SCHEMAS["sealed_messages"])
    keys = _read(spark, definitions, "subscription_configs")
    SealedReceiver(spark, destination).start(encrypted, keys, every).awaitTermination()


def encrypt(spark: SparkSession, source: str, key_file: Path, destination: str) -> None:
    """Write a copy of a message log with its payloads encrypted."""
    archives.write_encrypted_log(
        spark.read.parquet(source), _read_secret(key_file), destination
    )


def sign(spark: SparkSession, source: str, key_file: Path, destination: str) -> None:
    """Write a copy of a message log with a signature on every message."""
    archives.write_signed_log(
        spark.read.parquet(source), _read_secret(key_file), destination
    )


def verify(
    spark: SparkSession, source: str, key_file: Path, output: str | None = None
) -> None:
    """List the messages in a log whose signature is invalid or missing."""
    verified = verify_signatures(spark.read.parquet(source), _read_secret(key_file))
    _write_or_show(verified.where(verified.verdict != "valid"), output)


def rotate_key(
    spark: SparkSession, definitions: str, source: str, key_file: Path, destination: str
) -> None:
    """Decrypt a log with its definitions' keys and write a copy re-encrypted with a new key."""
    encrypted = _read(spark, source, "sealed_messages")
    keys = _read(spark, definitions, "subscription_configs")
    archives.write_rekeyed_log(encrypted, keys, _read_secret(key_file), destination)


def watch(
    spark: SparkSession,
    view: str,
    source: str,
    destination: str,
    every: str | None = None,
    output: str | None = None,
) -> None:
    """Incrementally update a materialized view of a streaming log."""
    view_cls, table = _VIEWS[view]
    streaming_view = view_cls(spark, destination)
    streaming_view.start(
        stream_log(spark, source, TABLE_SCHEMAS[table]), every
    ).awaitTermination()
    _write_or_show(streaming_view.result(), output)


def load_dumps(spark: SparkSession, source: str, destination: str) -> None:
    """Incrementally load JSON-lines dumps from a folder."""
    DumpLoader(spark, destination).load(read_dump_files(spark, source))


def replay(
    spark: SparkSession,
    table: str,
    channels: str | None = None,
    after: int | None = None,
    until: int | None = None,
    output: str | None = None,
) -> None:
    """Read a message table, filtered by channel and timetoken range."""
    _write_or_show(MessageTable(spark, table).replay(channels, after, until), output)


def backfill(
    spark: SparkSession, table: str, history: str, channels: str | None = None
) -> None:
    """Backfill a message table with missing messages from the service's history."""
    maintenance.backfill_from_history(
        MessageTable(spark, table), _read(spark, history, "history_pages"), channels
    )


def maintain(
    spark: SparkSession, table: str, retention_days: int, today: date | None = None
) -> None:
    """Apply retention to a message table, compact it and print its unreferenced folders."""
    today = today or datetime.now(UTC).date()
    for folder in maintenance.expire_and_compact(
        MessageTable(spark, table), today, retention_days
    ):
        print(folder)


def export(spark: SparkSession, table: str, destination: str) -> None:
    """Export a message table as JSON lines, partitioned by day."""
    export_json_lines(MessageTable(spark, table).read(), destination)


_COMMANDS = (
    query,
    subscribe,
    subscribe_groups,
    pull,
    pull_groups,
    redrive,
    redrive_definitions,
    bind,
    deploy,
    serve,
    split_types,
    merge_changes,
    decrypt,
    encrypt,
    sign,
    verify,
    rotate_key,
    watch,
    load_dumps,
    replay,
    backfill,
    maintain,
    export,
)


def _read_secret(path: Path) -> str:
    return path.read_text(encoding="utf-8").rstrip("\r\n")


def _options(path: Path) -> dict[str, str]:
    items = json.loads(path.read_text(encoding="utf-8")).items()
    return {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in items
        if value is not None
    }


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per function. Required parameters become positional arguments, the rest flags."""
    parser = argparse.ArgumentParser(prog="tidewire", description=__doc__)
    parser.add_argument(
        "--master",
        help="a Spark master such as 'local[*]'; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    for function in _COMMANDS:
        command = commands.add_parser(
            function.__name__.replace("_", "-"),
            help=function.__doc__,
            description=function.__doc__,
        )
        command.set_defaults(run=function)
        for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
            argument = (
                name
                if parameter.default is parameter.empty
                else "--" + name.replace("_", "-")
            )
            default = (
                {}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            command.add_argument(argument, **_ARGUMENTS[argument] | default)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(_build_parser().parse_args(argv))
    master = arguments.pop("master")
    run = arguments.pop("run")
    if run is None:
        for name, function in QUERIES.items():
            print(f"{name:32}{function.__doc__}")
        return 0
    try:
        run(build_session(master), **arguments)
    except InvalidOptions as error:
        print(error, file=sys.stderr)
        return 2
    return 0
