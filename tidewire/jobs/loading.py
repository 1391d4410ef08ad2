"""Load messages that aren't in the envelope schema: JSON-lines dumps and external event tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators.envelope import check_envelope, parse_json_lines, to_envelope
from tidewire.plans.joins import lookup_join
from tidewire.schemas import ENVELOPE_SCHEMA
from tidewire.session import cached, checkpoint_dataframe
from tidewire.sinks.table import TableSpec, Table

_RECORDS_LAYOUT = TableSpec(f"file_name string, {ENVELOPE_SCHEMA}", fold=True)
_QUARANTINE_LAYOUT = TableSpec("file_name string, line string, error string", fold=True)
_FILES_LAYOUT = TableSpec(
    "file_name string, n_lines bigint, checksum decimal(38, 0)", fold=True
)


class DumpLoader:
    """Incrementally loads dump files into ``records``, and invalid lines into ``quarantine`` with their error.

    ``files`` tracks the line count and checksum of every file version loaded, so unchanged files aren't
    parsed again. If a file has grown, only rows missing from the tables are appended.
    ``files`` is committed last, so an interrupted load can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.records = Table(spark, f"{destination}/records", _RECORDS_LAYOUT)
        self.quarantine = Table(spark, f"{destination}/quarantine", _QUARANTINE_LAYOUT)
        self.files = Table(spark, f"{destination}/files", _FILES_LAYOUT)

    def load(self, lines: DataFrame) -> None:
        """Load complete files from ``file_name`` and ``line`` rows, as returned by ``sources.logs.read_dump_files``."""
        checksum = F.sum(F.xxhash64("line").cast("decimal(28, 0)"))
        file_stats = lines.groupBy("file_name").agg(
            F.count("*").alias("n_lines"), checksum.alias("checksum")
        )
        changed_files = checkpoint_dataframe(
            file_stats.join(self.files.read(), self.files.columns, "left_anti")
        )
        if changed_files.isEmpty():
            return
        has_error = F.col("error").isNotNull()
        parsed_df = parse_json_lines(
            _filter_by_files(lines.select("file_name", "line"), changed_files)
        )
        with cached(
            parsed_df.withColumn("line", F.when(has_error, F.col("line")))
        ) as incoming_df:
            _append_missing(
                self.quarantine, incoming_df.where(has_error), changed_files
            )
            _append_missing(self.records, incoming_df.where(~has_error), changed_files)
        self.files.append(changed_files)


def _filter_by_files(
    df: DataFrame, files: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return lookup_join(df, files.select("file_name"), ["file_name"], how)


def _append_missing(table: Table, df: DataFrame, files: DataFrame) -> None:
    """Append the given files' rows that aren't in the table yet. Only previously loaded files are shuffled."""
    df = df.select(*table.columns)
    if not table.is_new():
        existing_df = _filter_by_files(table.read(), files)
        loaded = checkpoint_dataframe(existing_df.select("file_name").distinct())
        df = _filter_by_files(df, loaded, "left_anti").unionByName(
            _filter_by_files(df, loaded).exceptAll(existing_df)
        )
    table.append(df)


def import_events(
    events: DataFrame, mapping: Mapping[str, str], quarantine_path: str
) -> DataFrame:
    """Map an external event table to the envelope schema using ``to_envelope``.

    Rows without a valid event time are written in full, with their ``error``, to the new folder ``quarantine_path``.
    """
    envelopes = to_envelope(events, mapping, mode="drop")
    nested_df = events.select(
        F.struct("*").alias("event"), F.col(mapping["timetoken"]).alias("timetoken")
    )
    check_envelope(nested_df, mode="flag").dropna(subset="error").select(
        "event", "error"
    ).write.parquet(quarantine_path)
    return envelopes
