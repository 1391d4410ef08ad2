"""Bind submitted properties, deploy definitions as named datasets and record their ingestion lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import catalog, definitions
from tidewire.options import OPTIONS, OPTIONS_SCHEMA
from tidewire.session import cached
from tidewire.sinks.registry import (
    DATASETS_SPEC,
    RECOMPUTED_LINEAGE_SPEC,
    REJECTIONS_SPEC,
    register_datasets,
)
from tidewire.sinks.table import TableSpec, Table

_REQUEST_SCHEMA = "request_id bigint, submitted_at timestamp"
_NON_SECRET_OPTIONS_SCHEMA = ", ".join(
    f"{option.column} {option.type}" for option in OPTIONS if not option.secret
)


class Deployment:
    """Manages the deployment metadata tables under ``destination``.

    ``bound``
        Requests whose properties all bound successfully, with all sixteen options. This is the only
        table that contains cipher keys and passwords.
    ``quarantine``
        Requests that failed to bind, with their ``bad_properties``.
    ``datasets`` and ``rejected``
        One row per accepted reference name and one row per validation rule violation, respectively.
    ``lineage``
        Ingestion totals per reference name and channel.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.bound = Table(
            spark,
            f"{destination}/bound",
            TableSpec(f"{_REQUEST_SCHEMA}, {OPTIONS_SCHEMA}"),
        )
        self.quarantine = Table(
            spark,
            f"{destination}/quarantine",
            TableSpec(
                f"{_REQUEST_SCHEMA}, {_NON_SECRET_OPTIONS_SCHEMA}, bad_properties string"
            ),
        )
        self.datasets = Table(spark, f"{destination}/datasets", DATASETS_SPEC)
        self.rejected = Table(spark, f"{destination}/rejected", REJECTIONS_SPEC)
        self.lineage = Table(spark, f"{destination}/lineage", RECOMPUTED_LINEAGE_SPEC)

    def bind(self, requests: DataFrame) -> DataFrame:
        """Overwrite ``bound`` and ``quarantine`` with these requests, and return them all without secrets."""
        with cached(definitions.bind_options(requests)) as options_df:
            self.bound.replace(options_df.where(F.col("bad_properties") == ""))
            self.quarantine.replace(options_df.where(F.col("bad_properties") != ""))
        valid_df = (
            self.bound.read()
            .withColumn("bad_properties", F.lit(""))
            .select(*self.quarantine.columns)
        )
        return valid_df.unionByName(self.quarantine.read())

    def deploy(self, definitions_df: DataFrame) -> DataFrame:
        """Register the valid definitions, record rejection reasons and return a report covering each definition."""
        self.rejected.replace(definitions.validate_subscriptions(definitions_df))
        register_datasets(self.datasets, definitions.valid_definitions(definitions_df))
        return definitions.deployment_report(definitions_df)

    def recount_lineage(self, messages: DataFrame, sources: DataFrame) -> DataFrame:
        """Upsert the totals per source and channel, replacing previous values, and return the lineage table."""
        revision = F.lit(self.lineage.manifest().version)
        self.lineage.append(
            catalog.ingest_lineage(messages, sources).withColumn("revision", revision)
        )
        return self.lineage.read().drop("revision")
