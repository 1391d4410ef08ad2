"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages
but the last preserve the input schema. The first stage drops null and empty texts, the second drops
duplicate rows, and every stage accepts an empty DataFrame. Very long texts are never truncated: each stage
keeps or drops the whole document. Ties are broken by lowest id, then by row hash. Extra columns pass
through regardless of their names, except that the last stage sets ``shard`` and ``slot``.

Usage: ``spark-submit corpus_pipeline.py TABLES DESTINATION``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.decontamination import drop_contaminated
from tidewire.llm.jobs import Workspace
from tidewire.llm.mixing import assign_round_robin_weights, plan_mix
from tidewire.llm.near_duplicates import drop_near_duplicates
from tidewire.llm.quality import keep_quality
from tidewire.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table
from tidewire.llm.sharding import assign_shards, shuffle_slots, write_shards
from tidewire.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or do not match any language in the corpus."""
    return keep_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, allowing for some word substitutions."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, targeting the input word count. A document gets one row each time it is sampled."""
    packed_df = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    return (
        plan_mix(packed_df, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
        .documents()
        .select("row.*")
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Shards are roughly equal in bytes, and identical texts share a shard.

    Slots are shuffled so that any contiguous range of a shard reflects the source mix and repeats are spread out.
    """
    return shuffle_slots(assign_shards(docs, SHARDS))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    workspace = Workspace(spark, "pipeline")
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.discard(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "destination", help="a new folder, which gets a subfolder for each shard"
    )
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.tables), args.destination)


if __name__ == "__main__":
    main()
