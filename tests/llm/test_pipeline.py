from collections import Counter
from itertools import pairwise

import corpus_pipeline
from tests.llm.support import (
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidewire.llm.jobs import Workspace


def write_benchmark(spark, directory):
    items = spark.createDataFrame(
        [(0, generate_text(30, 77)), (1, None)], "item_id bigint, text string"
    )
    items.write.parquet(str(directory / "benchmark.parquet"))


def test_each_stage_produces_expected_output_with_edge_case_rows(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    leaked_words = generate_words(30, 77)
    leaked_words[7] = leaked_words[20] = "changed"
    clean_rows = [
        (100 + seed, generate_text(90, 100 + seed), "en", "abc"[seed % 3])
        for seed in range(30)
    ]
    dirty_rows = [
        (200, generate_text(90, 300).upper()),
        (201, generate_text(92, 100)),
        (202, f"{generate_text(60, 301)} {' '.join(leaked_words)}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + clean_rows + dirty_rows)
    )
    columns = docs.columns
    workspace = Workspace(spark, "test")
    stage_outputs = {}
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = workspace.store(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    valid_ids = Counter([None, 4, 5, 6, 6, *(row[0] for row in clean_rows)])
    assert ids_by_stage["quality"] == valid_ids + Counter([5, 201, 202])
    assert ids_by_stage["near_duplicates"] == valid_ids + Counter([202])
    assert ids_by_stage["decontamination"] == valid_ids
    assert ids_by_stage["mixing"] != valid_ids and set(ids_by_stage["mixing"]) <= set(
        valid_ids
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    # Mixing drops the very long document because it exceeds its source's target, so also shard the unmixed data.
    unmixed_df = corpus_pipeline.shard(
        spark, stage_outputs["decontamination"], str(tmp_path)
    )
    assert (
        Counter(row.doc_id for row in unmixed_df.collect()) == valid_ids
        and 4 not in ids_by_stage["mixing"]
    )
    assignments = sorted((row.shard, row.slot, row.text) for row in docs.collect())
    shard_sizes = Counter(shard for shard, _, _ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard] or 1)
    ]
    assert (
        sum(previous[2] == current[2] for previous, current in pairwise(assignments))
        < len(assignments) / 3
    )


def test_handles_empty_input(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
        and result_df.count() == 0
    )


def test_cli_writes_output_partitioned_by_shard(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    documents(
        spark, [generate_text(90, 100 + seed) for seed in range(24)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "shards")])
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        f"shard={n}" for n in range(8)
    }
    assert sorted(
        row.doc_id for row in spark.read.parquet(str(tmp_path / "shards")).collect()
    ) == list(range(24))
