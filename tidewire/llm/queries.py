"""Queries that run each operator on a directory's full ``documents`` table and summarize the result.

The DuckDB SQL next to a query computes the expected values of the columns that don't depend on a trained model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import personal_data, secrets
from tidewire.llm.decontamination import (
    find_overlaps,
    flag_contamination,
    keep_maximal_overlaps,
)
from tidewire.llm.importance import (
    sample_by_weight,
    fit_importance,
    with_importance_weights,
)
from tidewire.llm.infilling import fill_in_middle, restore_original_text
from tidewire.llm.language_id import identify_languages, train_language_models
from tidewire.llm.language_model import score_documents
from tidewire.llm.mixing import assign_round_robin_weights, plan_mix
from tidewire.llm.near_duplicates import find_near_duplicates
from tidewire.llm.quality import evaluate_quality
from tidewire.llm.sharding import assign_shards, text_key, text_size
from tidewire.llm.spans import list_spans
from tidewire.llm.substrings import remove_repeated_passages
from tidewire.llm.token_files import write_token_files
from tidewire.llm.tokenizing import Encoder
from tidewire.session import new_work_dir

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8
TOKENIZER = "byte_bpe_50k.json"

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_ASCII_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a source mix with round-robin weights 5, 2, 1, targeting the corpus word count in at most three epochs."""
    docs = read_table(spark, data_dir)
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).summary()


SOURCE_SIZES_SQL = f"""
    SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
    FROM (SELECT doc_id, source, len({_WORDS_SQL.format("text")}) AS size FROM documents)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and evaluate it against reference profiles built from the table."""
    return evaluate_quality(
        read_table(spark, data_dir).select("doc_id", "text", "lang")
    ).drop("text", "lang")


QUALITY_MEASURES_SQL = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words,
            [x FOR x IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), word AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS spelled
        FROM word WINDOW later AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        SELECT doc_id, place FROM windows WHERE spelled IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal data, estimating each labeler's reliability from the table."""
    annotated = personal_data.find_personal_data(read_table(spark, data_dir))
    spans = F.col("personal_data")
    return _summarize_spans(
        annotated,
        spans,
        F.filter(spans, lambda span: span["base"]),
        personal_data.BASE_KINDS,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials by pattern matching, and keys and tokens by structural validation."""
    spans = F.col("secrets")
    base_spans = F.filter(spans, lambda span: span["kind"].isin(*secrets.BASE_KINDS))
    return _summarize_spans(
        secrets.find_secrets(read_table(spark, data_dir)),
        spans,
        base_spans,
        secrets.BASE_KINDS,
    )


def _summarize_spans(
    docs: DataFrame, spans: Column, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(list_spans(base_spans), 256)
    return docs.select(
        "doc_id",
        *map(count_kind, kinds),
        digest.alias("base_sha256"),
        list_spans(spans).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every previously seen 20-word window and hash each document's remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


KEPT_WORDS_SQL = f"""
    WITH split AS (
        SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents
    ), word AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS spelled, count(*) OVER ahead AS width
        FROM word WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ), repeated AS (
        SELECT doc_id, place FROM windows WHERE width = 20
        QUALIFY row_number() OVER (PARTITION BY spelled ORDER BY doc_id, place) > 1
    ), kept AS (
        SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
        FROM word ANTI JOIN (SELECT doc_id, place + step AS place FROM repeated, range(20) steps(step))
            USING (doc_id, place)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
        sha256(coalesce(text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)
"""


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, keeping identical texts in the same shard."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    doc_stats = read_table(spark, data_dir).select(
        "doc_id",
        text_size().alias("size"),
        checksum.alias("text_crc32"),
        text_key().alias("key"),
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(doc_stats, SHARDS, F.col("key"), F.col("size"))
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from the ``benchmark`` table, and list the matching items."""
    flagged = flag_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        (~F.col("contaminated")).alias("kept"),
        "item_ids",
        "n_matched",
    )


def overlapping_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages where documents overlap items in the ``benchmark`` table, allowing for some changed words."""
    return keep_maximal_overlaps(
        find_overlaps(
            read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return find_near_duplicates(read_table(spark, data_dir))


JACCARD_COMPONENTS_SQL = f"""
    WITH RECURSIVE word AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_WORDS_SQL.format(_LOWER_ASCII_SQL)} AS words FROM documents)
    ), shingle AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
        FROM word WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place <= greatest(n_words - 4, 1)
    ), sized AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingle USING (doc_id) GROUP BY doc_id
    ), link AS MATERIALIZED (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingle x JOIN shingle y USING (shingle)
              GROUP BY a, b)
        JOIN sized x ON x.doc_id = a JOIN sized y ON y.doc_id = b
        WHERE 100 * common >= 75 * (x.n + y.n - common)
    ), reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sized UNION SELECT doc_id, b FROM reach JOIN link ON a = other
    )
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
    FROM sized JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    return score_documents(read_table(spark, data_dir), training=~_in_fold(2, of=7))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with models trained on two of three folds."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predicted = identify_languages(docs, train_language_models(docs.where(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by their similarity to the ``benchmark`` table and draw a 5% weighted sample."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    weighted = with_importance_weights(
        docs, fit_importance(docs, read_table(spark, data_dir, "benchmark"))
    )
    return sample_by_weight(weighted.drop("text")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token ids, then read them back and checksum each document's ids."""
    files = write_token_files(
        read_table(spark, data_dir),
        Encoder.from_file(TOKENIZER),
        new_work_dir(spark, "ids"),
    )
    return files.documents(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a random fill-in-the-middle transform to 90% of texts, and hash each output and its restored text."""
    output, form = F.col("output"), F.col("form")
    return fill_in_middle(read_table(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        form,
        "prefix_chars",
        "middle_chars",
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restore_original_text(output, form), 256).alias("restored_sha256"),
    )


MOVED_MIDDLES_SQL = """
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
            [('0x' || sha256('1:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h,
            least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
            CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                 WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
            '<P>' || left(whole, low) AS prefix, '<S>' || substr(whole, high + 1) AS suffix,
            '<M>' || substr(whole, low + 1, high - low) AS middle
        FROM documents
    )
    SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
        if(form = 'plain', NULL, high - low) AS middle_chars,
        sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle WHEN 'spm' THEN suffix || prefix || middle
               ELSE whole END) AS output_sha256,
        sha256(whole) AS restored_sha256
    FROM drawn
"""


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
