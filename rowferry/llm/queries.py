"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

    documents    doc_id, text, lang, source, n_chars
    benchmark    item_id, text
    labels       doc_id, quality, toxic

Each query takes `(spark, data_dir)` and reports on every document. Where a result, or its exact
part, can be expressed in SQL, the equivalent DuckDB SQL is defined next to the query.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs.snapshot import table
from rowferry.llm.curriculum import build_annealing_schedule, plan_curriculum
from rowferry.llm.decontamination import find_contamination
from rowferry.llm.expressions import text_or_empty
from rowferry.llm.line_dedup import dedup_lines
from rowferry.llm.pii.candidates import PII_KINDS, STRICT_PATTERNS
from rowferry.llm.pii.detector import PiiDetector, redact_personal_data
from rowferry.llm.pii.examples import generate_examples
from rowferry.llm.quality import LINE_RULES, assess_quality
from rowferry.llm.sharding import shard_documents
from rowferry.llm.simhash import group_near_duplicates
from rowferry.llm.token_store import Encoding, TokenStore
from rowferry.llm.toxicity import score_toxicity
from rowferry.session import new_scratch_dir

N_SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Per-record overhead in a shard: an id and a length.
_RECORD_HEADER_BYTES = 16


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 40 shards stratified by source, and return the assignments.

    `law` names the quantity balanced across shards. `grown_shard`, the assignment after adding one
    more shard, is null because that would shift every rank-based boundary.
    """
    return shard_documents(table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + _RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the annealing mix samples from each document, ordered by first use."""
    docs = table(spark, data_dir, "documents")
    report = plan_curriculum(docs, build_annealing_schedule(docs)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        "source",
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    )
    return report.orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.concat_ws(",", F.col("matches.item_id").cast("array<string>")).alias(
            "item_ids"
        ),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias(
            "max_containment"
        ),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT text, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT text FROM documents UNION SELECT text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width
    FROM texts SEMI JOIN benchmark USING (text) WHERE len(words) > 0
), shingles AS (
    SELECT DISTINCT md5(text) AS digest, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS shingle
    FROM texts, widths
), items AS (
    SELECT item_id, digest, shingle, count(*) OVER (PARTITION BY item_id, digest) AS size
    FROM (SELECT DISTINCT item_id, md5(text) AS digest FROM benchmark) JOIN shingles USING (digest)
), matches AS (
    SELECT shingles.digest, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    GROUP BY shingles.digest, item_id, items.digest, size HAVING 5 * count(*) >= 4 * size
), found AS (
    SELECT digest, count(*) AS n, string_agg(item_id, ',' ORDER BY item_id) AS ids,
        max(containment) AS most
    FROM matches GROUP BY digest
)
SELECT doc_id, n IS NOT NULL AS contaminated, coalesce(n, 0) AS n_items,
    coalesce(ids, '') AS item_ids, coalesce(most, 0) AS max_containment
FROM documents LEFT JOIN found ON digest = md5(text)
"""


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, removed line counts and whether it is kept."""
    return assess_quality(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_share",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict pattern matches."""
    detector = PiiDetector.fit(generate_examples(spark))
    redacted = redact_personal_data(table(spark, data_dir, "documents"), detector)
    strict_spans = F.filter("spans", lambda span: span["strict"])
    return redacted.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(strict_spans, p.kind))
            .cast("long")
            .alias(f"n_{p.kind}")
            for p in STRICT_PATTERNS
        ),
        F.sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(strict_spans)).cast("long").alias("n_added"),
    )


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _format_spans(spans: Column) -> Column:
    """Format spans as `kind:start:end`, grouped by kind."""
    return _format_structs(
        F.concat(*(_filter_spans_by_kind(spans, kind) for kind in PII_KINDS)),
        "kind",
        "start",
        "end",
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    template = ":".join("%s" for _ in fields)
    formatted = F.transform(
        structs, lambda item: F.format_string(template, *(item[f] for f in fields))
    )
    return F.concat_ws(",", formatted)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing an edit distance of up to 5%.

    `near_repeats` is formatted as comma-separated `line_no:first_doc_id:first_line_no` entries.
    """
    deduplicated = dedup_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    near_repeats = _format_structs(
        F.col("near_repeats"), "line_no", "first_doc_id", "first_line_no"
    )
    return deduplicated.withColumn("near_repeats", near_repeats)


def token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Write the documents as token ids to a scratch directory, and read back their checksums.

    `tokenizer_dir` contains `TOKENIZER_FILE` and defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoding = Encoding(
        tokenizer_path.read_text(encoding="utf-8"), END_OF_DOCUMENT, by_word=True
    )
    store = TokenStore(spark, new_scratch_dir(spark, "tokens"))
    store.write(table(spark, data_dir, "documents"), encoding)
    return store.checksums()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels for testing."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    train_labels = table(spark, data_dir, "labels").filter(~is_held_out)
    return score_toxicity(table(spark, data_dir, "documents"), train_labels).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "log_ratio",
    )
