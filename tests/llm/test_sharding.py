"""Tests that shards are balanced, contiguous, deterministic and stratified by source."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowferry.llm.ordering import with_rank, with_running_total
from rowferry.llm.queries import stratified_shards
from rowferry.llm.sharding import shard_documents, write_shards
from tests.llm.corpus import make_corpus, edge_case_docs, with_colliding_columns
from tests.support import assert_rows, make_df, run_sql, collect_tuples

DOCS_PER_SOURCE = {"hot": 1000, "web": 603, None: 301, "books": 96}
MIXED_SOURCE_DOCS = [
    (i, f"text {i}", source)
    for i, source in enumerate(Counter(DOCS_PER_SOURCE).elements())
]


def assert_balanced_and_contiguous(assignments, n_shards):
    sizes = Counter(shard for shard, _ in assignments)
    counts = [sizes[shard] for shard in range(n_shards)]
    assert max(counts) - min(counts) <= 1
    assert sorted(assignments) == [
        (s, slot) for s in range(n_shards) for slot in range(counts[s])
    ]


def test_running_totals_accumulate_across_buckets_per_group(spark):
    rows = [
        ("a", 0, 1, 5),
        ("a", 0, 2, 0),
        ("a", 3, 0, 2),
        (None, 3, 1, 7),
        (None, 9, 0, 1),
    ]
    df = make_df(spark, rows, "name string, bucket int, n int, amount int")
    result = with_running_total(
        df, F.col("amount"), F.col("bucket"), ["n"], group="name"
    )
    expected = [(7, 0), (7, 5), (7, 5), (8, 0), (8, 7)]
    assert_rows(
        result, (row + totals for row, totals in zip(rows, expected, strict=True))
    )


def test_rank_orders_by_code_point_with_nulls_last(spark):
    names = ["B", "a", "a1", "a10", "a2", "￿", "😀", None]
    df = make_df(spark, [(name,) for name in reversed(names)], "name string")
    ranked = with_rank(df, F.col("name").asc_nulls_last())
    assert_rows(ranked, ((name, 8, rank) for rank, name in enumerate(names)))


def test_shards_and_half_shards_preserve_source_distribution(spark):
    rows = collect_tuples(shard_documents(make_corpus(spark, MIXED_SOURCE_DOCS), 7))
    assert Counter(row[:3] for row in rows) == Counter(MIXED_SOURCE_DOCS)
    assignments = [row[3:] for row in rows]
    assert assignments == sorted(assignments)
    assert_balanced_and_contiguous(assignments, 7)
    for shard in range(7):
        sources = [row[2] for row in rows if row[3] == shard]
        for prefix in (sources, sources[: len(sources) // 2]):
            for source, size in DOCS_PER_SOURCE.items():
                assert (
                    abs(
                        prefix.count(source)
                        - size * len(prefix) / len(MIXED_SOURCE_DOCS)
                    )
                    < 2.5
                )


def test_order_depends_on_seed_not_partitioning(spark):
    docs = make_corpus(spark, MIXED_SOURCE_DOCS + MIXED_SOURCE_DOCS[:50])
    baseline = collect_tuples(shard_documents(docs, 4, seed=1))
    assert collect_tuples(shard_documents(docs.repartition(5), 4, seed=1)) == baseline
    assert collect_tuples(shard_documents(docs, 4, seed=2)) != baseline


def test_duplicate_rows_are_distributed_across_shards(spark):
    sharded = shard_documents(
        make_corpus(spark, MIXED_SOURCE_DOCS[:600] + [(-1, "copy", "hot")] * 300), 5
    )
    duplicates_per_shard = Counter(
        shard for doc_id, _, _, shard, _ in collect_tuples(sharded) if doc_id == -1
    )
    assert len(duplicates_per_shard) == 5 and max(duplicates_per_shard.values()) < 90


def test_assigns_all_edge_case_rows_and_preserves_extra_columns(spark):
    docs = with_colliding_columns(make_corpus(spark, edge_case_docs())).withColumn(
        "tags", F.create_map("key", "source")
    )
    sharded = shard_documents(docs, 40)
    assert sorted(sharded.columns) == sorted(docs.columns)
    actual = sharded.select("doc_id", "text", "source", "key", "`a.b`")
    assert_rows(actual, ((*doc, "key", "a.b") for doc in edge_case_docs()))
    assert_balanced_and_contiguous(collect_tuples(sharded.select("shard", "slot")), 40)


def test_preserves_distinct_rows_with_same_string_representation(spark):
    rows = [
        (1, None, "web", None),
        (1, "null", "web", None),
        (1, "web", None, None),
        (2, "a, b", "c", None),
        (2, "a", "b, c", None),
        (3, "a", "web", ["x, y"]),
        (3, "a", "web", ["x", "y"]),
    ]
    docs = make_df(
        spark, rows, "doc_id long, text string, source string, tags array<string>"
    )
    actual = collect_tuples(shard_documents(docs, 2).drop("shard", "slot"))
    assert sorted(actual, key=repr) == sorted(rows, key=repr)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert_rows(shard_documents(make_corpus(spark, []), 3), [])
    with pytest.raises(ValueError, match="n_shards"):
        shard_documents(make_corpus(spark, []), 0)


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    write_shards(
        shard_documents(make_corpus(spark, MIXED_SOURCE_DOCS[:30]), 3),
        str(tmp_path / "out"),
    )
    slots = spark.read.parquet(str(tmp_path / "out" / "shard=2")).select("slot")
    assert_rows(slots, ((slot,) for slot in range(10)))


def test_query_returns_every_sample_document(spark, sample_dir):
    actual = collect_tuples(stratified_shards(spark, str(sample_dir)))
    docs = collect_tuples(
        run_sql("SELECT doc_id, encode(text) FROM documents", sample_dir)
    )
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows") for doc_id, text in docs
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert_balanced_and_contiguous([row[4:6] for row in actual], 40)
