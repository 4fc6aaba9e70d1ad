"""Tests the shingle containment search against a brute-force reference."""

import random

import pytest
import regex
from pyspark.sql import functions as F

from rowferry.llm import decontamination
from rowferry.llm.decontamination import (
    BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from rowferry.llm.expressions import sorted_contains
from rowferry.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from rowferry.session import default_settings, materialize
from tests.llm.corpus import (
    make_corpus,
    edge_case_docs,
    make_sentence,
    spy_on_salted_joins,
    corpus_from_texts,
    with_colliding_columns,
)
from tests.support import assert_rows, make_df, run_sql, collect_tuples


def make_benchmark(spark, items):
    return make_df(spark, items, "item_id long, text string")


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def explode_matches(matches_df):
    return matches_df.selectExpr("doc_id", "inline(matches)")


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
@pytest.mark.parametrize("threshold", [0.8, 0.55])
def test_matches_brute_force_across_item_sizes(spark, threshold, broadcast_bytes):
    rng = random.Random(1)
    items = [(n, make_sentence(n, n)) for n in [*range(5, 40), 68, 69, 132, 400]]
    texts = []
    for _, item in items * 5:
        words = item.split()
        prefix = " ".join(words[: round(len(words) * rng.uniform(0.55, 1.0))])
        texts.append(
            f"{make_sentence(len(texts) + 0.5, rng.choice([1, 30, 900]))} {prefix} And on."
        )
    shingled_items = [(item_id, shingles(item)) for item_id, item in items]
    scored_pairs = [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in shingled_items
    ]
    matches_df = find_contamination(
        corpus_from_texts(spark, texts),
        make_benchmark(spark, items),
        5,
        threshold,
        broadcast_bytes,
    )
    assert_rows(
        explode_matches(matches_df),
        (pair for pair in scored_pairs if pair[2] >= threshold),
    )


def test_threshold_is_inclusive_and_matching_ignores_case_and_punctuation(spark):
    words = make_sentence("item", 14).split()
    texts = [" ".join(words[:12]), " ".join(words[:11]), ",\n".join(words).upper()]
    matches_df = find_contamination(
        corpus_from_texts(spark, texts), make_benchmark(spark, [(1, " ".join(words))])
    )
    assert_rows(explode_matches(matches_df), [(0, 1, 0.8), (2, 1, 1.0)])


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_finds_items_shorter_than_a_shingle(spark, broadcast_bytes):
    short_items = ["a1", "b1 b2", "c1 c2 c3", "d1 d2 d3 d4"]
    benchmark_df = make_benchmark(
        spark, list(enumerate([*short_items, make_sentence("item", 12)]))
    )
    filler = make_sentence("page", 30)
    texts = [
        f"A1, {filler}",
        f"{filler} b1 b2",
        f"{filler} c1 c2 c3 {filler}",
        "d1 d2 d3 d4 a1",
    ]
    docs_df = corpus_from_texts(
        spark,
        [*texts, f"b1 b2 {make_sentence('item', 12)}", f"a11 b2 b1 {filler} d1 d2 d3"],
    )
    matches_df = find_contamination(
        docs_df, benchmark_df, broadcast_bytes=broadcast_bytes
    )
    expected = [(0, 0), (1, 1), (2, 2), (3, 0), (3, 3), (4, 1), (4, 4)]
    assert_rows(explode_matches(matches_df), ((*pair, 1.0) for pair in expected))
    assert_rows(drop_contaminated(docs_df, benchmark_df).select("doc_id"), [(5,)])


def test_binary_search_matches_membership_for_small_arrays(spark):
    cases = [
        (list(range(0, 2 * n, 2)), value)
        for n in range(18)
        for value in range(-1, 2 * n + 1)
    ]
    df = make_df(spark, cases, "ordered array<int>, value int")
    result_df = df.select(
        F.size("ordered"), "value", sorted_contains(df.ordered, df.value)
    )
    assert_rows(
        result_df, ((len(array), value, value in array) for array, value in cases)
    )


def test_handles_document_containing_entire_benchmark(spark):
    items = [(n, make_sentence(n, 24)) for n in range(1500)]
    text = " ".join(" ".join(item.split()[: 24 - n % 6]) for n, item in items)
    matches_df = find_contamination(
        corpus_from_texts(spark, [text]), make_benchmark(spark, items)
    )
    assert_rows(
        explode_matches(matches_df),
        ((0, n, (20 - n % 6) / 20) for n, _ in items if n % 6 < 5),
    )


def test_handles_edge_case_documents_and_items(spark):
    docs_df = with_colliding_columns(make_corpus(spark, edge_case_docs()))
    last_words = " ".join(make_sentence("long", 30_000).split()[-6:])
    duplicate_item = (2, make_sentence("repeated", 30))
    edge_case_items = [
        (1, last_words),
        duplicate_item,
        duplicate_item,
        (None, make_sentence("no id", 25)),
        (3, "two WORDS"),
    ]
    benchmark_df = with_colliding_columns(
        make_benchmark(
            spark, [*edge_case_items, (4, "words"), (5, None), (6, ""), (7, "?")]
        )
    )
    expected = [
        (5, 1),
        (7, 2),
        (7, 2),
        (8, 2),
        (None, None),
        (-(2**63), 3),
        (-(2**63), 4),
    ]
    assert_rows(
        explode_matches(find_contamination(docs_df, benchmark_df)),
        ((*pair, 1.0) for pair in expected),
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    clean_ids = (1, 2, 3, None, 4, 6, 9, 9, 2**63 - 1)
    assert_rows(
        clean_df.select("doc_id", "matches"),
        ((doc_id, "matches") for doc_id in clean_ids),
    )


def test_clean_documents_are_not_shuffled(spark):
    docs_df = corpus_from_texts(
        spark, [make_sentence(n, 20) for n in range(200)]
    ).repartition(7)
    docs_df = materialize(docs_df.withColumn("origin", F.spark_partition_id()))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clean_df = drop_contaminated(
            docs_df, make_benchmark(spark, [(1, make_sentence(0, 20))])
        )
        counts_df = (
            clean_df.withColumn("task", F.spark_partition_id())
            .groupBy("task", "origin")
            .count()
        )
        partition_counts = collect_tuples(counts_df)
    assert len(partition_counts) == len({task for task, _, _ in partition_counts}) == 7
    assert sum(count for _, _, count in partition_counts) == 199


def test_shuffles_only_candidates_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch
):
    shuffled_row_counts = spy_on_salted_joins(monkeypatch, decontamination)
    docs_df = corpus_from_texts(spark, [make_sentence(n, 300) for n in range(100)])
    matches_df = find_contamination(
        docs_df, make_benchmark(spark, [(1, make_sentence(7, 20))]), broadcast_bytes=0
    )
    assert_rows(explode_matches(matches_df), [(7, 1, 1.0)])
    assert 0 < max(shuffled_row_counts) <= 16


def test_handles_empty_inputs(spark):
    assert_rows(
        find_contamination(
            make_corpus(spark, []), make_benchmark(spark, [(1, make_sentence(1, 9))])
        ),
        [],
    )
    assert_rows(
        drop_contaminated(
            make_corpus(spark, edge_case_docs(9)), make_benchmark(spark, [])
        ),
        edge_case_docs(9),
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = collect_tuples(run_sql(BENCHMARK_CONTAMINATION_SQL, sample_dir))
    assert any(row[1] for row in expected)
    assert_rows(benchmark_contamination(spark, str(sample_dir)), expected)
