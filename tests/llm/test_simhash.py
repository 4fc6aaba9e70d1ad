"""Tests for SimHash fingerprints and groups against brute force, and for mask coverage."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from rowferry.llm.queries import simhash_groups
from rowferry.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import (
    brute_force_components,
    make_corpus,
    edge_case_docs,
    make_sentence,
    split_words,
    with_colliding_columns,
)
from tests.support import assert_rows, make_df, run_sql, collect_tuples


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def expected_groups(docs):
    fingerprints = [(doc[0], fingerprint(doc[1])) for doc in docs]
    groups = brute_force_components(
        [value for _, value in fingerprints], within_hamming_distance(3)
    )
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, v in fingerprints
            if v in groups[value] and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(member_ids, default=None)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_bit_difference_within_distance_is_excluded_by_some_mask(distance):
    masks = build_covering_masks(0, distance)
    assert min((mask % 2**64).bit_count() for mask in masks) > 32
    for bits in combinations(range(64), distance):
        flipped = sum(1 << bit for bit in bits)
        assert any(not mask & flipped for mask in masks)


@pytest.mark.parametrize(("distance", "max_bucket"), [(3, 4096), (3, 16), (1, 2)])
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(30)}
    for center in sorted(values)[:: len(values) - 1]:
        variable_bits = [63, *rng.sample(range(63), 17)]
        flips = (rng.sample(variable_bits, rng.randint(1, 7)) for _ in range(150))
        values |= {center ^ sum(1 << bit for bit in bits) for bits in flips}
    signed_values = [value - 2**63 for value in values]
    df = make_df(spark, [(value,) for value in signed_values], "fingerprint long")
    edges = set(collect_tuples(link_fingerprints(df, distance, max_bucket)))
    actual = brute_force_components(
        signed_values, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert actual == brute_force_components(
        signed_values, within_hamming_distance(distance)
    )


def test_groups_match_brute_force_on_edge_cases_and_chained_edits(spark):
    words = make_sentence("chain", 300).split()
    chain = []
    for step in range(40):
        words[7 * step] = f"edit{step}"
        chain.append((200 - step, " ".join(words), "web"))
    docs = edge_case_docs() + chain + [(300, chain[0][1].upper(), "web")]
    grouped = group_near_duplicates(with_colliding_columns(make_corpus(spark, docs)))
    assert_rows(grouped, expected_groups(docs))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_colliding_columns(make_corpus(spark, edge_case_docs()))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = (1, None, 4, 5, 6, 7, 9, 9, -(2**63), 2**63 - 1)
    assert_rows(
        deduplicated.select("doc_id", "fingerprint"),
        ((i, "fingerprint") for i in expected_ids),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(group_near_duplicates(make_corpus(spark, [])), [])


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    docs = collect_tuples(run_sql("SELECT doc_id, text FROM documents", sample_dir))
    assert_rows(simhash_groups(spark, str(sample_dir)), expected_groups(docs))
