"""Tests for edit distance and the similarity join against brute-force references."""

import random
from collections import Counter
from contextlib import suppress
from functools import cache
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rowferry.llm import segment_visits
from rowferry.llm.edit_distance import (
    banded_distance,
    character_signature,
    passes_signature_filter,
    subsequence_hashes,
    is_within_edit_distance,
)
from rowferry.llm.line_dedup import EditTolerance, dedup_lines
from rowferry.llm.queries import deduplicated_lines
from rowferry.session import get_shared_dir
from tests.llm.corpus import (
    brute_force_components,
    make_corpus,
    edge_case_docs,
    make_sentence,
    corpus_from_texts,
    with_colliding_columns,
)
from tests.support import assert_rows, make_df, per_stage, run_sql, collect_tuples

COUNT_COLUMNS = ("n_lines", "n_exact_repeats", "n_near_repeats", "n_links")


@cache
def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def allowed_edits(a, b, tolerance):
    length = min(len(a), len(b))
    edits = max(
        length // tolerance.chars_per_edit, min(2, length // tolerance.chars_per_typo)
    )
    return min(edits, tolerance.max_edits or edits)


@cache
def trigrams(text):
    return {text[pos : pos + 3] for pos in range(len(text) - 2)}


def is_within(a, b, max_edits):
    """Check the edit distance bound with the diagonal algorithm, which is fast on long lines."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    # One edit removes at most three of a line's trigrams.
    if len(trigrams(a) - trigrams(b)) > 3 * max_edits:
        return False
    frontier = {0: 0}
    for _ in range(max_edits + 1):
        prev_frontier, frontier = frontier, {}
        for diag, pos in prev_frontier.items():
            while pos < len(a) and pos + diag < len(b) and a[pos] == b[pos + diag]:
                pos += 1
            if (pos, pos + diag) == (len(a), len(b)):
                return True
            for i, j in ((0, 1), (1, 0), (1, 1)):
                if pos + i <= len(a) and pos + diag + j <= len(b):
                    frontier[diag + j - i] = max(frontier.get(diag + j - i, 0), pos + i)
    return False


def apply_random_edits(text, n_edits, alphabet, rng):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def brute_force_dedup(pages, tolerance):
    def is_match(a, b):
        max_edits = allowed_edits(a, b, tolerance)
        return (
            abs(len(a) - len(b)) <= max_edits and distance(*sorted((a, b))) <= max_edits
        )

    distinct_lines = list(
        dict.fromkeys(line for page in pages for line in page if line)
    )
    components = brute_force_components(distinct_lines, is_match)
    seen = set()
    for doc_id, page in enumerate(pages):
        retained_lines, counts = [], Counter()
        for line in page:
            is_first = not line or seen.isdisjoint(components[line])
            retained_lines += [line] * is_first
            counts["n_lines"] += bool(line)
            counts[
                "n_exact_repeats" if line in seen else "n_near_repeats"
            ] += not is_first
            if line and line not in seen:
                counts["n_links"] += (
                    sum(is_match(line, other) for other in distinct_lines) - 1
                )
                seen.add(line)
        yield doc_id, "\n".join(retained_lines), *(
            counts[name] for name in COUNT_COLUMNS
        )


@pytest.mark.parametrize("max_edits", [1, 2, 5, 14])
def test_banded_distance_is_exact_and_prefilters_have_no_false_negatives(
    spark, max_edits
):
    rng = random.Random(max_edits)
    pairs = [("", ""), ("", "a"), ("ab", ""), ("a" * 90, "a")]
    for alphabet in ["ab", "abc😀é \0"] * 200:
        text = "".join(rng.choices(alphabet, k=rng.choice([1, 3, 8, 20, 70])))
        pairs.append(
            (
                text,
                apply_random_edits(text, rng.randint(0, 3 * max_edits), alphabet, rng),
            )
        )
    a, b = F.col("a"), F.col("b")
    prefilter = passes_signature_filter(
        character_signature(a), character_signature(b), max_edits
    )
    prefilter &= F.arrays_overlap(
        subsequence_hashes(a, max_edits), subsequence_hashes(b, max_edits)
    )
    df = make_df(spark, pairs, "a string, b string")
    result = df.select(a, b, banded_distance(a, b, max_edits), prefilter)
    for x, y, actual, is_candidate in collect_tuples(result):
        assert actual == min(distance(x, y), max_edits + 1), (x, y)
        assert is_candidate or actual > max_edits


@pytest.mark.parametrize(
    ("tolerance", "block_lines"),
    [(EditTolerance(), 256), (EditTolerance(3, 5), 2), (EditTolerance(1, 1), 4)],
)
def test_similarity_join_matches_brute_force(spark, tolerance, block_lines):
    rng, lines = random.Random(block_lines), [""] * 5
    for length in (2, 9, 10, 11, 15, 19, 20, 21, 22, 35):
        original = "".join(rng.choices("abcé😀", k=length))
        lines += [
            apply_random_edits(original, rng.randint(0, 5), "abx", rng)
            for _ in range(18)
        ]
    rng.shuffle(lines)
    pages = [lines[start : start + 5] for start in range(0, len(lines), 5)]
    result = dedup_lines(
        corpus_from_texts(spark, map("\n".join, pages)), tolerance, block_lines
    )
    assert_rows(
        result.select("doc_id", "text", *COUNT_COLUMNS),
        brute_force_dedup(pages, tolerance),
    )


def test_is_within_edit_distance_is_exact_for_any_threshold(spark):
    rng, cases = random.Random(0), []
    for alphabet in ["ab", "abc😀é \0"] * 100:
        text = "".join(rng.choices(alphabet, k=rng.choice([1, 3, 20, 120])))
        edited = apply_random_edits(text, rng.randint(0, 60), alphabet, rng)
        cases += [
            (text, edited, max(distance(text, edited) + delta, 0))
            for delta in (-9, -1, 0, 1)
        ]
    df = make_df(spark, cases, "a string, b string, edits int")
    result = df.select("*", is_within_edit_distance(df.a, df.b, df.edits))
    assert_rows(
        result, ((a, b, edits, distance(a, b) <= edits) for a, b, edits in cases)
    )


def test_long_line_with_one_word_replaced_is_near_duplicate(spark):
    words = make_sentence("paragraph", 80).split()
    texts = [
        " ".join([*words[:40], word, *words[40:]]) for word in ("yesterday", "now")
    ]
    result = dedup_lines(corpus_from_texts(spark, texts)).select(
        "doc_id", "text", "n_near_repeats"
    )
    assert_rows(result, [(0, texts[0], 0), (1, "", 1)])


def test_default_threshold_is_one_edit_per_twenty_characters(spark):
    # Synthetic random letters, with evenly spaced edits so that few segments stay intact.
    rng, texts, expected = random.Random(5), [], []
    for length in (59, 60, 79, 80, 119, 120, 159, 239, 300, 319, 479, 640, 1279, 5000):
        for n_replaced in (0, 1):
            for n_edits in (length // 20, length // 20 + 1):
                line = rng.choices("abcdefghijklmnopqrstuvwxyzé😀", k=length)
                edited = list(line)
                for n in reversed(range(n_edits)):
                    pos = (2 * n + 1) * length // (2 * n_edits + 2)
                    edited[pos : pos + n_replaced] = "#"
                expected.append((len(texts), int(n_edits <= length // 20)))
                texts.append("\n".join(rng.sample(["".join(line), "".join(edited)], 2)))
    assert_rows(
        dedup_lines(corpus_from_texts(spark, texts)).select("doc_id", "n_near_repeats"),
        expected,
    )


@pytest.mark.parametrize(
    ("tolerance", "block_lines"),
    [(EditTolerance(), 256), (EditTolerance(), 2), (EditTolerance(9, 7), 4)],
)
def test_finds_all_links_in_clusters_of_long_near_duplicates(
    spark, tolerance, block_lines
):
    # Synthetic random text, with and without spaces, with random edits applied.
    rng, lines = random.Random(block_lines), set()
    for alphabet in (
        "abcdefgh  ",
        "абвгд ",
        "漢字文，😀😁\U0010ffff",
        "\0\r\u2028$\\]^x",
    ):
        for length in (61, 80, 160, 255):
            original = "".join(rng.choices(alphabet, k=length))
            for _ in range(24):
                lines.add(
                    apply_random_edits(
                        original, rng.randint(0, length // 16), alphabet, rng
                    )
                )
    lines |= {
        apply_random_edits("so on " * 30, rng.randint(0, 9), "so n", rng)
        for _ in range(24)
    }
    lines, link_counts = sorted(lines), Counter()
    for a, b in combinations(lines, 2):
        if is_within(a, b, allowed_edits(a, b, tolerance)):
            link_counts.update((a, b))
    result = dedup_lines(corpus_from_texts(spark, lines), tolerance, block_lines)
    assert_rows(
        result.select("doc_id", "n_links"),
        enumerate(link_counts[line] for line in lines),
    )


def test_shuffle_records_are_bounded_for_long_near_duplicates(spark):
    words = make_sentence("copied", 60).split()
    near_duplicates = [
        " ".join([*words[: n % 60], str(n), *words[n % 60 :]]) for n in range(100)
    ]
    texts = [*near_duplicates, *(make_sentence(f"other {n}", 60) for n in range(500))]
    with per_stage(spark, "shuffleWriteRecords") as shuffle_records:
        result = collect_tuples(
            dedup_lines(corpus_from_texts(spark, texts)).select("n_links")
        )
    assert Counter(result) == {(99,): 100, (0,): 500}
    assert 0 < sum(shuffle_records) < sum(map(len, texts)) / 2


def test_unrelated_long_lines_shuffle_far_fewer_records_than_words(spark):
    texts = [make_sentence(f"unrelated {n}", 200) for n in range(300)]
    original_conf = spark.conf.getAll
    with per_stage(spark, "shuffleWriteRecords") as shuffle_records:
        assert_rows(
            dedup_lines(corpus_from_texts(spark, texts)).select("doc_id", "text"),
            enumerate(texts),
        )
    assert 0 < sum(shuffle_records) < 300 * 200 / 10
    assert spark.conf.getAll == original_conf


def test_counts_all_links_without_shuffling_every_pair(spark):
    texts = [f"{make_sentence('numbered', 16)} {n}" for n in range(600)]
    with per_stage(spark, "shuffleWriteRecords") as shuffle_records:
        result = collect_tuples(
            dedup_lines(corpus_from_texts(spark, texts)).select("text", "n_links")
        )
    assert Counter(result) == {(texts[0], 599): 1, ("", 599): 599}
    assert 0 < max(shuffle_records) < 600 * 599 / 2 / 5


@pytest.mark.parametrize("frequent_visits", [2**17, 3])
def test_matches_segments_at_maximum_shift(spark, monkeypatch, frequent_visits):
    monkeypatch.setattr(segment_visits, "_SAMPLED_ONE_IN", 2)
    monkeypatch.setattr(segment_visits, "_FREQUENT_VISITS", frequent_visits)
    # Synthetic random words, edited so that only the last few stay intact.
    rng, texts = random.Random(3), []
    for n_words in range(5, 60):
        for word_length in (13, 17):
            words = [
                "".join(rng.choices("abcdefghé", k=word_length)) for _ in range(n_words)
            ]
            n_edits = len(" ".join(words)) // 20
            edited_words = [
                f"{word[:5]}#{word[5:]}" for word in words[:n_edits]
            ] + words[n_edits:]
            texts.append("\n".join(map(" ".join, (words, edited_words))))
    result = dedup_lines(corpus_from_texts(spark, texts), turn_chars=1).select(
        "n_near_repeats", "n_links"
    )
    assert Counter(collect_tuples(result)) == {(1, 2): len(texts)}


def test_groups_near_duplicates_by_connected_component(spark):
    # Synthetic text produced by two rounds of random edits.
    rng, prefix, lines = random.Random(4), make_sentence("opening", 40), set()
    for _ in range(8):
        suffix = apply_random_edits("x" * 60, rng.randint(0, 30), "abcdef", rng)
        lines |= {
            prefix + apply_random_edits(suffix, rng.randint(0, 14), "gh", rng)
            for _ in range(12)
        }
    lines = sorted(lines)
    components = brute_force_components(
        lines, lambda a, b: is_within(a, b, allowed_edits(a, b, EditTolerance()))
    )
    canonical_ids = [lines.index(min(components[line])) for line in lines]
    result = dedup_lines(corpus_from_texts(spark, lines)).selectExpr(
        "doc_id", "inline(near_repeats)"
    )
    assert 1 < len(set(canonical_ids)) < len(lines) / 2
    assert_rows(
        result,
        (
            (doc_id, 0, canonical_id, 0)
            for doc_id, canonical_id in enumerate(canonical_ids)
            if canonical_id != doc_id
        ),
    )


def test_counts_each_link_once_within_and_across_batches(spark):
    # Synthetic random text with random edits, at the boundaries between length bands.
    rng, alphabet, lines = random.Random(1), "abcdeéж漢  ", set()
    for length in (63, 80, 101, 127, 160, 202):
        original = "".join(rng.choices(alphabet, k=length))
        for _ in range(30):
            lines.add(
                apply_random_edits(
                    original, rng.randint(0, length // 20), alphabet, rng
                )
            )
    lines, link_counts = sorted(lines), Counter()
    for a, b in combinations(lines, 2):
        if is_within(a, b, allowed_edits(a, b, EditTolerance())):
            link_counts.update((a, b))
    result = dedup_lines(corpus_from_texts(spark, lines), block_lines=8, turn_chars=1)
    assert_rows(
        result.select("doc_id", "n_links"),
        enumerate(link_counts[line] for line in lines),
    )


def test_checkpoints_do_not_retain_input_text(spark):
    # Use synthetic random letters so that the text barely compresses.
    rng = random.Random(2)
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=400))
        for _ in range(1000)
    ]
    texts = ["\n".join(lines[start : start + 10]) for start in range(0, len(lines), 10)]
    existing_entries = set(shared_dir.iterdir())
    retained_bytes = 0
    result = dedup_lines(corpus_from_texts(spark, texts))
    for entry in set(shared_dir.iterdir()) - existing_entries:
        # Spark may clean up an unused checkpoint at any time.
        with suppress(FileNotFoundError):
            retained_bytes += sum(file.stat().st_size for file in entry.rglob("part-*"))
    assert 0 < retained_bytes < sum(map(len, texts)) / 10
    assert_rows(result.select("doc_id", "text"), enumerate(texts))


def test_handles_edge_case_rows(spark):
    long_line = make_sentence("long", 30_000)
    docs = [
        *edge_case_docs(),
        (10, f"x{long_line[:-1]}\n\nFresh.", "web"),
        (11, make_sentence("no id", 25), "web"),
    ]
    expected_changes = {
        8: ("", 1, 1, 0, 0),
        10: ("\nFresh.", 2, 0, 1, 1),
        11: ("", 1, 1, 0, 0),
    }

    def get_expected_row(doc_id, text, _):
        n_lines = sum(bool(line.strip()) for line in (text or "").split("\n"))
        return (
            doc_id,
            "line",
            *expected_changes.get(doc_id, (text, n_lines, 0, 0, int(doc_id == 5))),
        )

    result = dedup_lines(with_colliding_columns(make_corpus(spark, docs)))
    assert_rows(
        result.select("doc_id", "line", "text", *COUNT_COLUMNS),
        (get_expected_row(*doc) for doc in docs),
    )
    assert_rows(result.selectExpr("doc_id", "inline(near_repeats)"), [(10, 0, 5, 0)])


def test_empty_input_returns_no_rows_and_invalid_tolerance_raises(spark):
    assert_rows(dedup_lines(make_corpus(spark, [])), [])
    with pytest.raises(ValueError, match="edits"):
        EditTolerance(max_edits=0)


def test_query_finds_all_links_and_removes_duplicates_on_sample(spark, sample_dir):
    docs = collect_tuples(run_sql("SELECT text FROM documents", sample_dir))
    pairs = combinations({line for (text,) in docs for line in text.split("\n")}, 2)
    expected_links = sum(
        is_within(a, b, allowed_edits(a, b, EditTolerance())) for a, b in pairs
    )
    result = collect_tuples(
        deduplicated_lines(spark, str(sample_dir)).select("text", "n_links")
    )
    assert sum(n_links for _, n_links in result) == 2 * expected_links
    lines = [line for text, _ in result for line in text.split("\n") if line]
    assert len(lines) == len(set(lines))
