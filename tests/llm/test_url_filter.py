"""Test blocklist intervals and decisions with fixed cases and a reference. Hosts are synthetic."""

import random
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from rowferry.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    evaluate_blocklist,
    build_validity_intervals,
)
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_rows, at_minute, make_df

MINUTES_PER_DAY = 24 * 60


def changes(spark, rows):
    schema = "entry string, action string, category string, effective_at timestamp_ntz"
    return make_df(spark, rows, schema)


def make_captures(spark, rows):
    return make_df(spark, rows, "page_id long, url string, fetched_at timestamp_ntz")


def test_builds_validity_intervals_across_days(spark):
    change_log = [
        ("A.example.", "block", "spam", at_minute(0)),
        ("a.example", "block", "spam", at_minute(0)),
        ("https://a.example/", "allow", "reviewed", at_minute(5)),
        ("a.example", "remove", None, at_minute(3 * MINUTES_PER_DAY)),
        ("a.example", "remove", None, at_minute(9 * MINUTES_PER_DAY)),
        ("a.example", "block", None, at_minute(9 * MINUTES_PER_DAY)),
        ("never.example", "remove", None, at_minute(1)),
        (None, "block", "spam", at_minute(0)),
        ("", "block", "spam", at_minute(0)),
        ("a.example", "block", "spam", None),
        ("a.example", None, "spam", at_minute(1)),
        ("a.example", "ponder", "spam", at_minute(2)),
    ]
    expected = [
        ("a.example", "block", "spam", at_minute(0), at_minute(5)),
        (
            "a.example",
            "allow",
            "reviewed",
            at_minute(5),
            at_minute(3 * MINUTES_PER_DAY),
        ),
        ("a.example", "block", None, at_minute(9 * MINUTES_PER_DAY), None),
    ]
    assert_rows(build_validity_intervals(changes(spark, change_log)), expected)


def test_handles_interval_boundaries_url_variants_and_invalid_rows(spark):
    change_log = [
        ("bad.example", "block", "spam", at_minute(10)),
        ("bad.example", "remove", None, at_minute(20)),
        ("bad.example/press", "allow", "reviewed", at_minute(0)),
    ]
    duplicate = (5, "HTTP://user:pw@WWW.Bad.Example.:8080/x?q#f", at_minute(15), True)
    cases = [
        (1, "https://bad.example/", at_minute(9.999), False),
        (2, "https://bad.example/", at_minute(10), True),
        (3, "https://bad.example/", at_minute(20), False),
        (4, "https://notbad.example/?to=a@bad.example", at_minute(15), False),
        duplicate,
        duplicate,
        (6, "bad.example/press/2024", at_minute(15), False),
        (6, "bad.example/pressure", at_minute(15), True),
        (
            None,
            "//" + "a." * 20_000 + "bad.example" + "/b" * 20_000,
            at_minute(15),
            True,
        ),
        (7, "https://bad.example/", None, False),
        (8, None, at_minute(15), False),
        (9, "", at_minute(15), False),
        (None, None, None, False),
    ]
    captures_df = with_colliding_columns(
        make_captures(spark, [case[:3] for case in cases])
    )
    evaluated_df = evaluate_blocklist(captures_df, changes(spark, change_log))
    assert_rows(evaluated_df.select("page_id", "url", "fetched_at", "blocked"), cases)
    allowed_df = drop_blocked(captures_df, changes(spark, change_log))
    assert allowed_df.columns == captures_df.columns
    expected = ((*case[:3], "fetch") for case in cases if not case[3])
    assert_rows(allowed_df.select("page_id", "url", "fetched_at", "fetch"), expected)


def test_blocklist_decisions_match_reference_implementation(spark):
    rng = random.Random(0)
    hosts = [
        "example",
        "hot.example",
        "hot.example",
        "a.hot.example",
        "cold.example",
        "x.test",
    ]

    def random_address():
        return rng.choice(hosts) + rng.choice(["", "", "/a", "/a/b", "/ab"])

    def random_timestamp():
        return at_minute(rng.randrange(40) * MINUTES_PER_DAY / 4)

    change_log = [
        (random_address(), rng.choice(ACTIONS), "any", random_timestamp())
        for _ in range(120)
    ]
    captures = [
        (i, f"https://{random_address()}", random_timestamp()) for i in range(600)
    ]

    def get_expected_decision(url, fetched_at):
        host, path = urlsplit(url)[1:3]
        history = sorted(
            change_log, key=lambda change: (change[3], ACTIONS.index(change[1]))
        )
        state = {
            entry: (action, since)
            for entry, action, _, since in history
            if since <= fetched_at
        }
        matching_rules = []
        for entry, (action, since) in state.items():
            rule_host, rule_path = urlsplit(f"//{entry}")[1:3]
            is_match = f".{host}".endswith(f".{rule_host}") and f"{path}/".startswith(
                f"{rule_path}/"
            )
            if is_match and action != "remove":
                matching_rules.append(
                    (
                        len(rule_host),
                        len(rule_path),
                        action == "block",
                        entry,
                        "any",
                        since,
                    )
                )
        return max(matching_rules)[2:] if matching_rules else (False, None, None, None)

    evaluated_df = evaluate_blocklist(
        make_captures(spark, captures), changes(spark, change_log)
    )
    assert_rows(
        evaluated_df,
        ((*capture, *get_expected_decision(*capture[1:])) for capture in captures),
    )


def test_frequently_changing_entry_avoids_quadratic_join(spark):
    seconds_df = spark.range(80_000)
    timestamp = F.timestamp_add(
        "SECOND", "id", F.lit("2024-04-01").cast("timestamp_ntz")
    )
    changes_df = seconds_df.select(
        F.lit("hot.example").alias("entry"),
        F.lit(list(ACTIONS))[F.col("id") % 3].alias("action"),
        F.lit("any").alias("category"),
        timestamp.alias("effective_at"),
    )
    captures_df = seconds_df.select(
        F.col("id").alias("page_id"),
        F.format_string("https://hot.example/%d", "id").alias("url"),
        timestamp.alias("fetched_at"),
    )
    counts_df = (
        evaluate_blocklist(captures_df, changes_df)
        .groupBy(F.col("page_id") % 3, "blocked", "entry")
        .count()
    )
    expected_matches = [
        (1, False, "hot.example", 26_667),
        (2, True, "hot.example", 26_666),
    ]
    assert_rows(counts_df, [(0, False, None, 26_667), *expected_matches])


def test_supports_date_typed_effective_at(spark):
    change_log = [
        ("a.example", "block", "spam", at_minute(MINUTES_PER_DAY)),
        ("a.example", "remove", None, at_minute(2 * MINUTES_PER_DAY)),
    ]
    changes_df = changes(spark, change_log).withColumn(
        "effective_at", F.to_date("effective_at")
    )
    blocked_by_minute = {
        MINUTES_PER_DAY - 1: False,
        MINUTES_PER_DAY: True,
        2 * MINUTES_PER_DAY - 1: True,
        2 * MINUTES_PER_DAY: False,
    }
    captures_df = make_captures(
        spark,
        [
            (minute, "http://a.example", at_minute(minute))
            for minute in blocked_by_minute
        ],
    )
    assert_rows(
        evaluate_blocklist(captures_df, changes_df).select("page_id", "blocked"),
        blocked_by_minute.items(),
    )


def test_empty_tables(spark):
    change_log = [("a.example", "block", "spam", at_minute(0))]
    capture = (1, "http://a.example", at_minute(1))
    assert_rows(
        evaluate_blocklist(make_captures(spark, []), changes(spark, change_log)), []
    )
    unmatched_df = evaluate_blocklist(
        make_captures(spark, [capture]), changes(spark, [])
    )
    assert_rows(unmatched_df, [(*capture, False, None, None, None)])
    assert_rows(drop_blocked(make_captures(spark, []), changes(spark, change_log)), [])
    assert_rows(
        drop_blocked(make_captures(spark, [capture]), changes(spark, [])), [capture]
    )
