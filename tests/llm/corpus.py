"""Small corpora for the tests. All texts in this folder are made up."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from types import ModuleType

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.frames import join_spread
from tests.support import make_df

Doc = tuple[int | None, str | None, str | None]

# Names that the operators use for working columns and for their results.
COLLIDING_COLUMNS = (
    "key document place size total before draw part range all shard slot position of target "
    "report kept clean_text n_words spans redacted_text matches hash hashes item items fingerprint "
    "group first line lines content n_lines score toxic pieces fetch entry day blocked start _salt"
).split()


def make_sentence(seed: object, n_words: int) -> str:
    """Return one sentence of invented words."""
    chance = random.Random(str(seed))
    letters = "aeioubdklmnprst"
    words = (
        "".join(chance.choices(letters, k=chance.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def edge_case_docs(long_words: int = 30_000) -> list[Doc]:
    """Return nulls in each column, blank and very long texts, ties and repeated rows."""
    repeated = (7, make_sentence("repeated", 30), "web")
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \n\t\r\x0b\x0c", None),
        (None, make_sentence("no id", 25), "web"),
        (None, None, None),
        (4, make_sentence("no source", 40), None),
        (5, make_sentence("long", long_words), "books"),
        (
            6,
            "Éclair ÉCLAIR naïve mot 日本語のテキスト。 😀😀 é İstanbul\r\nSecond line here.",
            "",
        ),
        repeated,
        repeated,
        (8, repeated[1], "books"),
        (9, make_sentence("same id", 20), "web"),
        (9, make_sentence("other text", 20), "web"),
        (-(2**63), "Two words", "web"),
        (2**63 - 1, "one", "web"),
    ]


def make_corpus(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build `doc_id, text, source`."""
    return make_df(spark, docs, "doc_id long, text string, source string")


def corpus_from_texts(spark: SparkSession, contents: Iterable[str | None]) -> DataFrame:
    """Build a corpus of one source, with ids from 0."""
    return make_corpus(
        spark, ((number, text, "web") for number, text in enumerate(contents))
    )


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    """Add columns named like the operators' own, and one with a dot in its name."""
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in [*COLLIDING_COLUMNS, "a.b"])
    )


def spy_on_salted_joins(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType
) -> list[int]:
    """Return a list that gets the number of rows which `module` shuffles into each salted join."""
    counts = []

    def counting(rows: DataFrame, *arguments: object, **options: object) -> DataFrame:
        counts.append(rows.count())
        return join_spread(rows, *arguments, **options)

    monkeypatch.setattr(module, "join_spread", counting)
    return counts


def split_words(text: str | None) -> list[str]:
    """Split at ASCII white space."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components[T: Hashable](
    items: Sequence[T], linked: Callable[[T, T], bool]
) -> dict[T, set[T]]:
    """Map each of the distinct items to all that it reaches, by trying every pair."""
    groups = {item: {item} for item in items}
    for a, b in combinations(list(groups), 2):
        if groups[a] is not groups[b] and linked(a, b):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups
