"""Round-trip tests for the codec and token store, checked against full-text tokenization."""

import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowferry.llm.addressable_codes import Reader, encode
from rowferry.llm.queries import TOKENIZER_FILE, token_checksums
from rowferry.llm.token_store import Encoding, TokenStore
from tests.llm.corpus import (
    make_corpus,
    edge_case_docs,
    make_sentence,
    corpus_from_texts,
    with_colliding_columns,
)
from tests.support import assert_rows, make_df, run_sql, collect_tuples


def definition(filename=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def expected_token_ids(texts, filename=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_str(definition(filename))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize("n_symbols", [0, 1, 256, 257, 513, 70_000])
def test_random_access_reads_bounded_number_of_bytes(n_symbols):
    rng = np.random.default_rng(n_symbols)
    zipf_samples = rng.zipf(1.3, 3 * n_symbols) % max(n_symbols, 1)
    values = rng.permutation(np.concatenate([np.arange(n_symbols), zipf_samples])) * 3
    buffer = b"ahead" + encode(values) + b"behind"
    read_sizes = []

    def read_at(n_bytes, offset):
        read_sizes.append(n_bytes)
        return buffer[offset : offset + n_bytes]

    reader = Reader(read_at, start=len(b"ahead"))
    assert reader.read_all().tolist() == values.tolist()
    for index in range(len(values) - 1, -1, -1 - len(values) // 5000):
        read_sizes.clear()
        assert reader[index] == values[index]
        assert sum(read_sizes) <= 150
    with pytest.raises(IndexError):
        reader[len(reader)]


def test_frequent_ids_encode_to_about_one_byte():
    assert len(encode(np.array([49_000] * 99_000 + list(range(1000))))) < 1.2 * 100_000


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    fragments = [
        *" \t\n\x0b\x1c\x85  ́'ΣİßE7.😀\0",
        "'s",
        "'LL",
        "ΟΔΟΣ",
        "<|endoftext|>",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    encoder = Encoding(definition(), 1, by_word=True).encoder()
    assert [
        [*ids, 1] for ids in encoder(pa.array(texts)).to_pylist()
    ] == expected_token_ids(texts)
    with pytest.raises(ValueError, match="white space"):
        Encoding(definition("byte_bpe_50k.json"), 1, by_word=True).encoder()


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_order_with_random_token_access(
    spark, tmp_path, name, by_word
):
    docs = edge_case_docs() + [
        (100 - n, make_sentence(n, n), "web") for n in range(1, 60)
    ]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        with_colliding_columns(make_corpus(spark, docs)),
        Encoding(definition(name), 1, by_word),
        500,
    )
    # Simulate a partial segment file left by a failed task.
    (tmp_path / "codes" / "tokens-000000-lost.dac").write_bytes(b"half a segm")

    stored_rows = collect_tuples(store.documents().orderBy("start"))
    assert [row[0] for row in stored_rows] == sorted(
        (d[0] for d in docs), key=lambda i: (i is None, i)
    )
    expected = zip(
        (doc[0] for doc in docs),
        expected_token_ids((doc[1] for doc in docs), name),
        strict=True,
    )
    assert sorted(map(repr, ((row[0], row[3]) for row in stored_rows))) == sorted(
        map(repr, expected)
    )
    assert [row[1] + row[2] for row in stored_rows] == list(
        accumulate(len(row[3]) for row in stored_rows)
    )

    tokens = [token for row in stored_rows for token in row[3]]
    valid_positions = [*range(0, len(tokens), 97), 0, len(tokens) - 1]
    positions_df = make_df(
        spark,
        [(p,) for p in (*valid_positions, -1, len(tokens), None)],
        "position long",
    )
    assert_rows(
        store.tokens_at(positions_df),
        ((position, tokens[position]) for position in valid_positions),
    )


def test_duplicate_rows_are_distributed_across_tasks(spark, tmp_path):
    docs = spark.range(0, 4000, 1, 8).selectExpr("7 AS doc_id", "'one copy' AS text")
    store = TokenStore(spark, str(tmp_path))
    store.write(docs, Encoding(definition(), 1, by_word=True))
    assert len(list(tmp_path.glob("codes/*.dac"))) >= 3
    tokens_per_doc = len(*expected_token_ids(["one copy"]))
    assert_rows(
        store.checksums().select("start"), ((n * tokens_per_doc,) for n in range(4000))
    )


def test_empty_input_creates_empty_store_and_overwrite_raises(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_corpus(spark, []), Encoding(definition(), 1))
    assert_rows(store.checksums(), [])
    with pytest.raises(FileExistsError):
        store.write(corpus_from_texts(spark, ["more"]), Encoding(definition(), 1))


def test_query_matches_reference_tokenizer_on_sample(spark, sample_dir):
    docs = collect_tuples(
        run_sql("SELECT doc_id, text FROM documents ORDER BY doc_id", sample_dir)
    )
    encoded = expected_token_ids(text for _, text in docs)
    start_offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for (doc_id, _), ids, start in zip(docs, encoded, start_offsets, strict=False)
    ]
    assert_rows(token_checksums(spark, str(sample_dir)), expected)
