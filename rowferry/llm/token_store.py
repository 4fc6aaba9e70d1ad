"""Store a corpus as a token id stream that supports random access without decoding a block.

A store is a directory. Each file in `codes/` is a sequence of segments encoded with directly
addressable codes (DAC). The Parquet table `index/` has one row per segment: its `file`, `offset`,
`first_token` and `n_tokens`, and the `doc_ids` and `lengths` of its documents.

Each task attempt writes its own file, and only files listed in the index are read. The index is
written last, so a lost executor leaves at worst an orphaned file.
"""

from __future__ import annotations

import math
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from rowferry.llm.addressable_codes import Reader, encode
from rowferry.llm.expressions import integer_divide, text_or_empty
from rowferry.llm.frames import join_spread, checkpoint_and_cleanup
from rowferry.llm.ordering import with_running_total
from rowferry.session import get_parallelism, default_settings, get_shuffle_partitions
from rowferry.sources.task_files import Entry, map_entries, open_file_system
from rowferry.storage import Folder

_SEGMENT_SCHEMA = "part int, file string, offset long, n_tokens long, doc_ids array<long>, lengths array<long>"
_ID_LIST_TYPE = pa.list_(pa.uint32())
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_TEXT_BYTES_PER_FILE = 256 * 2**20
_WORD_CACHE_BYTES = 64 * 2**20
_LOOKUP_STRIPE = 2**20


@dataclass(frozen=True)
class Encoding:
    """Tokenization settings: a tokenizer's JSON `definition` and the `end_id` appended to a text.

    Set `by_word` only for a tokenizer that discards whitespace and never merges across it. It then
    runs once per distinct word rather than per occurrence, which is several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    def encoder(self) -> Callable[[pa.StringArray], pa.ListArray]:
        """Return a function that encodes texts as token ids, without appending `end_id`."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_texts(texts: pa.StringArray) -> pa.ListArray:
            ids, offsets = array("I"), array("i", [0])
            for text in texts.cast("binary").to_numpy(zero_copy_only=False):
                decoded = text.decode(errors="replace")
                ids.fromlist(tokenizer.encode(decoded, add_special_tokens=False).ids)
                offsets.append(len(ids))
            return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

        if not self.by_word:
            return encode_texts
        encode_by_word = _WordCache(encode_texts).encode
        sample = pa.array([" Two  words,\n\tthen more. "])
        if encode_by_word(sample) != encode_texts(sample):
            raise ValueError(
                "this tokenizer heeds white space, so it cannot be run by word"
            )
        return encode_by_word


class _WordCache:
    """Size-limited cache of token ids by word. Once full, new words are encoded once per call."""

    def __init__(self, encode_words: Callable[[pa.StringArray], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text by concatenating the token ids of its words."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(word_lists.offsets), token_ids.values
        )

    def _look_up(self, unique_words: pa.StringArray) -> pa.ListArray:
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= _WORD_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)


class TokenStore:
    """A directory of token ids on a file system shared by all executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(
        self, docs: DataFrame, encoding: Encoding, segment_bytes: int = 2**22
    ) -> None:
        """Tokenize `docs` and write them to a new store in ascending `doc_id` order.

        A segment holds whole documents with up to about `segment_bytes` of text, so a long text
        is never split. A null or empty text is stored as just the end id. Duplicate rows are kept,
        ties on `doc_id` are broken by text hash, and null ids sort last. Other columns are
        ignored, and empty input produces an empty store.
        """
        if self._folder.holds("index"):
            raise FileExistsError(self._folder.child("index"))
        codes_path = Folder(self._spark, self._folder.child("codes")).path
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_files = max(
            get_parallelism(self._spark), math.ceil(text_bytes / _TEXT_BYTES_PER_FILE)
        )
        sort_keys = (F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
        # Order among identical rows is irrelevant, so split large groups by source partition id.
        partitioned = texts.withColumn("origin", F.spark_partition_id())
        partitioned = partitioned.repartitionByRange(n_files, *sort_keys, "origin")
        sorted_texts = partitioned.drop("origin").sortWithinPartitions(*sort_keys)
        write_file = _make_file_writer(codes_path, encoding, segment_bytes)
        with default_settings(self._spark, _SMALL_ARROW_BATCH_CONF):
            segments = checkpoint_and_cleanup(
                sorted_texts.mapInArrow(write_file, _SEGMENT_SCHEMA)
            )
        index = with_running_total(
            segments, F.col("n_tokens"), F.col("part"), ["offset"]
        )
        index = index.withColumnRenamed("before", "first_token").drop("part", "total")
        index.write.parquet(self._folder.child("index"))

    def checksums(self) -> DataFrame:
        """Return `doc_id, start, n_tokens, ids_crc32` for every stored document.

        `start` is the document's token offset in the stream. The CRC is computed over its token
        ids as little-endian uint32.
        """
        return self._each_document("ids_crc32 long", zlib.crc32)

    def documents(self) -> DataFrame:
        """Return `doc_id, start, n_tokens, ids` for every stored document."""
        return self._each_document("ids array<long>", lambda ids: ids.astype(np.int64))

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return `position, token` for each row whose `position` lies within the stream.

        Each lookup takes a few small reads, regardless of segment size.
        """
        first = F.col("first_token")
        position = F.col("position")
        last = first + F.col("n_tokens") - 1
        stripes = F.sequence(
            integer_divide(first, _LOOKUP_STRIPE), integer_divide(last, _LOOKUP_STRIPE)
        )
        segments = (
            self._index()
            .drop("doc_ids", "lengths")
            .withColumn("stripe", F.explode(stripes))
        )
        requests = positions.select(
            "position", integer_divide(position, _LOOKUP_STRIPE).alias("stripe")
        )
        matched = join_spread(requests, segments, ["stripe"], "position")
        matched = matched.where(position.between(first, last)).sortWithinPartitions(
            position
        )
        codes_path = self._folder.child("codes")

        def read_tokens(rows: Iterable[Entry]) -> Iterator[Entry]:
            for row, reader in _iter_segment_readers(codes_path, rows):
                yield row | {"token": reader[row["position"] - row["first_token"]]}

        return map_entries(matched, read_tokens, "position long, token long")

    def _index(self) -> DataFrame:
        return self._spark.read.parquet(self._folder.child("index"))

    def _each_document(
        self, column_ddl: str, transform: Callable[[np.ndarray], object]
    ) -> DataFrame:
        schema = StructType.fromDDL(
            f"doc_id long, start long, n_tokens long, {column_ddl}"
        )
        arrow_schema = to_arrow_schema(schema)
        codes_path = self._folder.child("codes")

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
            for row, reader in _iter_segment_readers(codes_path, rows):
                ends = np.cumsum(row["lengths"])
                starts = row["first_token"] + ends - row["lengths"]
                values = [
                    transform(ids) for ids in np.split(reader.read_all(), ends[:-1])
                ]
                columns = [row["doc_ids"], starts, row["lengths"], values]
                yield pa.record_batch(columns, arrow_schema)

        segments = self._index().repartition(
            get_shuffle_partitions(self._spark), "first_token"
        )
        return segments.mapInArrow(read_partition, schema)


def _make_file_writer(
    codes_path: str, encoding: Encoding, segment_bytes: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a function that writes `doc_id, text` rows to one file and yields segment metadata."""
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def split_into_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            segment_ids = (sizes.cumsum() - sizes) // segment_bytes
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(segment_ids)) + 1, len(batch)]
            ):
                yield batch[start:end]

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        tokenize = encoding.encoder()
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.dac"
        file_system, folder = open_file_system(codes_path)
        with file_system.open_output_stream(f"{folder}/{file_name}") as file:
            for documents in split_into_segments(chain([first_batch], batches)):
                ids = tokenize(documents["text"])
                lengths = ids.value_lengths().to_numpy().astype(np.int64)
                stream = np.insert(
                    ids.flatten().to_numpy(), lengths.cumsum(), encoding.end_id
                )
                doc_ids = documents["doc_id"].to_pylist()
                row = (
                    partition_id,
                    file_name,
                    file.tell(),
                    len(stream),
                    doc_ids,
                    lengths + 1,
                )
                file.write(encode(stream))
                yield pa.record_batch([[value] for value in row], schema)
        # The worker outlives this task, and Arrow would hold the word cache's memory until it exits.
        del tokenize
        pa.default_memory_pool().release_unused()

    return write_partition


def _iter_segment_readers(
    codes_path: str, rows: Iterable[Entry]
) -> Iterator[tuple[Entry, Reader]]:
    """Yield each row with a reader for the segment at its `file` and `offset`."""
    file_system, folder = open_file_system(codes_path)
    for (file_name, offset), segment_rows in groupby(
        rows, itemgetter("file", "offset")
    ):
        with file_system.open_input_file(f"{folder}/{file_name}") as file:
            reader = Reader(file.read_at, offset)
            for row in segment_rows:
                yield row, reader
