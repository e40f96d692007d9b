"""Store token ids as length-delimited binary records, with a separate offset index for random access.

Records use little-endian TFRecord framing, but with zlib's CRC-32:

    length uint64 | masked checksum of the length uint32 | payload | masked checksum of the payload uint32

The payload is the document id as int64, the bytes per token id as uint8, and the token ids. A store is a folder with
the record files in `records`, whose names sort in document order, and a Parquet table `index`. Each task attempt
writes its own files, and only those referenced by the index belong to the store. Spark commits the index last, so a
lost executor can at worst leave orphaned files.
"""

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitebeacon.llm.corpus import select_unique_texts
from sitebeacon.llm.memo_encoder import MEMO_BATCH_BYTES, CachingEncoder
from sitebeacon.llm.steps import StepStore
from sitebeacon.llm.tasks import (
    BATCH_BYTES,
    Columns,
    rows_to_columns,
    map_partitions,
    iter_rows,
)
from sitebeacon.operators.skew import skew_aware_join, get_parallelism
from sitebeacon.sources.files import Files

_HEADER = struct.Struct("<QI")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEAD = struct.Struct("<qB")
_MASK_DELTA = 0xA282EAD8
_WHITESPACE_TEST_TEXT = "It's  3 o'clock,\n\tsaid Élodie . "
_PARTING_WORD, _WORDS_PER_TEXT = "^", 128


class CorruptRecord(ValueError):
    """Raised when a record fails length or checksum validation."""


def masked_checksum(data: bytes) -> int:
    """Return the rotated and offset CRC-32, since a plain checksum is weak on data that embeds checksums."""
    checksum = zlib.crc32(data)
    return ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF


def frame_record(payload: bytes) -> bytes:
    """Wrap `payload` with its length header and checksums."""
    header = _HEADER.pack(
        len(payload), masked_checksum(len(payload).to_bytes(8, "little"))
    )
    return header + payload + _CHECKSUM.pack(masked_checksum(payload))


def unframe_record(record: bytes) -> bytes:
    """Return the payload of a complete record. Raises `CorruptRecord` on a length or checksum mismatch."""
    payload = record[_HEADER.size : -_CHECKSUM.size]
    if frame_record(payload) != record:
        raise CorruptRecord(
            f"A record of {len(record)} bytes does not match its length or its checksums."
        )
    return payload


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    file_bytes: int = 2**28,
) -> None:
    """Encode every text without special tokens, append `end_id`, and write a new store in ascending `doc_id` order.

    `tokenizer_file` is a `tokenizers` JSON file and is only read on the driver. `folder` must be accessible from all
    executors through both Spark and PyArrow; `FileExistsError` is raised if it already contains a store. The writer
    rolls over to a new record file once the current one reaches `file_bytes`.

    A null or empty text is encoded as just `end_id`. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the maximum text. Other columns are ignored; empty input produces an empty store.
    """
    spark = docs.sparkSession
    files = Files(docs.sparkSession, folder)
    if "index" in files.names(folder):
        raise FileExistsError(f"{folder} holds a store already.")
    encoder = spark.sparkContext.broadcast(
        _PayloadEncoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    )
    records_folder = files.qualified(f"{folder}/records")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        with _RecordWriter(records_folder, file_bytes) as writer:
            for batch in batches:
                yield rows_to_columns(
                    writer.write(*document)
                    for document in encoder.value.payloads(batch)
                )

    sorted_docs = (
        select_unique_texts(docs)
        .repartitionByRange(get_parallelism(spark), "doc_id")
        .sortWithinPartitions("doc_id")
    )
    schema = "doc_id long, file string, offset long, size long, n_tokens long, part int, start long"
    with StepStore() as steps:
        entries = steps.store(
            map_partitions(sorted_docs, write_partition, schema, MEMO_BATCH_BYTES)
        )
        # This unpartitioned window only processes one row per non-empty partition.
        preceding_tokens = F.sum("tokens").over(Window.orderBy("part")) - F.col(
            "tokens"
        )
        partition_offsets = (
            entries.groupBy("part")
            .agg(F.sum("n_tokens").alias("tokens"))
            .select("part", preceding_tokens.alias("earlier"))
        )
        index = skew_aware_join(entries, partition_offsets, ["part"]).withColumn(
            "start", F.expr("earlier + start")
        )
        index.drop("part", "earlier").write.parquet(f"{folder}/index")


def read_token_records(
    spark: SparkSession, folder: str, *, shuffle_seed: int | None = None
) -> DataFrame:
    """Read a store's records in `doc_id` order, or in a random order determined by `shuffle_seed`.

    Returns `doc_id`, `start` (the token offset within the store), `n_tokens` and `ids` as little-endian unsigned
    32-bit integers. Only the index is sorted: each task fetches its records by offset and validates them.
    """
    sort_keys = (
        ["doc_id"]
        if shuffle_seed is None
        else [F.xxhash64(F.lit(shuffle_seed), "doc_id"), "doc_id"]
    )
    index = spark.read.parquet(f"{folder}/index").select(
        "file", "offset", "size", "doc_id", "start"
    )
    sorted_index = index.repartitionByRange(
        get_parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    fetch = partial(_fetch_records, Files(spark, folder).qualified(f"{folder}/records"))
    return map_partitions(
        sorted_index, fetch, "doc_id long, start long, n_tokens long, ids binary"
    )


class _PayloadEncoder:
    """Encodes texts as record payloads. Each worker builds the tokenizer once and caches it for the whole job."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer_json = tokenizer_json
        self._end_id = end_id

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> CachingEncoder:
        return CachingEncoder(
            self._encode_words if self._encodes_word_by_word else self._encode
        )

    @cached_property
    def _id_type(self) -> np.dtype:
        return np.dtype(
            "<u2"
            if max(self._end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )

    @cached_property
    def _encodes_word_by_word(self) -> bool:
        """Whether the tokenizer discards whitespace, so that words can be encoded independently."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        text_ids, *ids_per_word = self._encode(
            [_WHITESPACE_TEST_TEXT, *_WHITESPACE_TEST_TEXT.split()]
        )
        return text_ids == sum(ids_per_word, []) and all(
            token.content.split() == [token.content] for token in added_tokens
        )

    def payloads(self, batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
        """Yield `(doc_id, n_tokens, payload)` for each document."""
        texts = batch["text"]
        segments = pc.ascii_split_whitespace(
            texts, max_splits=None if self._encodes_word_by_word else 0
        )
        encoded = self._memo(segments)
        ids = encoded.values.to_numpy().astype(self._id_type)
        end_bytes = np.array(self._end_id, self._id_type).tobytes()
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(encoded.offsets.to_pylist())
        ):
            yield doc_id, end - start + 1, _PAYLOAD_HEAD.pack(
                doc_id, ids.itemsize
            ) + ids[start:end].tobytes() + end_bytes

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words in separator-joined groups, which is about twice as fast as encoding them individually.

        Falls back to individual encoding when the split is ambiguous, e.g. when a word contains the separator token.
        """
        (separator_ids,), encoded = self._encode([_PARTING_WORD]), []
        groups = [
            words[start : start + _WORDS_PER_TEXT]
            for start in range(0, len(words), _WORDS_PER_TEXT)
        ]
        for group, ids in zip(
            groups, self._encode([f" {_PARTING_WORD} ".join(group) for group in groups])
        ):
            bounds = [
                -1,
                *(
                    position
                    for position, token in enumerate(ids)
                    if token in separator_ids
                ),
                len(ids),
            ]
            can_split = len(separator_ids) == 1 and len(bounds) == len(group) + 1
            encoded += (
                [ids[start + 1 : end] for start, end in pairwise(bounds)]
                if can_split
                else self._encode(group)
            )
        return encoded

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _RecordWriter:
    """Writes the record files for a single task attempt."""

    def __init__(self, folder: str, file_bytes: int):
        self._system, self._folder = _resolve_filesystem(folder)
        self._file_bytes = file_bytes
        self._part = TaskContext.get().partitionId()
        self._attempt = uuid.uuid4().hex
        self._stream = None
        self._name = None
        self._files = 0
        self._tokens = 0

    def __enter__(self) -> "_RecordWriter":
        self._system.create_dir(self._folder)
        return self

    def __exit__(self, *_) -> None:
        self._close_file()

    def write(self, doc_id: int, n_tokens: int, payload: bytes) -> tuple:
        """Append a record and return its index entry, with `start` relative to this partition."""
        if self._stream is None:
            self._name = (
                f"part-{self._part:07d}-{self._files:05d}-{self._attempt}.records"
            )
            self._stream = self._system.open_output_stream(
                f"{self._folder}/{self._name}", buffer_size=BATCH_BYTES
            )
            self._files += 1
        record = frame_record(payload)
        entry = (
            doc_id,
            self._name,
            self._stream.tell(),
            len(record),
            n_tokens,
            self._part,
            self._tokens,
        )
        self._stream.write(record)
        self._tokens += n_tokens
        if self._stream.tell() >= self._file_bytes:
            self._close_file()
        return entry

    def _close_file(self) -> None:
        if self._stream is not None:
            self._stream.close()
            self._stream = None


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe=":/@"))


def _fetch_records(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    fs, path = _resolve_filesystem(folder)
    rows, buffered_bytes = [], 0
    for name, entries in groupby(
        (entry for batch in batches for entry in iter_rows(batch)), key=itemgetter(0)
    ):
        with fs.open_input_file(f"{path}/{name}") as file:
            for _, offset, size, expected_id, start in entries:
                payload = unframe_record(file.read_at(size, offset))
                doc_id, bytes_per_id = _PAYLOAD_HEAD.unpack_from(payload)
                if doc_id != expected_id:
                    raise CorruptRecord(
                        f"{name} holds document {doc_id} where the index expects {expected_id}."
                    )
                ids = np.frombuffer(
                    payload, f"<u{bytes_per_id}", offset=_PAYLOAD_HEAD.size
                )
                rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                buffered_bytes += size
                if buffered_bytes >= BATCH_BYTES:
                    yield rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
    yield rows_to_columns(rows)
