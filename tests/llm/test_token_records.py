import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from sitebeacon.llm.queries import (
    WORD_TOKENIZER,
    token_record_checksums,
    get_tokenizer_path,
)
from sitebeacon.llm.token_records import (
    CorruptRecord,
    frame_record,
    read_token_records,
    unframe_record,
    write_token_records,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, EDGE_CASE_ROWS, documents
from tests.support import collect_sorted

EDGE_CASE_TEXTS = {
    30: "  It's <|endoftext|> ΟΔΟΣ a ́b c\x1cd 's\n\n",
    31: "x" * 3000,
    32: "2^3 ^ x^",
}


def encode_individually(
    texts: dict[int, str], tokenizer_name: str, end_id: int = 1
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    rows = []
    token_offset = 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        rows.append((doc_id, token_offset, len(ids), np.array(ids, "<u4").tobytes()))
        token_offset += len(ids)
    return rows


@pytest.fixture
def store(spark, tmp_path):
    docs_df = documents(
        spark,
        [(doc_id, f"text number {doc_id} " * (doc_id % 7)) for doc_id in range(60)],
    )
    write_token_records(
        docs_df,
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
        file_bytes=300,
    )
    return tmp_path


@pytest.mark.parametrize(
    "name, end_id", [(WORD_TOKENIZER, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_round_trip_matches_tokenizer_output(spark, tmp_path, name, end_id):
    store_dir = str(tmp_path / "a store")
    write_token_records(
        documents(spark, [*EDGE_CASE_ROWS, *EDGE_CASE_TEXTS.items()]),
        store_dir,
        get_tokenizer_path(name),
        end_id=end_id,
    )
    assert collect_sorted(read_token_records(spark, store_dir)) == encode_individually(
        EDGE_CASE_DOCUMENTS | EDGE_CASE_TEXTS, name, end_id
    )


def test_record_files_are_ordered_and_readable_without_index(store):
    files = sorted((store / "records").iterdir())
    content = b"".join(file.read_bytes() for file in files)
    doc_ids = []
    while content:
        size = struct.unpack_from("<Q", content)[0] + 16
        doc_ids.append(struct.unpack_from("<q", unframe_record(content[:size]))[0])
        content = content[size:]
    assert len(files) > 4
    assert doc_ids == list(range(60))


def test_shuffled_reads_are_deterministic_per_seed_and_skip_orphan_files(spark, store):
    # Simulate a partial file left by a task that failed mid-write.
    (store / "records" / "part-0000000-00000-lost.records").write_bytes(b"half a rec")
    unshuffled_rows, shuffled_rows, same_seed_rows, other_seed_rows = (
        read_token_records(spark, str(store), shuffle_seed=seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert sorted(shuffled_rows) == sorted(other_seed_rows) == unshuffled_rows
    assert unshuffled_rows != shuffled_rows == same_seed_rows != other_seed_rows


def test_store_rejects_overwrite_and_detects_corruption(spark, store):
    with pytest.raises(FileExistsError):
        write_token_records(
            documents(spark, []),
            str(store),
            get_tokenizer_path(WORD_TOKENIZER),
            end_id=1,
        )
    # Truncate a record file to simulate corruption.
    file = min((store / "records").iterdir())
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_token_records(spark, str(store)).collect()


def test_detects_bit_flip_in_any_byte():
    record = frame_record(b"payload")
    for offset in range(len(record)):
        with pytest.raises(CorruptRecord):
            unframe_record(
                record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
            )


def test_empty_input_creates_empty_store(spark, tmp_path):
    write_token_records(
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    assert read_token_records(spark, str(tmp_path)).count() == 0


def test_sample_document_checksums_match_reference(spark, tiny_tables):
    table = pq.read_table(f"{tiny_tables}/documents.parquet").to_pydict()
    expected = encode_individually(
        dict(zip(table["doc_id"], table["text"])), WORD_TOKENIZER
    )
    assert collect_sorted(token_record_checksums(spark, tiny_tables)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
