import random
import struct
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from sitebeacon.llm.max_plus import find_best_path
from sitebeacon.llm.queries import PIECE_MODEL, get_tokenizer_path
from sitebeacon.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return get_tokenizer_path(PIECE_MODEL)


def encode_with_sentencepiece(
    texts: dict[int, str], model_file: str
) -> dict[int, tuple]:
    processor = SentencePieceProcessor(model_file=model_file)
    encoded = {doc_id: processor.encode(text) for doc_id, text in texts.items()}
    return {
        doc_id: (len(ids), ids, processor.decode(ids) == texts[doc_id])
        for doc_id, ids in encoded.items()
    }


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model with the given pieces, an unknown piece, and byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, 2),
        *((f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
        *((*p, 1) for p in scores.items()),
    ]
    serialized_pieces = [
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    ]
    return (
        b"".join(encode_field(1, piece) for piece in serialized_pieces)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, b"\x20\x00")
    )


def test_edge_case_token_ids_match_sentencepiece(spark, model_file):
    result = collect_by_id(
        encode_pieces(documents(spark, [*EDGE_CASE_ROWS, (9, "a ▁ mark")]), model_file)
    )
    assert result == encode_with_sentencepiece(
        EDGE_CASE_DOCUMENTS | {9: "a ▁ mark"}, model_file
    )
    assert [doc_id for doc_id, row in result.items() if not row[2]] == [9]


def test_token_ids_match_sentencepiece_across_chunk_boundaries(
    spark, model_file, no_broadcasts
):
    rng = random.Random(9)
    alphabets = [
        ["in", "ter", "nation", "al", "e", "s"],
        ["a", "b"],
        [" ", "  ", "\n", "the"],
        "漢字🙂é\t x",
        "=-",
        "a",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(20, 200)))
        for parts in alphabets
        for _ in range(25)
    ]
    # In a run of one repeated character, the final pieces depend on where the run starts.
    texts += [
        prefix + character * length
        for prefix in ("", "x")
        for character in " a=."
        for length in (63, 64, 333)
    ]
    encoded_df = encode_pieces(
        documents(spark, enumerate(texts)), model_file, chunk_chars=32
    )
    assert collect_by_id(encoded_df) == encode_with_sentencepiece(
        dict(enumerate(texts)), model_file
    )
    assert collect_by_id(decode_pieces(encoded_df, model_file)) == {
        doc_id: (text,) for doc_id, text in enumerate(texts)
    }


def test_unigram_model_yields_optimal_segmentation(spark, tmp_path):
    rng = random.Random(1)
    model_path = tmp_path / "unigram.model"
    pieces = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("ab▁", repeat=length)
    ]
    model_path.write_bytes(
        build_unigram_model(
            {piece: -rng.randint(64, 640) / 64 for piece in pieces if "▁▁" not in piece}
        )
    )
    texts = dict(
        enumerate(
            "".join(rng.choices("aaaabbbb é", k=rng.randint(1, 150))) for _ in range(80)
        )
    )
    processor = SentencePieceProcessor(model_file=str(model_path))
    encoded_df = encode_pieces(
        documents(spark, texts.items()), str(model_path), chunk_chars=8
    )
    for doc_id, (_, ids, round_trip) in collect_by_id(encoded_df).items():
        assert round_trip
        assert sum(map(processor.get_score, ids)) == sum(
            map(processor.get_score, processor.encode(texts[doc_id]))
        )


def test_decoding_handles_special_ids_and_nulls(spark, model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    id_lists = [
        [],
        [1, *processor.encode("two words"), 2],
        [processor.piece_to_id("<0xFF>"), 0],
    ]
    encoded_df = spark.createDataFrame(
        [*enumerate(id_lists), (None, None)], "doc_id long, ids array<int>"
    )
    expected = {doc_id: (processor.decode(ids),) for doc_id, ids in enumerate(id_lists)}
    assert collect_by_id(decode_pieces(encoded_df, model_file)) == expected | {
        None: ("",)
    }


def test_empty_input_returns_no_rows(spark, model_file):
    assert encode_pieces(documents(spark, []), model_file).count() == 0


@pytest.mark.parametrize("length", range(1, 8))
def test_best_path_matches_brute_force(length):
    rng = np.random.default_rng(length)
    sizes = [1, *rng.integers(1, 4, length - 1), 1]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def score_path(path):
        return sum(
            matrix[from_state, to_state]
            for matrix, from_state, to_state in zip(matrices, path, path[1:])
        )

    assert tuple(find_best_path(matrices)) == max(
        product(*map(range, sizes)), key=score_path
    )
