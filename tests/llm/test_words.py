import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sitebeacon.llm.arrays import SpanHasher
from sitebeacon.llm.memo_encoder import CachingEncoder
from sitebeacon.llm.words import hash_terms, tokenize_letters, tokenize_whitespace


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c \x00", max_size=12), max_size=5))
def test_tokenize_whitespace_matches_bytes_split(texts):
    tokens = tokenize_whitespace(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = [
        tokens.symbols[start:end].tobytes()
        for start, end in zip(tokens.starts, tokens.ends)
    ]
    assert actual == [token for text in texts for token in text.encode().split()]
    assert tokens.counts.tolist() == [len(text.encode().split()) for text in texts]


def test_tokenize_letters_ignores_case_and_keeps_combining_marks():
    tokens = tokenize_letters(["Él dit: CAFÉ 42x", "", "️ नमस्ते"])
    assert tokens.counts.tolist() == [4, 0, 1]
    assert (
        tokens.hashes.tolist()
        == hash_terms(["él", "dit", "café", "x", "नमस्ते"]).tolist()
    )
    assert (
        tokenize_letters(["42x"], numbers=True).hashes.tolist()
        == hash_terms(["42", "x"]).tolist()
    )


def test_span_hasher_avoids_polynomial_hash_collision():
    thue_morse = np.array([i.bit_count() % 2 for i in range(2048)], np.uint8)
    starts = np.array([0, 2048])
    first_hash, second_hash = SpanHasher(np.concatenate([thue_morse, 1 - thue_morse]))(
        starts, starts + 2048
    )
    assert first_hash != second_hash


def test_caching_encoder_encodes_all_units_when_cache_is_full(monkeypatch):
    monkeypatch.setattr("sitebeacon.llm.memo_encoder.MEMO_BYTES", 60)
    cache_misses = []

    def encode(units):
        cache_misses.extend(units)
        return [list(unit.encode()) for unit in units]

    encoder = CachingEncoder(encode)
    for batch in (
        [["a", "b", "a"], []],
        [["b", "a long unit that does not fit", ""]],
        [["a"]],
    ):
        assert encoder(pa.array(batch)).to_pylist() == [
            list("".join(units).encode()) for units in batch
        ]
    assert cache_misses.count("a") == cache_misses.count("b") == 1
