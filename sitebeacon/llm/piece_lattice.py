"""Lattice representation of a SentencePiece model that allows splitting text at any position.

The state at a chunk boundary is the piece that spans it, if any. The chunk between two boundaries has a weight for
each pair of states. For a unigram model, this is the score of its best segmentation. A BPE model does not maximise a
score, but a sequence of pieces is a valid encoding if and only if every adjacent pair encodes to itself (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). BPE weights are therefore 0 if encoding the chunk in isolation
preserves both boundary pieces, and -inf otherwise, which leaves the library's own encoding as the only path.
"""

import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from sitebeacon.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    to_bytes_and_offsets,
    to_list_array,
)
from sitebeacon.llm.memo_encoder import CachingEncoder

SPACE = "▁"

# Normalizer spec that disables the character map, dummy prefix and whitespace collapsing. Appending it to a serialized
# model overrides those fields, because protobuf merges repeated occurrences of a message.
_NO_NORMALISATION = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"

Span = tuple[int, int]
"""Start and end character offsets of a piece. An empty span marks the start or end of a document."""


class PieceLattice:
    """A unigram or BPE model with byte fallback. Pickled as the model file's bytes and loaded lazily."""

    def __init__(self, model_proto: bytes):
        self._model = model_proto

    def __reduce__(self):
        return PieceLattice, (self._model,)

    @classmethod
    def load(cls, model_file: str) -> "PieceLattice":
        """Load a model file. Raise ValueError if it lacks byte fallback, which is needed to round-trip any text."""
        lattice = cls(Path(model_file).read_bytes())
        if not lattice._processor.is_byte(lattice._processor.piece_to_id("<0x00>")):
            raise ValueError(f"{model_file} has no byte fallback.")
        return lattice

    def normalise(self, text: str) -> str:
        """Apply the model's normalisation, which includes replacing spaces with the space marker."""
        return self._processor.normalize(text)

    def encode(self, normalised_texts: Sequence[str]) -> pa.ListArray:
        """Encode normalised texts, or substrings aligned to piece boundaries, as token ids."""
        data, text_offsets = to_bytes_and_offsets(
            pa.array(normalised_texts, pa.string())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._breaks_before_spaces:
            first, second, third = SPACE.encode()
            is_boundary[:-3] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[3:] &= ~is_boundary[:-3]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return self._memo(
            to_list_array(
                np.searchsorted(offsets, text_offsets), to_binary_array(offsets, data)
            )
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode lists of token ids. A null list decodes to an empty string; invalid UTF-8 becomes U+FFFD."""
        data, offsets = to_bytes_and_offsets(self._surfaces.take(ids.flatten()))
        texts = to_binary_array(
            offsets[counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
            data,
        )
        dummy_prefix = b" " if self.normalise("a") != "a" else b""
        return [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in texts.to_pylist()
        ]

    @cached_property
    def longest_piece(self) -> int:
        """Maximum piece length in characters, which is also the context a chunk needs on each side."""
        return max(map(len, self._scores))

    def states(self, text: str, boundary: int) -> list[Span]:
        """Return the spans of candidate pieces covering `text[boundary]`, or one empty span at either end of `text`."""
        if boundary in (0, len(text)):
            return [(boundary, boundary)]
        return [
            (start, end)
            for start in range(max(boundary + 1 - self.longest_piece, 0), boundary + 1)
            for end in range(
                boundary + 1, min(start + self.longest_piece, len(text)) + 1
            )
            if end - start == 1 or text[start:end] in self._scores
        ]

    def transfer_matrix(self, text: str, start: int, end: int) -> np.ndarray:
        """Compute the chunk's weight for each pair of states at `start` and `end`, up to an additive constant.

        Every path passes through any position that no piece can span. The text between the first and last such
        positions contributes equally to all entries, so it is skipped.
        """
        entries = self.states(text, start)
        exits = self.states(text, end)
        interior = range(
            max(last for _, last in entries), min(first for first, _ in exits) + 1
        )
        first_break = next((pos for pos in interior if self._is_break(text, pos)), None)
        if first_break is None:
            return np.array(
                [
                    [self._weight(text, entry_span, exit_span) for exit_span in exits]
                    for entry_span in entries
                ]
            )
        last_break = next(
            pos for pos in reversed(interior) if self._is_break(text, pos)
        )
        prefix_weights = [
            self._weight(text, entry_span, (first_break, first_break))
            for entry_span in entries
        ]
        return np.add.outer(
            prefix_weights,
            [
                self._weight(text, (last_break, last_break), exit_span)
                for exit_span in exits
            ],
        )

    def _is_break(self, text: str, pos: int) -> bool:
        return text[max(pos - 1, 0) : pos + 1] not in self._joinable

    def _weight(self, text: str, entry_span: Span, exit_span: Span) -> float:
        first = text[slice(*entry_span)]
        last = text[slice(*exit_span)]
        if self._is_unigram:
            return self._best_score(first, whole=True) + self._best_score(
                text[entry_span[1] : exit_span[0]]
            )
        ids = self._raw.encode(text[entry_span[0] : exit_span[1]])
        first_ids = self._ids(first)
        last_ids = self._ids(last)
        return (
            0.0
            if ids[: len(first_ids)] == first_ids
            and ids[len(ids) - len(last_ids) :] == last_ids
            else -np.inf
        )

    def _ids(self, piece: str) -> list[int]:
        tokens = (
            [piece]
            if piece in self._scores
            else [f"<0x{byte:02X}>" for byte in piece.encode()]
        )
        return [self._raw.piece_to_id(token) for token in tokens]

    def _best_score(self, text: str, whole: bool = False) -> float:
        """Score `text`. As in SentencePiece, an unknown character of any byte length gets the minimum score minus 10."""
        pieces = [text] if whole else self._raw.encode(text, out_type=str)
        known_pieces = [piece for piece in pieces if piece in self._scores]
        n_unknown_chars = len(text) - sum(map(len, known_pieces))
        return sum(map(self._scores.get, known_pieces)) + n_unknown_chars * (
            self._lowest_score - 10
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _raw(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model + _NO_NORMALISATION)

    @cached_property
    def _memo(self) -> CachingEncoder:
        processor = self._raw
        return CachingEncoder(
            lambda segments: processor.encode(segments, num_threads=1)
        )

    @cached_property
    def _is_unigram(self) -> bool:
        try:
            return bool(self._processor.nbest_encode_as_ids("a", 2))
        except RuntimeError:
            return False

    @cached_property
    def _scores(self) -> dict[str, float]:
        model = self._processor
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        return {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }

    @cached_property
    def _lowest_score(self) -> float:
        return min(self._scores.values())

    @cached_property
    def _joinable(self) -> set[str]:
        """Character bigrams that occur in at least one piece."""
        return {
            piece[pos : pos + 2]
            for piece in self._scores
            for pos in range(len(piece) - 1)
        }

    @cached_property
    def _breaks_before_spaces(self) -> bool:
        return not any(
            re.fullmatch(f"[^{SPACE}]{SPACE}", bigram) for bigram in self._joinable
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        model = self._processor

        def piece_to_bytes(piece_id: int) -> bytes:
            if model.is_byte(piece_id):
                return bytes.fromhex(model.id_to_piece(piece_id)[3:5])
            if model.is_control(piece_id) or model.is_unknown(piece_id):
                return model.decode([piece_id]).encode()
            return model.id_to_piece(piece_id).replace(SPACE, " ").encode()

        return pa.array(
            map(piece_to_bytes, range(model.vocab_size())), pa.large_binary()
        )
