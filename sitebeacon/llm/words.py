"""Vectorised tokenization and token hashing for batches of texts."""

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from sitebeacon.llm.arrays import (
    SpanHasher,
    counts_to_offsets,
    to_bytes_and_offsets,
    expand_group_indices,
)

GAP, MARK, LETTER, CAPITAL, DIGIT = range(5)

LETTER_BATCH_BYTES = 2**20
"""Batch size for `tokenize_letters`, whose code point arrays use several times the memory of the input text."""

_KIND_BY_CATEGORY = {
    **dict.fromkeys(("Mn", "Mc", "Me"), MARK),
    **dict.fromkeys(("Ll", "Lm", "Lo"), LETTER),
    **dict.fromkeys(("Lu", "Lt"), CAPITAL),
    "Nd": DIGIT,
}
# Unicode has no letters or digits beyond its first four planes.
_LAST_CODE_POINT = 0x3FFFF
# Unicode name prefixes of scripts written without spaces between words. Thai has the lowest code points.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)
_FIRST_UNSPACED_CODE_POINT = 0x0E00
# Approximate number of alphabetic letters equivalent to one ideograph or syllabic character.
_LETTERS_PER_SIGN = {"CJK": 3, "HANGUL": 2, "HIRAGANA": 2, "KATAKANA": 2}


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words stored as spans of the concatenated `symbols`."""

    symbols: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """The word offset of each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hash_spans(self) -> SpanHasher:
        """A hasher for arbitrary spans of `symbols`, such as subwords."""
        return SpanHasher(self.symbols)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    def windows(
        self, width: int, *, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and position within the text of every n-gram of `width` words.

        With `short_texts`, a text with fewer than `width` words (but at least one) yields one n-gram of all its words.
        """
        counts = self.counts
        text_ids, positions = expand_group_indices(
            np.maximum(counts - width + 1, (counts > 0) & short_texts)
        )
        starts = self.bounds[text_ids] + positions
        return (
            SpanHasher(self.hashes)(
                starts, starts + np.minimum(counts, width)[text_ids]
            ),
            text_ids,
            positions,
        )


@dataclass(frozen=True)
class LetterWords(Words):
    """Words whose symbols are lowercased code points. `kinds` holds each code point's original character class."""

    kinds: np.ndarray


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, matching `bytes.split`."""
    symbols, text_bounds = to_bytes_and_offsets(texts)
    in_word = (symbols != 0x20) & ((symbols < 0x09) | (symbols > 0x0D))
    return Words(symbols, text_bounds, *_find_runs(in_word, text_bounds))


def tokenize_letters(texts: Iterable[str], *, numbers: bool = False) -> LetterWords:
    """Tokenize into runs of letters in any script, with their combining marks. With `numbers`, also emit digit runs."""
    texts = list(texts)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    text_bounds = counts_to_offsets([len(text) for text in texts])
    kind_lookup, lowercase_deltas = _build_code_point_tables()
    kinds = kind_lookup.take(code_points, mode="clip")
    run_kinds = (
        (kinds != GAP).view(np.uint8) + (kinds == DIGIT)
        if numbers
        else (kinds != GAP) & (kinds != DIGIT)
    )
    starts, ends = _find_runs(run_kinds, text_bounds)
    mark_only_runs = [
        i
        for i in np.flatnonzero(kinds[starts] == MARK)
        if kinds[starts[i] : ends[i]].max() == MARK
    ]
    symbols = code_points + lowercase_deltas.take(code_points, mode="clip")
    return LetterWords(
        symbols,
        text_bounds,
        np.delete(starts, mark_only_runs),
        np.delete(ends, mark_only_runs),
        kinds,
    )


def split_unspaced(words: LetterWords) -> LetterWords:
    """Split scripts written without spaces, such as Chinese, into one token per character."""
    positions = np.flatnonzero(
        (words.symbols >= _FIRST_UNSPACED_CODE_POINT) & (words.kinds != GAP)
    )
    names, inverse = _get_unicode_names(words.symbols[positions])
    positions = positions[
        np.array([name.startswith(_UNSPACED_SCRIPTS) for name in names], bool)[inverse]
    ]
    if not len(positions):
        return words
    splits = np.union1d(positions, positions + 1)
    splits = splits[
        np.searchsorted(words.starts, splits)
        > np.searchsorted(words.ends, splits, side="right")
    ]
    return replace(
        words,
        starts=np.sort(np.append(words.starts, splits)),
        ends=np.sort(np.append(words.ends, splits)),
    )


def count_letters(words: LetterWords) -> np.ndarray:
    """Count the letters and digits in each text, weighting ideographs as three and syllabic characters as two."""
    names, inverse = _get_unicode_names(words.symbols)
    weights = np.array(
        [_LETTERS_PER_SIGN.get(name.partition(" ")[0], 1) for name in names], np.uint8
    )[inverse]
    return np.diff(counts_to_offsets(weights * (words.kinds != GAP))[words.text_bounds])


def hash_terms(terms: Iterable[str]) -> np.ndarray:
    """Hash words or subwords consistently with `tokenize_letters`."""
    tokenized = tokenize_letters(terms)
    return tokenized.hash_spans(tokenized.text_bounds[:-1], tokenized.text_bounds[1:])


def _get_unicode_names(code_points: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Return the Unicode names of the distinct code points and each input's index into that list."""
    distinct, inverse = np.unique(code_points, return_inverse=True)
    return [unicodedata.name(chr(code_point), "") for code_point in distinct], inverse


def _find_runs(
    kinds: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of equal non-zero `kinds`. Runs never cross text boundaries."""
    is_boundary = np.ones(len(kinds) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=is_boundary[1:-1])
    is_boundary[text_bounds] = True
    in_run = kinds.astype(bool, copy=False)
    return (
        np.flatnonzero(is_boundary[:-1] & in_run),
        np.flatnonzero(is_boundary[1:] & in_run) + 1,
    )


@cache
def _build_code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    categories = map(unicodedata.category, map(chr, range(_LAST_CODE_POINT + 1)))
    kinds = np.array(
        [_KIND_BY_CATEGORY.get(category, GAP) for category in categories], np.uint8
    )
    lowercase_deltas = np.zeros(len(kinds), np.int32)
    for code_point in np.flatnonzero(kinds == CAPITAL):
        lowercase_deltas[code_point] = ord(chr(code_point).lower()[0]) - code_point
    return kinds, lowercase_deltas.view(np.uint32)
