"""Convert text to templates by replacing numbers, names and units with typed placeholders."""

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd

from sitebeacon.llm.arrays import expand_group_indices, factorize, mix64
from sitebeacon.llm.words import CAPITAL, DIGIT, LetterWords, Words, hash_terms

FIXED, NUMBER, NAME, UNIT, LIST = range(5)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed and currency. Slashes separate alternative spellings of the same unit.
UNITS = """
    millimetre/millimetres/millimeter/millimeters/mm centimetre/centimetres/centimeter/centimeters/cm
    metre/metres/meter/meters/m kilometre/kilometres/kilometer/kilometers/km
    inch/inches foot/feet/ft yard/yards mile/miles acre/acres hectare/hectares
    milligram/milligrams/mg gram/grams/g kilogram/kilograms/kg ton/tons/tonne/tonnes ounce/ounces/oz pound/pounds/lb/lbs
    millilitre/millilitres/milliliter/milliliters/ml litre/litres/liter/liters cup/cups pint/pints gallon/gallons
    second/seconds minute/minutes hour/hours day/days week/weeks month/months year/years mph kph
    cent/cents dollar/dollars euro/euros yen rupee/rupees peso/pesos percent degree/degrees
""".split()

# Pronouns that can change when a name is substituted. Slash-separated forms are treated as the same word.
PRONOUNS = "he/she him/her/his/hers himself/herself".split()

# Common sentence-initial words, which are often capitalised but must not be classified as names.
SENTENCE_OPENERS = """
    a/an after all and as at before but by calculate compute determine during each every find first for from given how
    if in is it let next now of on so solve suppose that the then there these they this to we what when where which
    while who why with you
""".split()

# Ordinal suffixes are merged with the preceding number, and titles with the following name.
ORDINAL_ENDINGS = "st nd rd th".split()
TITLES = "dr mr mrs ms prof".split()

_APOSTROPHES = "'’"
_JOINERS = {NUMBER: ".,:/- ", NAME: " -"}
_COMMAS = ",，、"
# Allows for a comma, a space and a symbol attached to each number, as in "5%, -3%".
_MAX_LIST_GAP = 4


@dataclass(frozen=True)
class Template(Words):
    """Tokenized text with placeholder slots. For a slot, `hashes` encodes only its kind and `values` its content."""

    slot_kinds: np.ndarray
    values: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return np.where(
            self.slot_kinds == FIXED,
            self.values,
            mix64(np.arange(LIST + 1))[self.slot_kinds],
        )

    @cached_property
    def origins(self) -> np.ndarray:
        """For each slot, the position of the first slot with the same value in the same text."""
        slots = np.flatnonzero(self.slot_kinds)
        text_indices, positions = expand_group_indices(self.counts)
        first_indices, codes = factorize(
            self.values[slots] + mix64(text_indices[slots])
        )
        positions[slots] = positions[slots[first_indices[codes]]]
        return positions


def canonicalise(words: LetterWords) -> Template:
    """Build a template from `words`, treating capitalised words as names.

    "Mary Jane", "Dr. O'Brien", "1,250.75" and "23rd" each become a single slot.
    """
    starts = words.starts
    ends = words.ends
    values = words.hashes.copy()
    is_name = (words.kinds[starts] == CAPITAL) & (words.kinds[ends - 1] != CAPITAL)
    kinds = np.select(
        [words.kinds[starts] == DIGIT, is_name], [NUMBER, NAME], FIXED
    ).astype(np.uint8)
    vocab, vocab_kinds, vocab_values = _build_vocabulary()
    vocab_indices = vocab.get_indexer(values)
    matched = np.flatnonzero(vocab_indices >= 0)
    kinds[matched], values[matched] = (
        vocab_kinds[vocab_indices[matched]],
        vocab_values[vocab_indices[matched]],
    )

    prefixes = _find_name_prefixes(words, kinds)
    kinds[prefixes] = NAME
    is_token_start = np.ones(len(starts) + 1, bool)
    for kind, joiners in _JOINERS.items():
        candidates = np.flatnonzero((kinds[1:] == kind) & (kinds[:-1] == kind)) + 1
        gap_starts = ends[candidates - 1]
        is_token_start[candidates] = (starts[candidates] - gap_starts != 1) | ~np.isin(
            words.symbols[gap_starts], list(map(ord, joiners))
        )
    is_token_start[prefixes + 1] = is_token_start[
        _find_ordinal_endings(words, kinds)
    ] = False
    return _merge_tokens(words, is_token_start, kinds, values)


def collapse_number_lists(template: Template) -> Template:
    """Collapse each comma-separated list of numbers into a single slot, regardless of its length."""
    kinds = template.slot_kinds.copy()
    indices = np.flatnonzero((kinds[1:] == NUMBER) & (kinds[:-1] == NUMBER)) + 1
    indices = indices[~np.isin(indices, template.bounds)]
    indices = indices[
        template.starts[indices] - template.ends[indices - 1] <= _MAX_LIST_GAP
    ]
    gap_ids, offsets = expand_group_indices(
        template.starts[indices] - template.ends[indices - 1]
    )
    indices = indices[gap_ids][
        np.isin(
            template.symbols[template.ends[indices - 1][gap_ids] + offsets],
            list(map(ord, _COMMAS)),
        )
    ]
    kinds[indices - 1] = LIST
    is_token_start = np.ones(len(kinds) + 1, bool)
    is_token_start[indices] = False
    return (
        _merge_tokens(template, is_token_start, kinds, template.values)
        if len(indices)
        else template
    )


def _merge_tokens(
    words: Words, is_token_start: np.ndarray, kinds: np.ndarray, values: np.ndarray
) -> Template:
    """Merge each word that does not start a token into the preceding token of the same text."""
    is_token_start[words.bounds] = True
    offsets = np.flatnonzero(is_token_start)
    first_indices = offsets[:-1]
    merged = np.flatnonzero(np.diff(offsets) > 1)
    starts = words.starts[first_indices]
    ends = words.ends[offsets[1:] - 1]
    values = values[first_indices]
    values[merged] = words.hash_spans(starts[merged], ends[merged])
    return Template(
        words.symbols, words.text_bounds, starts, ends, kinds[first_indices], values
    )


def _find_name_prefixes(words: LetterWords, kinds: np.ndarray) -> np.ndarray:
    """Return the indices of name prefixes: a capital letter plus an apostrophe, or a title plus a full stop."""

    def find_preceding_words(
        name_indices: np.ndarray, separators: str, max_gap: int
    ) -> np.ndarray:
        candidates = name_indices[~np.isin(name_indices, words.bounds)] - 1
        candidates = candidates[
            words.starts[candidates + 1] - words.ends[candidates] <= max_gap
        ]
        return candidates[
            np.isin(words.symbols[words.ends[candidates]], list(map(ord, separators)))
        ]

    name_indices = np.flatnonzero(kinds == NAME)
    elided = find_preceding_words(name_indices, _APOSTROPHES, 1)
    elided = elided[
        (words.ends[elided] - words.starts[elided] == 1)
        & (words.kinds[words.starts[elided]] == CAPITAL)
    ]
    abbreviated = find_preceding_words(np.concatenate([name_indices, elided]), ".", 2)
    return np.concatenate(
        [elided, abbreviated[np.isin(words.hashes[abbreviated], hash_terms(TITLES))]]
    )


def _find_ordinal_endings(words: LetterWords, kinds: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero(kinds[:-1] == NUMBER) + 1
    candidates = candidates[words.starts[candidates] == words.ends[candidates - 1]]
    return candidates[np.isin(words.hashes[candidates], hash_terms(ORDINAL_ENDINGS))]


@cache
def _build_vocabulary() -> tuple[pd.Index, np.ndarray, np.ndarray]:
    word_lists = [
        (NUMBER, NUMBER_WORDS),
        (UNIT, UNITS),
        (FIXED, PRONOUNS + SENTENCE_OPENERS),
    ]
    entries = [
        (kind, entry.split("/"))
        for kind, word_list in word_lists
        for entry in word_list
    ]
    spellings, kinds, canonical_forms = zip(
        *((word, kind, forms[0]) for kind, forms in entries for word in forms)
    )
    return (
        pd.Index(hash_terms(spellings)),
        np.array(kinds, np.uint8),
        hash_terms(canonical_forms),
    )
