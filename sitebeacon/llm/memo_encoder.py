"""Cached tokenization that avoids re-encoding repeated words."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitebeacon.llm.arrays import counts_to_offsets, to_list_array

MEMO_BYTES = 2**25
MEMO_BATCH_BYTES = 2**23

_UNITS_PER_CALL = 10_000


class CachingEncoder:
    """Caches token ids per unit, up to `MEMO_BYTES`. A unit is a text segment the tokenizer encodes independently."""

    def __init__(self, encode_fn: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode = encode_fn
        self._units = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids for each text, given as a list of units."""
        dict_array = texts.flatten().cast(pa.string()).dictionary_encode()
        cache_to_dict = (
            pc.index_in(self._units, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        dict_to_cache = np.full(len(dict_array.dictionary), -1)
        dict_to_cache[cache_to_dict[cache_to_dict >= 0]] = np.flatnonzero(
            cache_to_dict >= 0
        )
        misses = np.flatnonzero(dict_to_cache < 0)
        dict_to_cache[misses] = len(self._units) + np.arange(len(misses))

        new_units = dict_array.dictionary.take(misses)
        chunks = (
            new_units[start : start + _UNITS_PER_CALL]
            for start in range(0, len(misses), _UNITS_PER_CALL)
        )
        known_ids = pa.concat_arrays(
            [self._ids, *(self._encode_anew(chunk) for chunk in chunks)]
        )
        if self._units.nbytes + new_units.nbytes + known_ids.nbytes <= MEMO_BYTES:
            self._units, self._ids = (
                pa.concat_arrays([self._units, new_units]),
                known_ids,
            )

        ids = known_ids.take(dict_to_cache).take(dict_array.indices)
        return to_list_array(
            ids.offsets.to_numpy()[counts_to_offsets(texts.value_lengths().to_numpy())],
            ids.values,
        )

    def _encode_anew(self, units: pa.Array) -> pa.ListArray:
        encoded = self._encode(units.to_pylist())
        return to_list_array(
            counts_to_offsets(list(map(len, encoded))),
            np.fromiter(chain.from_iterable(encoded), np.int32),
        )
