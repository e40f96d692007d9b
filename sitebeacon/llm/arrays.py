"""Array helpers for vectorised processing of text batches within a task."""

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15
# Polynomial hashes modulo 2**64 collide on certain regular strings of about a thousand symbols or more.
_MAX_POLYNOMIAL_LENGTH = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 finalizer, a bijection over 64-bit values."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to their start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of consecutive groups."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct value's first occurrence, and the integer code of every element."""
    codes, _ = pd.factorize(values)
    return find_run_offsets(np.maximum.accumulate(codes))[:-1], codes


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting the bytes of `values` at `offsets`, which are counted in elements."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `strings` and the offsets that delimit each string."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class SpanHasher:
    """Computes a 64-bit hash of any span of an unsigned integer array, based only on the span's content."""

    def __init__(self, values: np.ndarray):
        self._values = values
        self._powers = np.multiply.accumulate(
            np.full(len(values) + 1, _HASH_BASE, np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(self._powers[:-1], values, out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._unscale = pow(_HASH_BASE, -len(values), 2**64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = ends - starts
        polynomials = (self._sums[ends] - self._sums[starts]) * self._powers[
            len(self._values) - starts
        ]
        hashes = mix64(polynomials * self._unscale + lengths.astype(np.uint64))
        for span in np.flatnonzero(lengths > _MAX_POLYNOMIAL_LENGTH):
            hashes[span] = xxhash.xxh3_64_intdigest(
                self._values[starts[span] : ends[span]]
            )
        return hashes
