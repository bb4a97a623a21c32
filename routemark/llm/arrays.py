"""NumPy helpers for the work inside a task: ragged arrays and 64-bit hashes.

A ragged array is a flat array with ``bounds``: part ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Two odd multipliers with well-spread bits, those of the SplitMix64 generator.
PRIMARY_HASH_BASE = 0xBF58476D1CE4E5B9
SECONDARY_HASH_BASE = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each item of a ragged array, the number of its part."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def to_binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The parts of a ragged array as binary values."""
    offsets = (bounds * flat[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(flat.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def concat_bytes(values: pa.Array, separator: bytes = b"") -> pa.Buffer:
    """The bytes of some texts or binary values, one after another."""
    together = pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary()))
    return pc.binary_join(together, separator)[0].as_buffer()


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's number among the distinct ones, in order of appearance, and where each of those first stands."""
    numbers = pd.factorize(values)[0]
    return numbers, run_offsets(np.maximum.accumulate(numbers))[:-1]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A bijection after which every bit depends on all bits of the input."""
    hashes = (hashes ^ (hashes >> 30)) * PRIMARY_HASH_BASE
    hashes = (hashes ^ (hashes >> 27)) * SECONDARY_HASH_BASE
    return hashes ^ (hashes >> 31)


def combine_hashes(salt: int, *columns: np.ndarray) -> np.ndarray:
    """One hash for each row of several columns of well-mixed hashes. The order of the columns matters."""
    combined = np.full(len(columns[0]), salt + 1, np.uint64)
    for column in columns:
        combined *= PRIMARY_HASH_BASE
        combined += column
    return combined


class RollingHash:
    """Rabin-Karp hashes of stretches of ``values``, as polynomials in an odd ``base`` modulo 2**64.

    The hash is rolled over all values once, as a prefix sum. Any stretch then costs a subtraction and a
    multiplication, whatever its length.
    """

    def __init__(self, values: np.ndarray, base: int = PRIMARY_HASH_BASE):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(len(values), base, np.uint64)) * values,
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(values) + 1, pow(base, -1, 2**64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
