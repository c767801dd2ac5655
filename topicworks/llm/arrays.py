"""NumPy helpers for ragged arrays, stored as flat values plus slice offsets."""

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each slice, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def offsets_to_slice_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the slice index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_slices(
    values: np.ndarray, offsets: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each slice to one value, returning 0 for empty slices."""
    non_empty = offsets[1:] > offsets[:-1]
    results = np.zeros(len(non_empty), values.dtype)
    results[non_empty] = operation.reduceat(values, offsets[:-1][non_empty])
    return results


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's integer code, and the unique values in order of first appearance."""
    return pd.factorize(values, size_hint=len(values) // 4 + 1)


def search_sorted(
    sorted_values: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the insertion index of each `wanted` value and a mask of the values found."""
    indices = np.searchsorted(sorted_values, wanted)
    if not len(sorted_values):
        return indices, np.zeros(len(wanted), bool)
    return indices, sorted_values.take(indices, mode="clip") == wanted


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert the slices to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each slice."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
