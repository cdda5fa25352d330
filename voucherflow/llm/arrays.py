"""NumPy helpers for ragged arrays, stored as flat values plus segment ``offsets``.

Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in an Arrow list array.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> 30)
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits.view(np.int64)


def chain(earlier: np.ndarray, later: np.ndarray | int) -> np.ndarray:
    """Hash a sequence by combining the hash of its prefix with the hash of its last element."""
    return mix64(earlier * 0x2545F4914F6CDD1D + later)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. Integers wrap on overflow."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def set_digests(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 128-bit digest of each segment's set of distinct hashes, as two 64-bit halves."""
    return segment_sums(mix64(hashes), offsets), segment_sums(hashes, offsets)


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into slices whose total cost exceeds the budget by at most one row."""
    prefix_costs = lengths_to_offsets(costs)[:-1]
    starts = np.flatnonzero(run_start_mask(prefix_costs // budget)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(costs)]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return array.flatten().to_numpy(), lengths_to_offsets(
        array.value_lengths().to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment into a binary value, avoiding Spark's per-element conversion of lists."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary_array(
    array: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    array = array.cast(pa.large_binary())
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
