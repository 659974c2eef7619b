"""Ragged data inside a task: many sequences laid end to end in one array, with the offsets between them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each sequence starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of integers with these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each sequence, which is zero for an empty one."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    filled = np.flatnonzero(np.diff(offsets))
    totals[filled] = np.add.reduceat(values, offsets[filled], dtype=totals.dtype)
    return totals


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Whether each element is the first, or differs from the one before it in any key."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def run_offsets(starts: np.ndarray) -> np.ndarray:
    """The offsets of the sequences that begin where `starts` is true."""
    return np.append(np.flatnonzero(starts), len(starts))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh less than `limit` without their last element."""
    return starmap(
        slice,
        pairwise(run_offsets(run_starts(lengths_to_offsets(weights)[:-1] // limit))),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a permutation of unsigned 64-bit integers that mixes all bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Fixed pseudo-random odd 64-bit numbers, the same in every task."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of an array of strings or binary values without nulls."""
    _, offsets, data = (wide := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_sequences(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each sequence as one binary value, holding its elements as they lie in memory."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_sequences(values: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The elements and offsets of sequences that were `packed`."""
    data, offsets = flatten_bytes(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Each sequence as one list value."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pick(
    values: np.ndarray, offsets: np.ndarray, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The elements and offsets of the chosen sequences, which may repeat."""
    taken = to_list_array(values, offsets).take(chosen)
    return taken.values.to_numpy(), taken.offsets.to_numpy()


def decode_code_points(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 sequences as code points, with offsets that count code points."""
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return points, offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), offsets
    )
