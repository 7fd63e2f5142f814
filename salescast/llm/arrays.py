"""Vectorized operations on batches of texts and id lists as flat NumPy arrays, avoiding Python loops over words.

A ragged batch is a pair ``(flat, offsets)``, where row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 1024 * 1024
MEMO_BYTES = 48 * 1024 * 1024


def release_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array as a ragged batch of ``dtype``."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    width = 8 if values.type in (pa.large_string(), pa.large_binary()) else 4
    offsets = np.frombuffer(
        offsets_buffer, f"i{width}", len(values) + 1, values.offset * width
    ).astype(np.int64)
    flat = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged batch to an Arrow binary array."""
    offsets_buffer = (
        pa.array(np.asarray(offsets, np.int64) * flat.itemsize)
        .cast(pa.int32())
        .buffers()[1]
    )
    data_buffer = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def concat_binary_groups(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    flat, value_offsets = unpack(values)
    return pack(flat, value_offsets[offsets])


def iter_row_chunks(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_elements`` elements; an oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunks(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of a string or binary array that are small enough to expand in memory."""
    return iter_row_chunks(unpack(values)[1], max_bytes)


class MemoizedArrayFunction:
    """Applies an array function once per distinct value and caches results up to ``MEMO_BYTES``."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self.compute = compute
        self.keys = self.results = None

    def __call__(self, values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        return self._of_distinct(encoded.dictionary).take(encoded.indices)

    def _of_distinct(self, values: pa.Array) -> pa.Array:
        if self.keys is None or self.keys.nbytes + self.results.nbytes > MEMO_BYTES:
            self.keys, self.results = values, self.compute(values)
            return self.results
        # Build the hash table on the small set of input values and probe it with the larger set of cached keys.
        match_indices = pc.index_in(self.keys, values).fill_null(-1).to_numpy()
        cache_indices = np.full(len(values), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = values.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.keys) + np.arange(len(cache_misses))
        self.keys = pa.concat_arrays([self.keys, cache_misses])
        self.results = pa.concat_arrays([self.results, self.compute(cache_misses)])
        return self.results.take(cache_indices)
