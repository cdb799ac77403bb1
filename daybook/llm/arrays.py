"""NumPy and Arrow array utilities shared by the kernels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of segments totalling at most ``max_size``, or a single oversized segment."""
    start = 0
    while start < len(offsets) - 1:
        bounded_end = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        end = max(bounded_end, start + 1)
        yield slice(start, end)
        start = end


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as consecutive integer ids starting at 0."""
    column = values if isinstance(values, pa.Array) else pa.array(values)
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Assign a dense id to each sliding window of ``width`` ids, using prefix doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ids = dense_ids(ids[:-step] << 32 | ids[step:])
        current_width += step
    return ids


def group_minimum(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the minimum value per group. Group ids must be zero-based."""
    minima = np.full(
        group_ids.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minima, group_ids, values)
    return minima


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values in place. The mapping is bijective, so it never collides."""
    values *= np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
    values ^= values >> np.uint64(29)
    return values


def sliding_uint64_words(data: np.ndarray, spare: int = 0) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, plus ``spare`` past the end."""
    padded = np.concatenate([data, np.zeros(spare + 8, np.uint8)])
    return np.ndarray(len(data) + spare, "<u8", padded, strides=(1,)).copy()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list, treating null lists as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), sizes
