"""Helpers for ragged arrays within a task, stored as a flat array of values plus `offsets` marking the row boundaries."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths`, with a leading zero."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row into a single binary value, which is much cheaper for Spark to transfer than an array."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column, or a string column's UTF-8 bytes, into values and offsets. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges of similar total size. A range may exceed `target_size` by less than its last item."""
    offsets = lengths_to_offsets(sizes)
    total_size = max(offsets[-1], 1)
    return pairwise(
        run_offsets(offsets[:-1] * -(-total_size // target_size) // total_size).tolist()
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` bytes of `text` each, to bound a task's memory usage."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def spans_to_mask(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the values covered by their row's spans. Spans have `start` and `end` fields and may overlap."""
    row_starts = np.repeat(
        offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    flat_spans = spans.flatten()
    coverage_deltas = np.zeros(offsets[-1] + 1, np.int32)
    np.add.at(
        coverage_deltas, row_starts + flat_spans.field("start").to_numpy(), np.int32(1)
    )
    np.add.at(
        coverage_deltas, row_starts + flat_spans.field("end").to_numpy(), np.int32(-1)
    )
    return np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0


def mask_to_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and the row-relative start and end of each maximal run of true values."""
    is_boundary = np.append(run_start_mask(mask), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_true_run = mask[boundaries[:-1]]
    starts = boundaries[:-1][is_true_run]
    ends = boundaries[1:][is_true_run]
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    return row_indices, starts - offsets[row_indices], ends - offsets[row_indices]


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the runs from `mask_to_runs` as one array of spans per row."""
    row_indices, starts, ends = mask_to_runs(mask, offsets)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(row_indices, np.arange(len(offsets))))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash of each window of `width` symbols, which must be well-mixed uint64 values."""
    if len(symbols) < width:
        return symbols[:0]
    base = 0x9E3779B97F4A7C15
    hashes = symbols
    current_width = 1
    for bit in bin(width)[3:]:
        hashes = (
            hashes[:-current_width] * np.uint64(pow(base, current_width, 1 << 64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(base) + symbols[current_width:]
            current_width += 1
    return hashes
