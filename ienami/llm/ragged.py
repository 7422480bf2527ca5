"""Task-local utilities for ragged arrays, stored as a flat array of values and an array of list lengths."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a chunk and its intermediate arrays to fit in the CPU cache.
_VALUES_PER_CHUNK = 1 << 14


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element within its list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(
        (len(lengths), *values.shape[1:]), np.result_type(values.dtype, np.int64)
    )
    non_empty = np.flatnonzero(lengths)
    totals[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[non_empty], dtype=totals.dtype
    )
    return totals


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode `values`, returning the value and length of each run."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return values[starts], np.diff(starts, append=len(values))


def lexicographic_argsort(columns: np.ndarray, bits: int) -> np.ndarray:
    """Return indices that stably sort rows by unsigned `bits`-bit columns, with the first column most significant.

    Sorting values is several times faster than `argsort`, so each pass sorts packed 64-bit keys. The low bits hold the
    row index and the high bits hold as many column bits as fit.
    """
    n_rows = columns.shape[1]
    index_bits = n_rows.bit_length()
    order = np.arange(n_rows)
    for bit_offset in range(0, bits * len(columns), 64 - index_bits):
        keys = np.zeros(n_rows, np.uint64)
        for i, column in enumerate(columns[::-1]):
            if -bits < (shift := i * bits - bit_offset) < 64 - index_bits:
                keys |= column << np.uint64(shift) if shift > 0 else column >> -shift
        keys = keys.take(order) if bit_offset else keys
        keys <<= index_bits
        keys |= np.arange(n_rows, dtype=np.uint64)
        keys.sort()
        keys &= (1 << index_bits) - 1
        order = order.take(keys.view(np.int64)) if bit_offset else keys.view(np.int64)
    return order


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_list_array_at_row(
    values: np.ndarray | pa.Array, row: int, n_rows: int
) -> pa.Array:
    """Build an Arrow list array with `values` at index `row` and empty lists in all other rows."""
    return to_list_array(
        values, np.where(np.arange(n_rows) == row % n_rows, len(values), 0)
    )


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list lengths of an Arrow list array."""
    return np.asarray(pc.list_flatten(list_array)), np.asarray(
        pc.list_value_length(list_array).fill_null(0), np.int64
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the raw bytes of `values` in an Arrow binary array split at `offsets`, without copying them."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_binary(
    binary_array: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow binary array. Inverse of `to_binary`."""
    if isinstance(binary_array, pa.ChunkedArray):
        binary_array = binary_array.combine_chunks()
    if not len(binary_array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = (
        large_array := binary_array.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_array) + 1, large_array.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def encode_varints(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode each list of non-negative integers as binary varints (7 bits per byte) to reduce shuffle size."""
    max_value = int(values.max(initial=1))
    remaining = values.astype(np.min_scalar_type(max_value))
    byte_counts = np.ones(len(values), np.uint8)
    encoded = np.empty((len(values), -(-max_value.bit_length() // 7)), np.uint8)
    for byte_column in encoded.T:
        has_continuation = (remaining > 127).view(np.uint8)
        byte_column[:] = remaining.astype(np.uint8) | has_continuation * 128
        byte_counts += has_continuation
        remaining >>= 7
    is_used = encoded > 0
    is_used[:, 0] = True
    return to_binary(
        np.compress(is_used.ravel(), encoded),
        lengths_to_offsets(sums(byte_counts, lengths)),
    )


def decode_varints(
    binary_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint lists into flat values and list lengths. Inverse of `encode_varints`."""
    data, offsets = from_binary(binary_array)
    starts = np.flatnonzero(np.append(True, data < 128))
    values = np.empty(len(starts) - 1, np.int64)
    for i in range(0, len(values), _VALUES_PER_CHUNK):
        bounds = starts[i : i + _VALUES_PER_CHUNK + 1]
        values[i : i + _VALUES_PER_CHUNK] = _read_on(data[bounds[0] : bounds[-1]]).take(
            bounds[:-1] - bounds[0]
        )
    return values, np.diff(np.searchsorted(starts, offsets))


def _read_on(data: np.ndarray) -> np.ndarray:
    """Decode from every byte offset to the end of its varint. Each pass doubles the number of bytes combined."""
    values = data & 127
    has_continuation = data > 127
    stride = 1
    while has_continuation.any():
        values = values.astype(f"u{min(2 * stride, 8)}")
        values[:-stride] |= values[stride:] * has_continuation[:-stride] << 7 * stride
        has_continuation[:-stride] = (
            has_continuation[:-stride] & has_continuation[stride:]
        )
        stride *= 2
    return values
