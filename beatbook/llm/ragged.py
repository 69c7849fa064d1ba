"""Helpers for ragged arrays, stored as a flat values array plus row start offsets and a final end offset."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to flat values and offsets."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of `from_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_binary(
    rows: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy `dtype` view of an Arrow string or binary array's data, along with its row offsets."""
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from values and offsets. Inverse of `from_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_lowercase_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning a flat array of words and per-text offsets."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values if non_empty.all() else parts.values.filter(non_empty)
    return words, offsets_of(non_empty)[parts.offsets.to_numpy()]
