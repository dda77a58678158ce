"""NumPy and Arrow array helpers for executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.functions.arrow import register_modules_by_value

register_modules_by_value(__name__)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    range_offsets = offsets(lengths)
    return np.arange(range_offsets[-1]) + np.repeat(
        starts - range_offsets[:-1], lengths
    )


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    item_offsets, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(
                np.searchsorted(
                    item_offsets, item_offsets[start] + max_size, side="right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``max_bytes`` of ``column`` data each, to bound the size of derived arrays."""
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch[column]).to_numpy() + 1, max_bytes
        ):
            yield batch[row_slice]
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain this memory.
    pa.default_memory_pool().release_unused()


def to_binary_array(values: np.ndarray, value_offsets: np.ndarray) -> pa.Array:
    """View a NumPy array as an Arrow binary array, with values delimited by ``value_offsets``."""
    byte_offsets = (value_offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(value_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> np.ndarray:
    """Concatenate binary values and decode them as a single NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
