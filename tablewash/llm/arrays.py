"""NumPy and Arrow helpers for ragged data and 64-bit fingerprints, used inside tasks."""

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers (the SplitMix64 finalizer)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of consecutive groups of these sizes: its group, and its place in that group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def find_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sums of consecutive, possibly empty groups, wrapping around like the values' own type."""
    running = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=running[1:])
    return np.diff(running[offsets])


def parity_sketches(
    owners: np.ndarray, classes: np.ndarray, count: int, bits: int
) -> np.ndarray:
    """For each of ``count`` owners, a row of 64-bit words: whether each class occurs an odd number of times.

    Two sketches differ in no more bits than their owners do in items.
    """
    occurrences = np.zeros(count * bits, np.uint8)
    np.add.at(occurrences, owners * bits + classes, np.uint8(1))
    return np.packbits(occurrences & 1).view(np.uint64).reshape(count, bits // 64)


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of consecutive groups of values, one binary cell per group."""
    byte_offsets = (offsets * values[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`to_blobs`: all values in order, and the offsets of their groups."""
    blobs = whole(blobs.cast(pa.large_binary()))
    _, offsets, data = blobs.buffers()
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        (offsets - offsets[0]) // np.dtype(dtype).itemsize,
    )


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Consecutive groups of values as an array column."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_structs(**fields: object) -> pa.StructArray:
    """Equally long arrays as one struct column."""
    return pa.record_batch(fields).to_struct_array()


def whole(cells: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column in one piece."""
    return cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells


def to_byte_strings(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of each text. Null reads as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """The texts as Python strings. Null reads as empty, and invalid UTF-8 as U+FFFD."""
    return [text.decode(errors="replace") for text in to_byte_strings(texts)]


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
