"""NumPy helpers for variable-length strings and lists stored in a single flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CELL_BYTES = 8
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed, collision-free 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the final end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.arange(len(lengths)).repeat(lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by ``bounds``."""
    return np.diff(lengths_to_bounds(values)[bounds])


def segment_counts(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each segment delimited by ``bounds``."""
    return np.diff(np.flatnonzero(mask).searchsorted(bounds))


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs in which all keys are constant."""
    changes = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        changes |= key[1:] != key[:-1]
    return runs_from_breaks(changes, len(keys[0]))


def runs_from_breaks(breaks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths from a mask of boundaries between adjacent elements."""
    is_boundary = np.empty(size + 1, bool)
    is_boundary[0] = is_boundary[size] = True
    is_boundary[1:size] = breaks
    bounds = is_boundary.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(bounds.searchsorted(bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def sliding_cells(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(CELL_BYTES, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def cell_offsets(length: int) -> list[int]:
    """Return offsets of 8-byte cells covering exactly ``length`` bytes (must be at least 8)."""
    return [*range(0, length - CELL_BYTES, CELL_BYTES), length - CELL_BYTES]


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack Arrow string or binary values into a flat array and the bounds of each value."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return content.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize


def pack(
    content: np.ndarray, bounds: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow binary or string array by splitting ``content`` at ``bounds``."""
    offsets = pa.array(bounds * content.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(content))
    return pa.Array.from_buffers(arrow_type, len(bounds) - 1, [None, offsets, data])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 strings into a flat code point array and the bounds of each string."""
    data, bounds = unpack(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, bounds - np.flatnonzero(
        is_continuation_byte(data)
    ).searchsorted(bounds)


def from_code_points(code_points: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode code points as an Arrow string array. Inverse of ``to_code_points``."""
    encoded = (
        code_points.astype("<u4", copy=False).tobytes().decode("utf-32-le").encode()
    )
    data = np.frombuffer(encoded, np.uint8)
    starts = np.append(np.flatnonzero(~is_continuation_byte(data)), len(data))
    return pack(data, starts[bounds], pa.string())


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def isin_bytes(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that occur in ``members``."""
    lookup_table = np.zeros(256, np.uint8)
    lookup_table[list(members)] = 1
    return np.frombuffer(bytearray(data).translate(lookup_table.tobytes()), bool)


class KeyIndex:
    """Lookup index over distinct, uniformly distributed 64-bit keys.

    Keys are sorted and indexed by their leading bits, so most lookups avoid a binary search.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray | None = None) -> None:
        order = keys.argsort()
        prefix_bits = len(keys).bit_length() + 3
        self._shift = np.uint64(64 - prefix_bits)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._values = np.append(order if values is None else values[order], -1).astype(
            np.int32
        )
        prefix_counts = np.bincount(
            (keys >> self._shift).view(np.int64), minlength=1 << prefix_bits
        )
        self._directory = lengths_to_bounds(prefix_counts).astype(np.int32)

    def __len__(self) -> int:
        return len(self._keys) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's value (by default, its index in the input keys), or -1 if missing."""
        slots = self._directory.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        probed_keys = self._keys.take(slots)
        unresolved = (probed_keys < hashes).nonzero()[0]
        slots[unresolved] = self._keys.searchsorted(hashes[unresolved])
        probed_keys[unresolved] = self._keys[slots[unresolved]]
        return np.where(probed_keys == hashes, self._values.take(slots), -1)
