"""Texts of an Arrow column as byte arrays, and rolling hashes over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Small blocks keep the arrays made from them within memory that the process already holds.
BLOCK_BYTES = 256 << 10


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts of about ``max_bytes``.

    Yields the first row, the UTF-8 bytes of the block and the offsets of its texts within them. A text longer than
    ``max_bytes`` gets a block of its own; a null is an empty text.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, "right")) - 1)
        yield at, data[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX
    return values ^ (values >> np.uint64(29))


def rolling_hash(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` bytes, by the place where it starts; equal runs have equal hashes."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    power, hashes, size = BASE, data.astype(np.uint64) + np.uint64(1), 1  # hashes of runs of a power of two
    found, have = None, 0
    while True:
        if length & size:
            if found is None:
                found = hashes
            else:
                n = len(data) - have - size + 1
                found = found[:n] * np.uint64(power) + hashes[have:have + n]
            have += size
        if have == length:
            return mix(found)
        hashes = hashes[:-size] * np.uint64(power) + hashes[size:]
        power, size = power * power % (1 << 64), 2 * size


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, in one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose ``column`` (text or bytes) holds about ``max_bytes``, or one longer value."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + max_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to
