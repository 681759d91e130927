"""Words of Arrow text columns as 64-bit hashes, computed for many texts at once with numpy.

Words are runs of characters other than the ASCII white space 0x09-0x0D and
0x20; the letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
_SOLID = ~(((_BYTES >= 9) & (_BYTES <= 13)) | (_BYTES == 32))
#: Each byte's value in a hash: white space counts nothing, so that it may stay inside a summed range.
_VALUE = np.where(_SOLID, np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES) + 1, 0).astype(np.uint64)
_PERIOD = 1024
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(_PERIOD, 0x9E3779B97F4A7C15, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def freeing(mapped: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``mapped``, giving back the memory of its Arrow data at the end: an idle worker would keep it from the next job."""

    def run(batches: Iterator) -> Iterator:
        try:
            yield from mapped(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return run


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and ends; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def slices(ends: np.ndarray, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most_bytes`` together, one text at least."""
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most_bytes, "right")) - 1)
        yield first, last
        first = last


def hash_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text (and the end) the number of words before it."""
    solid = _SOLID[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = ends[:-1][ends[:-1] < ends[1:]]
    begins[heads] = solid[heads]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    place = np.arange(at[0], len(data)) - np.repeat(at, np.diff(np.append(at, len(data))))
    weight = _POWERS[place & (_PERIOD - 1)]
    if place.max() >= _PERIOD:
        weight = weight + (place // _PERIOD).astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
    sums = np.add.reduceat(_VALUE[data[at[0] :]] * weight, at - at[0])
    return mix(sums), np.searchsorted(at, ends)
