"""Whole texts as flat byte arrays, so that NumPy handles a batch of documents in a few passes.

A batch of texts is one ``uint8`` array of their UTF-8 bytes and the places where each text
starts. A null text is an empty one. Words never reach across two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; a longer single text is taken alone and whole.
SLICE_BYTES = 256 << 10

_ODD = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
#: Factors that make a sum of hashes depend on their order.
ORDER_CODES = np.random.default_rng(20240301).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that holds for the bytes in the inclusive ranges."""
    flags = np.zeros(256, dtype=bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


#: Bytes of words between white space (space and 0x09 to 0x0D).
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words of digits, lower-case letters and anything beyond ASCII.
LETTERS_DIGITS = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string array and the n + 1 starts of its texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def slices(batch: pa.RecordBatch, column: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts together stay near ``limit`` bytes."""
    if batch.num_rows == 0:
        return
    _, starts = flat(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + limit, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte as it is."""
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


def words(data: np.ndarray, starts: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and row of every maximal run of ``inside`` bytes within a text."""
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    flags = inside[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[starts] = True
    opens = flags.copy()
    opens[1:] &= ~flags[:-1] | first[1:-1]
    closes = flags.copy()
    closes[:-1] &= ~flags[1:] | first[1:-1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return begin, end, np.searchsorted(starts, begin, side="right") - 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        up = np.full(size, _ODD, np.uint64)
        down = np.full(size, pow(_ODD, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def rolling(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of the bytes; with them ``span_hash`` costs the same for any length."""
    size = 1 << max(12, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return sums, down


def span_hash(sums: tuple[np.ndarray, np.ndarray], begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal bytes wherever they stand."""
    total, down = sums
    with np.errstate(over="ignore"):
        return mix((total[end] - total[begin]) * down[begin])


def shingles(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one text, and the index of their first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total += hashes[k : k + n] * ORDER_CODES[k]
    at = np.flatnonzero(row[:n] == row[size - 1 :])
    return mix(total[at]), at
