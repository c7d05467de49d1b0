"""Arrow text columns as numpy arrays: word hashes without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def limit_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small, so that a run of very long texts fits a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijective scrambling of 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_values(separators: set[int]) -> np.ndarray:
    """Hash value of each byte: 0 for separators, A-Z as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


#: Words divided by white space only.
SPACED = byte_values({0x20, *range(0x09, 0x0E)})
#: Words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_values({*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offset of each row; null counts as empty."""
    text = text.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    if not len(text) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(text) + 1, np.int64)
    return np.frombuffer(text.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a text column, and where each row's words start.

    A word is a maximal run of bytes with non-zero ``values``. Equal words have
    equal hashes in every batch and on every machine.
    """
    data, offsets = text_bytes(text)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = values[data] != 0
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    first[edge] = word[edge]
    last[edge - 1] = word[edge - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    out = np.empty(len(starts), np.uint64)
    i = 0
    up = down = np.zeros(0, np.uint64)
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _CHUNK, "right")))
        size = int(ends[j - 1] - base)
        if size > len(up):
            longest = max(size, min(len(data), _CHUNK))
            up, down = _powers(longest, _BASE), _powers(longest, pow(_BASE, -1, 1 << 64))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base : base + size]] * up[:size], out=total[1:])
        at = starts[i:j] - base
        out[i:j] = (total[ends[i:j] - base] - total[at]) * down[at]
        i = j
    return mix(out), np.searchsorted(starts, offsets)
