"""Readers and vectorised byte kernels shared by the corpus operators.

Texts reach Python as Arrow batches. The kernels work on the batch's UTF-8 bytes as one numpy
array, so a word or window costs a few array operations instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from flightfold.sources.tables import table_path

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table, with whatever columns it has."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def slices(batches: Iterable[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most_bytes`` of text, or one row.

    Column 1 is the text. This bounds a worker's memory whatever the lengths of the texts. What Arrow
    no longer uses goes back to the system after each slice, as workers stay when their task has ended.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            base = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, base + most_bytes, "right")))
            yield batch.slice(at, stop - at)
            pa.default_memory_pool().release_unused()
            at = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def ids(column: pa.Array) -> np.ndarray:
    """An integer column as int64; null becomes the smallest int64."""
    return pc.fill_null(column.cast(pa.int64()), np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes for which ``inside`` (256 flags) holds, never across rows.

    Returns starts, ends, and the n + 1 offsets of each row's words in them.
    """
    flag = inside[data]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    start, end = flag.copy(), flag.copy()
    start[1:] &= ~flag[:-1]
    end[:-1] &= ~flag[1:]
    start[rows] = flag[rows]
    last = rows[rows > 0] - 1
    end[last] = flag[last]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SpanHash:
    """64-bit hashes of any spans of one byte array, from one prefix sum.

    A span's hash depends on its bytes alone. Powers of the base are kept between arrays.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)
    _bytes = mix(np.arange(1, 257, dtype=np.uint64))

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(SpanHash._powers) < n:
            SpanHash._powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)])
            SpanHash._inverses = np.cumprod(np.r_[np.uint64(1), np.full(n, _INVERSE, np.uint64)])
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(self._bytes[data] * self._powers[: n - 1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def windows(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of each row, and their first words' indices.

    ``rows`` are the rows' offsets in ``hashes``. A row of fewer words, but not none, gives one
    window of all its words.
    """
    n = len(hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = np.diff(rows)
    left = np.repeat(rows[1:], count) - np.arange(n)
    first = np.flatnonzero((left >= width) | (left == np.repeat(count, count)))
    out = np.zeros(len(first), np.uint64)
    for k in range(width):
        reach = left[first] > k
        word = hashes[np.minimum(first + k, n - 1)]
        out = np.where(reach, mix(out * np.uint64(3) + word + np.uint64(k + 1)), out)
    return out, first
