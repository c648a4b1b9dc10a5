"""Shuffling billions of small numbers as packed arrays instead of rows.

Tasks deal their entries into buckets and send one row of arrays per bucket now and then; the
buckets' rows meet in a group, which sees the arrays whole. The number of buckets follows
``spark.sql.shuffle.partitions``, so a group stays small when that setting follows the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Columns = dict[str, np.ndarray]
_ZSTD = pa.Codec("zstd", compression_level=1)
_FEW = 64  # values that aren't worth compressing


def bucket_count(spark: SparkSession) -> int:
    """Two buckets per shuffle partition, at least 128 (so groups are small) and up to 65,536."""
    return min(1 << 16, max(128, 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))))


def spread(values: np.ndarray, buckets: int) -> np.ndarray:
    """Cut the order of unsigned 64-bit hashes into ``buckets`` ranges of one width."""
    return ((values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16)


def repeated(values: np.ndarray) -> np.ndarray:
    """Which of sorted values occur more than once."""
    same = values[1:] == values[:-1]
    out = np.zeros(len(values), bool)
    out[1:] = same
    out[:-1] |= same
    return out


def _packed(values: np.ndarray) -> bytes:
    """Where values change, and by how much, compressed byte by byte from low to high.

    The numbers of values and of changes come first, or zeros before a few plain values.
    """
    if len(values) < _FEW:
        return bytes(8) + values.tobytes()
    size = values.itemsize
    plain = values.view(f"u{size}")
    steps = np.r_[plain[:1], plain[1:] - plain[:-1]]
    changes = steps != 0
    steps = steps[changes]
    planes = steps.view(np.uint8).reshape(-1, size).T
    counts = np.array([len(values), len(steps)], "<u4").tobytes()
    return counts + _ZSTD.compress(np.packbits(changes).tobytes() + planes.tobytes(), asbytes=True)


def _unpacked(packed: bytes, kind: str) -> np.ndarray:
    count, changed = np.frombuffer(packed, "<u4", 2).tolist()
    if not count:
        return np.frombuffer(packed, kind, offset=8)
    size, mask = np.dtype(kind).itemsize, (count + 7) // 8
    data = np.frombuffer(_ZSTD.decompress(packed[8:], mask + changed * size), np.uint8)
    steps = np.zeros(count, f"u{size}")
    planes = data[mask:].reshape(size, changed)
    steps[np.unpackbits(data[:mask], count=count).view(bool)] = np.ascontiguousarray(planes.T).view(steps.dtype).ravel()
    return np.cumsum(steps, dtype=steps.dtype).view(kind)


def _row_batch(parts: list[tuple[np.ndarray, Columns]]) -> pa.RecordBatch:
    bucket = np.concatenate([b for b, _ in parts])
    order = np.argsort(bucket, kind="stable")
    present, starts = np.unique(bucket[order], return_index=True)
    cuts = [*starts.tolist(), len(bucket)]
    arrays = {"bucket": pa.array(present.astype(np.int32))}
    for name in parts[0][1]:
        values = np.concatenate([c[name] for _, c in parts])[order]
        arrays[name] = pa.array([_packed(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
    return pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))


def deal(entries: Iterable[tuple[np.ndarray, Columns]], most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Rows of packed arrays from (bucket of each entry, columns), about ``most`` entries at a time."""
    parts, size = [], 0
    for bucket, columns in entries:
        parts.append((bucket, columns))
        size += len(bucket)
        if size >= most:
            yield _row_batch(parts)
            parts, size = [], 0
    if parts:
        yield _row_batch(parts)


def packed_schema(kinds: dict[str, str]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in kinds)])


def per_bucket(
    packed: DataFrame, kinds: dict[str, str], work: Callable[[int, Columns], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``work`` to each bucket's number and whole columns (numpy types in ``kinds``)."""

    def apply(key: tuple, table: pa.Table) -> pa.Table:
        columns = {n: np.concatenate([_unpacked(p.as_py(), kind) for p in table[n]]) for n, kind in kinds.items()}
        return pa.Table.from_batches(list(work(key[0].as_py(), columns)))

    return packed.groupBy("bucket").applyInArrow(apply, schema)
