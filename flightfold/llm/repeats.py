"""Removal of every passage of a given length that occurs more than once, byte for byte.

Suffixes are ordered only as deep as the threshold, by radix passes from the most significant digit,
and a suffix whose digits so far are unique goes no further:

1. The first digit is a slice of a little over two thirds of the threshold. Only suffixes that begin
   around content-chosen anchors take part: in any passage of the threshold's length the smallest
   of its middle hashes is one, wherever the passage stands, so no repeat is missed.
2. Suffixes whose anchor has a slice that occurs elsewhere are ordered by the digits up to the
   threshold. Groups of equal ones are exactly the repeated windows.

Digits are 64-bit fingerprints of their bytes. Equal texts take part once; each of them is wholly
repeated anyway. What groups find goes back to the texts as positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from flightfold.llm.packed import bucket_count, deal, packed_schema, per_bucket, repeated, spread
from flightfold.llm.text import SpanHash, mix, read_documents, slices, utf8

_GRAM = 16  # bytes whose hash decides on anchors
_SENT = {"digit": "u8", "text": "i8", "at": "u4"}
_FOUND = {"text": "i8", "at": "u4"}
SLICE = 1 << 19  # bytes of text held as suffixes at once


def _extent(length: int) -> tuple[int, int]:
    """Width of the window that has an anchor, and bytes of the slice on each side of one."""
    width = 1 << max(0, (length // 3).bit_length() - 1)
    return width, (length - width + 1) // 2


def _extreme(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` (a power of two) consecutive values."""
    reach = 1
    while reach < width:
        values, reach = choose(values[:-reach], values[reach:]), 2 * reach
    return values


def _ranks(hashes: SpanHash, size: int) -> np.ndarray:
    at = np.arange(max(0, size - _GRAM + 1))
    return hashes(at, at + _GRAM)


def _anchors(rank: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest ranks of any window whose slices lie inside their texts: positions, and texts."""
    width, half = _extent(length)
    if len(rank) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_extreme(np.r_[edge, _extreme(rank, width, np.minimum), edge], width, np.maximum) == rank)
    text = np.searchsorted(offsets, at, "right") - 1
    inside = (at - half >= offsets[text]) & (at + half <= offsets[text + 1])
    return at[inside], text[inside]


def _repeated(_: int, c: dict[str, np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """Entries whose digits another place shares, dealt to their texts."""
    order = np.argsort(c["digit"], kind="stable")
    order = order[repeated(c["digit"][order])]
    order = order[np.lexsort((c["at"][order], c["text"][order], c["digit"][order]))]
    digit, text, at = (c[k][order] for k in _SENT)
    new = np.ones(len(order), bool)  # several tasks may have sent one text
    new[1:] = (digit[1:] != digit[:-1]) | (text[1:] != text[:-1]) | (at[1:] != at[:-1])
    digit, text, at = digit[new], text[new], at[new]
    group = repeated(digit)
    text, at = text[group], at[group]
    order = np.lexsort((at, text))  # packed arrays compress well in this order
    text, at = text[order], at[order]
    yield from deal([(spread(mix(text.view(np.uint64)), buckets), {"text": text, "at": at})])


def _runs(at: np.ndarray, length: int) -> np.ndarray:
    """Begin and end of each maximal run of bytes that windows at ``at`` (ascending) cover."""
    new = np.flatnonzero(np.diff(at) > length)
    return np.stack([at[np.r_[0, new + 1]], at[np.r_[new, len(at) - 1]] + np.uint32(length)], 1)


def _per_text(c: dict[str, np.ndarray], kept: Callable) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((c["at"], c["text"]))
    text, first = np.unique(c["text"][order], return_index=True)
    at, ends = c["at"][order], [*first[1:].tolist(), len(order)]
    found = pa.array([kept(at[a:b]).tobytes() for a, b in zip(first.tolist(), ends)], pa.binary())
    yield pa.RecordBatch.from_arrays([pa.array(text), found], ["text_key", "found"])


def _pass(rows: DataFrame, entries: Callable, buckets: int, kept: Callable = np.asarray) -> DataFrame:
    """One radix pass: ``entries`` makes digits of texts.

    Returns text_key and found, what ``kept`` makes of the places whose digits occur elsewhere.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()

        def parts():
            for batch in slices(batches, SLICE):
                keys = batch.column(0).to_numpy()
                new = np.array([k not in seen and not seen.add(k) for k in keys.tolist()], bool)
                digit, text, at = entries(batch.filter(pa.array(new)))
                yield spread(digit, buckets), {"digit": digit, "text": keys[new][text], "at": at.astype(np.uint32)}

        yield from deal(parts())

    sent = rows.mapInArrow(send, packed_schema(_SENT))
    shared = per_bucket(sent, _SENT, lambda k, c: _repeated(k, c, buckets), packed_schema(_FOUND))
    return per_bucket(shared, _FOUND, lambda _, c: _per_text(c, kept), "text_key bigint, found binary")


def _slices_of(length: int) -> Callable:
    half = _extent(length)[1]

    def entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = utf8(batch.column(1))
        hashes = SpanHash(data)
        at, text = _anchors(_ranks(hashes, len(data)), offsets, length)
        return hashes(at - half, at + half), text, at - offsets[text]

    return entries


def _windows_of(length: int) -> Callable:
    width, half = _extent(length)

    def entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = utf8(batch.column(1))
        if len(data) < length:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes = SpanHash(data)
        rank = _ranks(hashes, len(data))
        found = [np.frombuffer(f, np.uint32) + o for f, o in zip(batch.column(2).to_pylist(), offsets)]
        shared = np.full(len(rank), np.iinfo(np.uint64).max)
        shared[np.concatenate(found)] = rank[np.concatenate(found)]
        # A window can only be repeated if the anchor in its middle has a shared slice.
        same = _extreme(rank, width, np.minimum) == _extreme(shared, width, np.minimum)
        start = np.flatnonzero(same[half:])
        text = np.searchsorted(offsets, start, "right") - 1
        inside = start + length <= offsets[text + 1]
        start, text = start[inside], text[inside]
        return hashes(start, start + length), text, start - offsets[text]

    return entries


def _marked(rows: DataFrame, keys: DataFrame, bits: int = 23) -> DataFrame:
    """Add ``marked``: false only if text_key is surely not in ``keys``.

    It reads a bitmap of at most 2 ** bits places, whose words every task gets however many keys
    there are; with very many, more rows are marked than need be.
    """
    word = F.shiftrightunsigned(F.col("text_key"), 64 - bits + 6)
    bit = F.expr("shiftleft(1L, cast(text_key & 63 as int))")
    words = keys.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("set"))
    looked_up = rows.withColumn("word", word).join(F.broadcast(words), "word", "left")
    return looked_up.withColumn("marked", F.coalesce(F.col("set").bitwiseAND(bit) != 0, F.lit(False))).drop("word", "set")


def find_repeats(rows: DataFrame, length: int) -> DataFrame:
    """Texts with repeated windows: text_key and found, begin and end of each run of them (packed uint32).

    ``rows`` has text_key, equal for equal texts, and text without nulls.
    """
    buckets = bucket_count(rows.sparkSession)
    anchored = _pass(rows, _slices_of(length), buckets).checkpoint()
    some = _marked(rows, anchored).where("marked").join(anchored, "text_key").select("text_key", "text", "found")
    return _pass(some, _windows_of(length), buckets, lambda at: _runs(at, length))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut from each ``text`` every byte of a ``length``-byte string that also starts elsewhere.

    Elsewhere is any other row or another place in the same text; matches never cross rows, may
    overlap, and are judged on the texts as given. Returns doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept, the bytes that remain (cuts may split a character). Null texts
    count as empty; texts under ``length`` bytes stay whole. Rows that repeat are each other's
    repeats. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    found = find_repeats(rows.select("text_key", "text"), length)
    copied = rows.groupBy("text_key").count().where("count > 1").select("text_key", F.lit(True).alias("copied"))
    marks = found.join(copied, "text_key", "full").checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            removed, spans, kept = [], [], []
            texts, places, copies = (batch.column(i).to_pylist() for i in (1, 2, 3))
            for text, runs, copy in zip(map(str.encode, texts), places, copies):
                if copy and len(text) >= length:
                    begins, ends = np.array([0]), np.array([len(text)])
                elif runs and not copy:
                    begins, ends = np.frombuffer(runs, np.uint32).astype(np.int64).reshape(-1, 2).T
                else:
                    begins = ends = np.zeros(0, np.int64)
                removed.append(int((ends - begins).sum()))
                spans.append(len(begins))
                kept.append(b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(text)])))
            sizes = [len(k) + r for k, r in zip(kept, removed)]
            columns = [batch.column(0), *(pa.array(v, pa.int64()) for v in (sizes, removed, spans)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    tested = _marked(rows, marks)
    near = tested.where("marked").join(marks, "text_key", "left").select("doc_id", "text", "found", "copied")
    none = F.lit(0).cast("bigint")
    whole = tested.where("not marked").select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"),
        F.col("text").cast("binary").alias("kept"),
    )
    return whole.unionByName(near.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once passages of 400 bytes that occur elsewhere are cut."""
    kept = remove_repeats(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
