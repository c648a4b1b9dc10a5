"""Byte-level BPE encoding and decoding as a tree reduction.

Joining two encoded halves of a string is an associative operation, so any tree over the string
gives its ids. A join encodes the bytes around the seam again, in a window that starts with one
token of each half. A side is settled once the window's outermost token there comes out as it went
in: a row of tokens is what merging gives for its bytes exactly if that holds for each two
neighbours, and all pairs outside the window are then as they were. Else the window grows on that
side. Nearly all joins are settled by one or two remembered pairs.

Decoding is concatenation, which needs no seams.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from flightfold.llm.encoding import PieceMemory, id_lists, tokenizer_path
from flightfold.llm.text import read_documents, slices

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NONE = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file's tokens (base64 and rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(1)
def later_characters() -> dict[int, str]:
    """Letters and digits that tiktoken's Unicode tables don't know yet, mapped to a private character.

    To tiktoken's split pattern they are neither; the regex module's tables may be newer.
    """
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    out = {}
    for kind in (r"\p{L}", r"\p{N}"):
        single = tiktoken.Encoding("classes", pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        known = single.decode(single.encode_ordinary(every))
        out |= dict.fromkeys(map(ord, set(regex.findall(kind, every)).difference(known)), "\ue000")
    return out


class MergeTree:
    """Encodes byte strings by merging, with ``ranks`` of all single bytes and longer tokens."""

    def __init__(self, ranks: dict[bytes, int], most_known: int = 50_000):
        self._ranks = ranks
        self._known: dict[bytes, list[bytes]] = {}
        self._pairs: dict[tuple[bytes, bytes], bool] = {}
        self._most_known = most_known

    def merge(self, data: bytes) -> list[bytes]:
        """Merge neighbours, lowest rank first and leftmost of equal ones, until none has a rank."""
        return self._merge_few(data) if len(data) <= 64 else self._merge_many(data)

    def _merge_few(self, data: bytes) -> list[bytes]:
        """By looking at all neighbours each time, which is the fastest way for a word."""
        rank = self._ranks.get
        tokens = [data[at : at + 1] for at in range(len(data))]
        ranks = [rank(data[at : at + 2], _NONE) for at in range(len(data) - 1)]
        while ranks and (lowest := min(ranks)) < _NONE:
            at = ranks.index(lowest)
            tokens[at : at + 2] = [merged] = [tokens[at] + tokens[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(tokens[at - 1] + merged, _NONE)
            if at < len(ranks):
                ranks[at] = rank(merged + tokens[at + 1], _NONE)
        return tokens

    def _merge_many(self, data: bytes) -> list[bytes]:
        """By a heap of neighbours that can merge, whose cost hardly grows with the length."""
        size, ranks = len(data), self._ranks
        end, begin = list(range(1, size + 1)), list(range(-1, size))  # of the token at, and the one before, a place
        waiting: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            if end[at] < size:
                stop = end[end[at]]
                rank = ranks.get(data[at:stop])
                if rank is not None:
                    heapq.heappush(waiting, (rank, at, stop))

        for at in range(size):
            offer(at)
        while waiting:
            _, at, stop = heapq.heappop(waiting)
            middle = end[at]
            if not 0 < middle < stop or end[middle] != stop:
                continue
            end[at], end[middle], begin[stop] = stop, 0, at
            offer(at)
            if at:
                offer(begin[at])
        out, at = [], 0
        while at < size:
            out.append(data[at : end[at]])
            at = end[at]
        return out

    def _short(self, data: bytes) -> list[bytes]:
        """As ``merge``, remembering what few bytes give."""
        found = self._known.get(data)
        if found is None:
            if len(self._known) >= self._most_known:
                self._known.clear()
            found = self._known[data] = self.merge(data)
        return found

    def _apart(self, left: bytes, right: bytes) -> bool:
        """Whether two neighbouring tokens stay as they are."""
        found = self._pairs.get((left, right))
        if found is None:
            if len(self._pairs) >= self._most_known:
                self._pairs.clear()
            found = self._pairs[left, right] = self.merge(left + right) == [left, right]
        return found

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two neighbouring strings' bytes, from the tokens of each."""
        if self._apart(left[-1], right[0]):
            return left + right
        a = b = 1
        while True:
            around = b"".join(left[-a:] + right[:b])
            window = self._short(around) if len(around) <= 12 else self.merge(around)
            steady_left = a >= len(left) or self._apart(left[-a - 1], window[0])
            steady_right = b >= len(right) or self._apart(window[-1], right[b])
            if steady_left and steady_right:
                return left[:-a] + window + right[b:]
            a, b = a if steady_left else 2 * a, b if steady_right else 2 * b

    def encode(self, data: bytes) -> list[bytes]:
        """Cut at the largest power of two: long runs of one character then meet at whole tokens."""
        if len(data) <= 4:
            return self._short(data)
        half = 1 << (len(data) - 1).bit_length() - 1
        return self.join(self.encode(data[:half]), self.encode(data[half:]))


class RankEncoder(PieceMemory):
    """Encodes texts as little-endian unsigned 32-bit ids by a rank file, special strings as text."""

    def __init__(self, path: str, later: dict[int, str], most_bytes: int = 32 << 20):
        super().__init__(most_bytes)
        self._ranks = read_ranks(path)
        self._tree = MergeTree(self._ranks)
        self._matches = regex.compile(SPLIT_PATTERN)
        self._later = later

    def _ids(self, text: str) -> bytes:
        if text.isascii():
            parts = self._matches.findall(text)
        else:
            parts = [text[m.start() : m.end()] for m in self._matches.finditer(text.translate(self._later))]
        ids, ranks = array("I"), self._ranks
        for part in map(str.encode, parts):
            if part in ranks:
                ids.append(ranks[part])
            else:
                ids.extend(map(ranks.__getitem__, self._tree.encode(part)))
        return ids.tobytes()

    def _whole(self, texts: pa.Array) -> pa.Array:
        ids = [self._ids(text) for text in texts.to_pylist()]
        return id_lists(np.frombuffer(b"".join(ids), np.uint32), np.array([len(i) // 4 for i in ids], np.int64))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The ids of each row's whole ``text``: doc_id, ids.

    ``ranks_path`` is a rank file on every worker. Each match of the split pattern is encoded on its
    own, as tiktoken does; special strings are plain text. Null and empty texts have no ids. Rows
    that repeat are encoded each; other columns are ignored.
    """
    later = later_characters()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = RankEncoder.of_worker(ranks_path, later)
        for batch in slices(batches):
            packed = encoder.encode(pc.fill_null(batch.column(1), "").to_pylist())
            offsets = pa.array([0, *accumulate(len(p) // 4 for p in packed)], pa.int32())
            values = pa.Array.from_buffers(pa.int32(), offsets[-1].as_py(), [None, pa.py_buffer(b"".join(packed))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, values)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for, to doc_id and ids. Null ids give no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
        for batch in batches:
            lists = batch.column(1)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()).tolist()
            ids = lists.flatten().to_numpy()
            decoded = [b"".join(map(tokens.__getitem__, ids[a:b].tolist())) for a, b in pairwise([0, *ends])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, decoded binary")


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids in the multilingual vocabulary and the bytes they decode to, as digests."""
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_documents(spark, data_dir), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
