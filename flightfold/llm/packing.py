"""Harmonic packing of tokenised documents into fixed-length training sequences.

A sequence holds ``capacity`` tokens. Whole multiples of it are cut off long documents and fill
sequences alone. What remains of a document belongs to the class k of lengths between
capacity / (k + 1) and capacity / k, and a sequence of class k takes k such pieces, so a fixed
number fits whatever their exact lengths. Free space in a finished sequence is filled with the
head of a later document. Each task packs its own documents with a few open sequences as its
only state: nothing is shuffled, and a task that is run again gives the same rows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from flightfold.llm.encoding import TokenEncoder, tokenizer_path
from flightfold.llm.text import read_documents, slices

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)
END = b"\x00\x00\x00\x00"


@dataclass(slots=True)
class Piece:
    doc_id: int | None
    start: int
    ids: bytes  # little-endian unsigned 32-bit
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        head = Piece(self.doc_id, self.start, self.ids[: 4 * at], self.doc_tokens)
        return head, Piece(self.doc_id, self.start + at, self.ids[4 * at :], self.doc_tokens)


class HarmonicPacker:
    """Packs documents one after the other; ``rows`` gathers (piece, sequence, offset).

    Pieces under capacity / ``classes`` share the last class, whose sequences close when the next
    piece doesn't fit. Free space waits for a document longer than a sequence, or for any document
    once over ``most_gaps`` sequences have some; under ``least_piece`` tokens it stays padding.
    """

    def __init__(self, capacity: int, first_sequence: int = 0, classes: int = 8, least_piece: int = 16, most_gaps: int = 4):
        self.capacity, self.classes, self.least_piece, self.most_gaps = capacity, classes, least_piece, most_gaps
        self.rows: list[tuple[Piece, int, int]] = []
        self._next = first_sequence
        self._open: dict[int, list[Piece]] = {}
        self._gaps: deque[tuple[int, int]] = deque()  # sequences with free space, and where it begins

    def _close(self, pieces: list[Piece]) -> None:
        at = 0
        for piece in pieces:
            self.rows.append((piece, self._next, at))
            at += len(piece)
        if self.capacity - at >= self.least_piece:
            self._gaps.append((self._next, at))
        self._next += 1

    def _fill_gaps(self, piece: Piece, leave: int) -> Piece:
        """Put the head of ``piece`` into free space while more than ``leave`` tokens remain."""
        while self._gaps and len(piece) > leave:
            sequence, at = self._gaps.popleft()
            head, piece = piece.cut(min(self.capacity - at, len(piece)))
            self.rows.append((head, sequence, at))
            if self.capacity - at - len(head) >= self.least_piece:
                self._gaps.appendleft((sequence, at + len(head)))
        return piece

    def add(self, piece: Piece) -> None:
        piece = self._fill_gaps(piece, 0 if len(self._gaps) > self.most_gaps else self.capacity)
        while len(piece) >= self.capacity:
            head, piece = piece.cut(self.capacity)
            self._close([head])
        if not len(piece):
            return
        k = min(self.capacity // len(piece), self.classes)
        pieces = self._open.setdefault(k, [])
        if k == self.classes and sum(map(len, pieces)) + len(piece) > self.capacity:
            self._close(pieces)
            pieces = self._open[k] = []
        pieces.append(piece)
        if k < self.classes and len(pieces) == k:
            self._close(self._open.pop(k))

    def finish(self) -> None:
        """Place what is left: it fills free space, then sequences in a row.

        The last tokens form sequences whose lengths are powers of two, which need no padding.
        """
        rest: deque[Piece] = deque(p for pieces in self._open.values() for p in pieces)
        self._open = {}
        while rest and self._gaps:
            if len(piece := self._fill_gaps(rest.popleft(), 0)):
                rest.appendleft(piece)
        self._gaps.clear()
        left = sum(map(len, rest))
        while left:
            size = min(self.capacity, 1 << (left.bit_length() - 1))
            left, at = left - size, 0
            while at < size:
                head, tail = rest.popleft().cut(size - at)
                self.rows.append((head, self._next, at))
                at += len(head)
                if len(tail):
                    rest.appendleft(tail)
            self._next += 1


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Pieces of all rows' token ids, each with its place in a sequence of ``capacity`` tokens.

    A row's ids are those of its whole text and an end id 0; a null text counts as empty and
    gives that id alone. Returns per piece doc_id, start (the row's ids before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset. Pieces of a sequence lie
    in a row from offset 0. Rows that repeat are packed each; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder.of_worker(tokenizer)
        packer = HarmonicPacker(capacity, first_sequence=TaskContext.get().partitionId() << 36)

        def placed() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            columns = (
                [p.doc_id for p, _, _ in rows], [p.start for p, _, _ in rows], [len(p) for p, _, _ in rows],
                [p.ids for p, _, _ in rows], [p.doc_tokens for p, _, _ in rows], [s for _, s, _ in rows], [o for _, _, o in rows],
            )
            kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in PIECES.split(", ")])

        for batch in slices(batches, 2 << 20):
            texts = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts):
                packer.add(Piece(doc_id, 0, ids + END, len(ids) // 4 + 1))
            yield placed()
        packer.finish()
        yield placed()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(pack, PIECES)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Training rows from packed pieces: sequence_id, ids (binary), lengths of its pieces in order."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("p")).select(
        "sequence_id", F.aggregate("p.ids", F.lit(b""), lambda whole, ids: F.concat(whole, ids)).alias("ids"),
        F.col("p.length").alias("lengths"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = pack_documents(read_documents(spark, data_dir), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
