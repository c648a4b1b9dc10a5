from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from flightfold.llm.encoding import TokenEncoder, tokenizer_path
from flightfold.llm.packing import HarmonicPacker, Piece, assemble_sequences, pack_documents
from llm.conftest import ODD


def _padding(rows, capacity):
    held = defaultdict(int)
    for piece, sequence, _ in rows:
        held[sequence] += len(piece)
    return sum(0 if n & (n - 1) == 0 else capacity - n for n in held.values()) / (capacity * len(held))


def test_every_id_lies_in_one_piece_and_little_is_padded():
    for seed, longest in ((1, 3000), (2, 700), (3, 90), (4, 5000)):
        draw = random.Random(seed)
        docs = [np.arange(draw.randint(1, longest), dtype="<u4").tobytes() for _ in range(600)]
        packer = HarmonicPacker(1024)
        for i, ids in enumerate(docs):
            packer.add(Piece(i, 0, ids, len(ids) // 4))
        packer.finish()
        by_doc, by_sequence = defaultdict(list), defaultdict(list)
        for piece, sequence, at in packer.rows:
            by_doc[piece.doc_id].append((piece.start, piece.ids))
            by_sequence[sequence].append((at, len(piece)))
        assert [b"".join(ids for _, ids in sorted(by_doc[i])) for i in range(600)] == docs
        for pieces in by_sequence.values():
            ends = 0
            for at, n in sorted(pieces):
                assert at == ends and n > 0
                ends = at + n
            assert ends <= 1024
        assert _padding(packer.rows, 1024) < 0.01


def test_odd_rows_come_back_from_assembled_sequences(odd):
    pieces = pack_documents(odd, tokenizer_path(), 64).cache()
    sequences = {r.sequence_id: r for r in assemble_sequences(pieces).collect()}
    back = defaultdict(dict)
    for p in pieces.collect():
        ids = bytes(sequences[p.sequence_id].ids)[4 * p.offset : 4 * (p.offset + p.length)]
        assert ids == bytes(p.ids)
        back[p.doc_id, p.doc_tokens].update((p.start + i, ids[4 * i : 4 * i + 4]) for i in range(p.length))
    encoder = TokenEncoder(tokenizer_path())
    for doc_id, text in ODD:
        ids = encoder.encode([text or ""])[0] + b"\0\0\0\0"
        assert b"".join(i for _, i in sorted(back[doc_id, len(ids) // 4].items())) == ids


def test_no_rows(docs):
    assert pack_documents(docs([]), tokenizer_path()).count() == 0
