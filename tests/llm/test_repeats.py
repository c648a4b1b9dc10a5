from __future__ import annotations

import random
from collections import Counter

import pytest

from flightfold.llm.repeats import remove_repeats
from llm.conftest import ODD


def _expected(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc_id, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("length", [40, 100])
def test_removed_bytes_match_a_plain_search(docs, length):
    draw = random.Random(length)
    text = lambda n: "".join(draw.choice("abcdefgh é") for _ in range(n))
    passages = [text(draw.randint(length - 3, 3 * length)) for _ in range(25)]
    rows = [*ODD, (50, "z" * 500), (51, "z" * (length - 1)), (52, "ab" * 300)]
    for i in range(250):
        parts = [draw.choice(passages) if draw.random() < 0.4 else text(draw.randint(0, 2 * length)) for _ in range(draw.randint(1, 6))]
        rows.append((100 + i, "".join(parts)))
    rows += [(400 + i, rows[60 + i // 3][1]) for i in range(30)]
    got = remove_repeats(docs([(*r, 1) for r in rows], "doc_id bigint, text string, found int").repartition(6), length)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()]
    assert sorted(got, key=repr) == _expected(rows, length)


def test_no_rows(docs):
    assert remove_repeats(docs([])).count() == 0
