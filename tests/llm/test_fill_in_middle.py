from __future__ import annotations

import hashlib
import re

import numpy as np

from flightfold.llm.fill_in_middle import RankIndex, fill_in_middle, restored
from llm.conftest import ODD


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(tokens), "plain", None, None, text, text
    spm = h4 % 100 < 20
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(tokens), "spm" if spm else "psm", len(prefix), len(middle), out, text


def test_texts_equal_a_plain_cut(docs):
    made_up = ["a <P> marker", "<M>", "<<S <P", "x<y>z " * 40, "word" * 3000 + "  é" * 500, "日本 \n語"]
    rows = [*ODD, *((100 + k, t) for k, t in enumerate(made_up * 12))]
    named = docs([(*r, "clash") for r in rows], "doc_id bigint, text string, form string")
    got = fill_in_middle(named).withColumn("restored", restored()).collect()
    assert sorted(map(tuple, got), key=repr) == sorted((expected(*r) for r in rows), key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_rows(docs):
    assert fill_in_middle(docs([])).count() == 0


def test_index_is_exact_on_any_rise():
    random = np.random.default_rng(1)
    for steps in (np.ones(5000, int), random.integers(0, 9, 5000), random.integers(0, 2, 3000) * 100_000, np.array([7]), np.zeros(0, int)):
        offsets = np.r_[0, np.cumsum(steps)].astype(np.int64)
        assert (RankIndex(offsets).at(np.arange(len(offsets))) == offsets).all()
