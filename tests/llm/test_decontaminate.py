from __future__ import annotations

import random
import re

from flightfold.llm.decontaminate import find_passages
from llm.conftest import ODD

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _expected(docs, items, width):
    out = []
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, item in items:
            item = _words(item)
            n = min(width, len(item))
            for window in {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else ():
                for at in range(len(words) - n + 1):
                    if tuple(words[at : at + n]) == window:
                        hit.update(range(at, at + n))
                        found.add("null" if item_id is None else str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_matches_equal_a_plain_search(docs, odd, spark):
    draw = random.Random(5)
    text = lambda n: "".join(draw.choice(["A", "b", "é", "c1"]) + draw.choice([" ", ", ", "\n"]) for _ in range(n))
    rows = [*ODD, *((100 + i, text(draw.randint(0, 60))) for i in range(150))]
    items = [(i, text(draw.randint(1, 9))) for i in range(12)] + [(20, "one TWO three"), (21, None), (22, "!"), (None, "x"), (20, "five six")]
    benchmark = spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, doc_id int")
    for df, given in ((docs(rows), rows), (odd, ODD)):
        found = find_passages(df, benchmark, width=4).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=repr) == _expected(given, items, 4)
        texts = dict(given)
        for r in found:
            cut = [texts[r.doc_id].encode()[s.start : s.end].decode() for s in r.spans]
            assert sum(len(_words(c)) for c in cut) == r.n_hit


def test_no_rows_and_no_items(docs, odd, spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert {r.n_hit for r in find_passages(odd, none).collect()} == {0}
    assert find_passages(docs([]), none).count() == 0
