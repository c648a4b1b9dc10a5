from __future__ import annotations

import hashlib
import re

from flightfold.llm.exact_dedup import duplicate_classes
from llm.conftest import ODD


def _expected(rows):
    classes = {}
    for doc_id, text in rows:
        key = re.sub("[\x20\x09-\x0d]", "", text or "")
        classes.setdefault(key, []).append((-len(text or ""), doc_id is None, doc_id or 0))
    out = []
    for doc_id, text in rows:
        key = re.sub("[\x20\x09-\x0d]", "", text or "")
        _, none, keep = min(classes[key])
        keep = None if none else keep
        out.append((doc_id, keep, len(classes[key]), keep == doc_id, hashlib.sha256(key.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_classes_match_a_plain_grouping(odd, docs):
    many = [*ODD, *((100 + i, " copied  text" if i % 3 else "copied text") for i in range(300))]
    for df, rows in ((odd, ODD), (docs(many), many)):
        assert sorted(map(tuple, duplicate_classes(df).collect()), key=repr) == _expected(rows)


def test_no_rows(docs):
    assert duplicate_classes(docs([])).count() == 0
