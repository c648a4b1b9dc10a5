from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flightfold.llm.lm_scores import _entries, common_counts, common_words, good_documents, score_documents
from llm.conftest import ODD


def _expected(rows, target, weight):
    """The same models with dictionaries, leaving each text out of the counts."""
    words = {d: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for d, t in rows}
    vocabulary = len({w for ws in words.values() for w in ws})
    out = {}
    for side in ("background", "target"):
        docs = {d: w for d, w in words.items() if side == "background" or d in target}
        single = Counter(w for ws in docs.values() for w in ws)
        total = sum(single.values())
        pairs = {d: Counter(zip(["", *ws], ws)) for d, ws in words.items()}
        both = sum((pairs[d] for d in docs), Counter())
        first = Counter()
        for (a, _), n in both.items():
            first[a] += n
        for d, own in pairs.items():
            own_first = Counter()
            for (a, _), n in own.items():
                own_first[a] += n
            loss = 0.0
            for (a, b), n in own.items():
                mine, mine_first = (n, own_first[a]) if d in docs else (0, 0)
                p = (both[a, b] - mine + weight * (single[b] + 1) / (total + vocabulary)) / (first[a] - mine_first + weight)
                loss -= n * math.log(p)
            out[d, side] = loss / max(1, len(words[d]))
    return out


def test_scores_match_plain_models(docs):
    draw = random.Random(6)
    rows = [(d, t) for d, t in dict(ODD).items() if d is not None]
    rows += [(100 + i, " ".join(draw.choice("ab cd ef gh ij kl".split() if i % 3 else "ab mn op qr".split()) for _ in range(draw.randint(1, 50)))) for i in range(120)]
    target = {d for d, _ in rows if d % 3 == 0}
    got = score_documents(docs([(*r, 1) for r in rows], "doc_id bigint, text string, n int"), docs([(d,) for d in target], "doc_id bigint"), 5.0).collect()
    want = _expected(rows, target, 5.0)
    assert len(got) == len(rows)
    for r in got:
        assert (r.target_loss, r.background_loss) == pytest.approx((want[r.doc_id, "target"], want[r.doc_id, "background"]), rel=1e-4)
    mean = lambda kind: np.mean([r.score for r in got if r.doc_id >= 100 and (r.doc_id % 3 == 1) == kind])
    assert mean(True) != mean(False)


def test_odd_rows_and_no_rows(docs, odd):
    assert score_documents(odd, docs([], "doc_id bigint")).count() == len(ODD)
    assert score_documents(docs([]), docs([(1,)], "doc_id bigint")).count() == 0


def test_every_good_document_is_in_the_target(spark):
    labels = spark.range(50_000).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    good = good_documents(labels)
    assert (good.count(), good.where("doc_id % 2 = 0").count()) == (25_000, 0)


def test_many_different_words_keep_their_own_counts(docs):
    draw = random.Random(8)
    rows = [(i, " ".join(f"w{draw.randrange(200_000)}" for _ in range(1500))) for i in range(60)]
    rows += [(100 + i, "w1 w2 " * 500) for i in range(3)]
    target = {d for d, _ in rows if d % 2}
    got = score_documents(docs(rows), docs([(d,) for d in target], "doc_id bigint")).collect()
    want = _expected(rows, target, 20.0)
    for r in got:
        assert (r.target_loss, r.background_loss) == pytest.approx((want[r.doc_id, "target"], want[r.doc_id, "background"]), rel=1e-5)


def test_no_group_grows_with_a_common_word(docs):
    rows = [(i, " ".join(f"the x{i}y{k} of the" for k in range(10))) for i in range(400)]
    flagged = docs([(*r, True) for r in rows], "doc_id bigint, text string, target boolean")
    common = common_counts(flagged, *common_words(flagged.select("doc_id", "text")))
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*((*r, True) for r in rows))], ["doc_id", "text", "target"])
    _, entries = np.unique(_entries(batch, common, 20.0)["word"], return_counts=True)
    assert len(entries) > 2000 and entries.max() <= 3
