from __future__ import annotations

import random
import re

from flightfold.llm.ngram_join import near_duplicate_components
from llm.conftest import ODD


def _expected(rows, width=5, percent=75):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(width, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted(((d, len(sets[i]), least.get(find(i)) if sets[i] else d) for i, (d, _) in enumerate(rows)), key=repr)


def _edited(draw, words, share):
    return [draw.choice("qwxyz") * 3 if draw.random() < share else w for w in words]


def test_components_match_all_pairs(docs, odd):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdef") for _ in range(4))
    texts = []
    for share in (0.0, 0.01, 0.03, 0.05, 0.08):
        base = [word() for _ in range(draw.randint(40, 160))]
        texts += [_edited(draw, base, share) for _ in range(40)]
    passage = [word() for _ in range(60)]
    texts += [[word() for _ in range(draw.randint(3, 90))] + passage for _ in range(80)]
    chain = [word() for _ in range(130)]
    texts += [chain[i * 6 : i * 6 + 90] for i in range(7)]
    draw.shuffle(texts)
    rows = [*ODD, *((100 + i, (" " if i % 2 else "\n").join(t).upper() if i % 5 else " ".join(t)) for i, t in enumerate(texts))]
    for df, given in ((docs(rows).repartition(9), rows), (odd, ODD)):
        assert sorted(map(tuple, near_duplicate_components(df).collect()), key=repr) == _expected(given)


def test_no_rows(docs):
    assert near_duplicate_components(docs([])).count() == 0
