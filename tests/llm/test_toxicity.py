from __future__ import annotations

import random

import pytest

from flightfold.llm.toxicity import clause_weight, fit_on_labels, fit_toxicity, held_out, score_toxicity
from llm.conftest import ODD


def test_grammar_scores_clauses_not_words():
    plain = clause_weight(["other", "insult"])
    assert clause_weight(["target", "other", "insult"]) > plain > clause_weight(["negation", "other", "insult"])
    assert clause_weight(["report", "other", "other", "insult"]) < plain
    assert clause_weight(["threat", "other", "target"]) > 0
    assert clause_weight(["threat"]) == clause_weight(["target", "threat", "other"]) == clause_weight([]) == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: toxic ones use invented insults, with endings of their own."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abdeimnorst") for _ in range(draw.randint(2, 8)))
    rows = []
    for i in range(1500):
        words = [word() for _ in range(draw.randint(5, 80))]
        if toxic := i % 6 == 0:
            for _ in range(draw.randint(1, 4)):
                words.insert(draw.randrange(len(words)), draw.choice(["grubzak", "Pflomp", "wuzzle"]) + draw.choice(["", "en", "s"]))
        rows.append((i, " ".join(words) + ".", int(toxic)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_held_out_accuracy(labelled):
    model = fit_on_labels(labelled.drop("toxic"), labelled.drop("text"))
    out = score_toxicity(labelled, model).where(held_out("doc_id")).collect()
    right = [(r.toxicity >= 0.5) == bool(r.toxic) for r in out]
    assert len(out) > 200 and sum(right) / len(right) > 0.97


def test_odd_rows_and_missing_labels(spark, odd, labelled):
    model = fit_toxicity(labelled)
    scored = score_toxicity(odd, model).collect()
    assert len(scored) == len(ODD) and all(0 <= r.toxicity < 0.5 for r in scored)
    blank = fit_toxicity(labelled.limit(0))
    assert all(r.toxicity < 0.5 for r in score_toxicity(odd, blank).collect())
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_short_insults_are_learned(spark):
    # Made-up texts; "zug" and "猪" stand for insults of three bytes.
    draw = random.Random(3)
    plain = lambda: " ".join("".join(draw.choice("abdeimnorst") for _ in range(8)) for _ in range(6))
    rows = [(i, f"{plain()} {('zug', '猪')[i % 2] if i % 5 < 2 else 'and'} {plain()}", int(i % 5 < 2)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    out = score_toxicity(labelled, fit_toxicity(labelled)).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in out)
