from __future__ import annotations

import random

import corpus_pipeline
from llm.conftest import ODD


def _text(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeimnorst", k=draw.randint(3, 9))) for _ in range(n)) + "."


def test_each_stage_takes_effect(spark, scratch_dir):
    """Made-up documents: one invented insult marks the toxic ones."""
    rows = [(i, _text(i)) for i in range(100, 220)]
    rows += [(300 + i, f"{_text(300 + i, 20)} you grubzak {_text(800 + i, 5)}") for i in range(60)]
    rows += [(400, _text(100).replace(" ", "\n")), (401, f"{_text(101)} more"), (402, f"{_text(402)} {_text(9000, 15)} end")]
    rows += [*ODD, ODD[0]]
    docs = spark.createDataFrame([(*r, "clash", "own") for r in rows], "doc_id bigint, text string, kept string, toxicity string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i >= 300)) for i in [*range(100, 220), *range(300, 360)]]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, _text(9000, 15))], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left, now = [], docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, scratch_dir)
        assert now.columns == docs.columns
        now = now.checkpoint()
        assert {r.toxicity for r in now.select("toxicity").distinct().collect()} == {"own"}
        left.append([r.doc_id for r in now.collect()])
    clean = set(range(100, 220))
    toxic, exact, near, leaks = left
    assert not set(range(300, 360)) & set(toxic) and clean <= set(toxic)
    assert 400 in toxic and 100 in exact and 400 not in exact and exact.count(1) == 1 and exact.count(7) == 1
    assert 401 in exact and 401 not in near and 101 in near
    assert 402 in near and 402 not in leaks and clean <= set(leaks)
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(leaks)
