from __future__ import annotations

import hashlib
import math
import random

import pytest

from flightfold.llm.centroids import cluster_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def expected(rows, clusters, rounds, width, scale=256):
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v in rows if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    places = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]
    squared = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for k in range(rounds + 1):
        nearest = [min(range(len(places)), key=lambda c: (squared(v, places[c]), c)) for _, v in kept]
        if k < rounds:
            for c in range(len(places)):
                own = [v for (_, v), n in zip(kept, nearest) if n == c]
                places[c] = [sum(x) // len(own) for x in zip(*own)] if own else places[c]
    distance = [squared(v, places[n]) for (_, v), n in zip(kept, nearest)]
    within = lambda c: sum(d for d, n in zip(distance, nearest) if n == c)
    name = lambda c: hashlib.sha256(",".join(map(str, places[c])).encode()).hexdigest()
    return sorted((i, n, d, within(n), sum(distance), name(n)) for (i, _), n, d in zip(kept, nearest, distance))


@pytest.mark.parametrize(("clusters", "spread"), [(8, 1.0), (12, 0.02), (1, 1.0), (40, 0.3)])
def test_clusters_equal_comparing_everything(spark, clusters, spread):
    draw = random.Random(clusters)
    middles = [[draw.uniform(-1, 1) for _ in range(3)] for _ in range(5)]
    rows = [(i, [float(round(256 * draw.gauss(m, spread)) / 256) for m in middles[i % 5]]) for i in range(600)]
    rows += [(600 + i, [0.5, 0.5, 0.5]) for i in range(60)]  # repeated vectors
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [math.nan, 0.0, 0.0]), (905, [math.inf, 0.0, 0.0])]
    frame = spark.createDataFrame([(*r, "clash") for r in rows + odd], SCHEMA).repartition(4)
    got = sorted(map(tuple, cluster_embeddings(frame, clusters, rounds=4, width=3).collect()))
    assert got == expected(rows, clusters, 4, 3)


def test_no_vectors(spark):
    assert cluster_embeddings(spark.createDataFrame([(1, None, "x")], SCHEMA)).count() == 0
