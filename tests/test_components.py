from __future__ import annotations

import random

from flightfold.operators.components import connected_components
from flightfold.plans import flights


def _expected(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


def test_components_of_chains_stars_and_random_graphs(spark):
    draw = random.Random(4)
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1001 + i) for i in range(50)] + [(1005, 1005)]
    loose = [(draw.randint(2000, 2400), draw.randint(2000, 2400)) for _ in range(250)]
    edges = chain + star + loose + [(5000, 5000)]
    draw.shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {r.node: r.component for r in got.collect()} == _expected(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_a_long_chain_of_routes_is_one_network(spark, monkeypatch):
    chain = spark.createDataFrame([(f"A{i:03}", f"A{i + 1:03}") for i in range(150)], "home_iata string, far_iata string")
    monkeypatch.setattr(flights, "physical_flights", lambda *_: chain)
    got = flights.route_network_components(spark, "").collect()
    assert len(got) == 151 and {(r.component, r.size) for r in got} == {("A000", 151)}
