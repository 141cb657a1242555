"""Connected components of small graphs against a union-find."""

import random

from fleetmeter.operators.components import connected_components


def union_find(links):
    top = {}

    def find(x):
        while top.setdefault(x, x) != x:
            x = top[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(top)}


def test_chains_stars_and_random_graphs(spark):
    rng = random.Random(6)
    chain = list(range(300))
    rng.shuffle(chain)
    links = [(1000 + i, 1001 + i) for i in range(300)] + [(2000 + a, 2000 + b) for a, b in zip(chain, chain[1:])]
    links += [(3999, 3000 + i) for i in range(90)] + [(rng.randrange(5000, 5200), rng.randrange(5000, 5200)) for _ in range(110)]
    links += [(7, 7), (1005, 1004)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.component for r in got.collect()} == union_find(links)
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
