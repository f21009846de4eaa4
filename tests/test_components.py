"""Connected components against a union-find on the driver."""

import random

from regspark.operators.components import connected_components


def brute(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def check(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == brute(links)


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    check(spark, list(zip(order, order[1:])))


def test_random_links_repeats_self_links_and_nulls(spark):
    rng = random.Random(5)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    check(spark, links + links[:20] + [(7, 7), (None, 3), (4, None)])


def test_no_links(spark):
    check(spark, [])
