"""Connected components against a union-find over the same links."""

import random

from clickflow.operators.components import connected_components


def brute(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            lo, hi = sorted((root(a), root(b)))
            parent[hi] = lo
    return {x: root(x) for x in parent}


def components(spark, links, kind="long"):
    df = spark.createDataFrame(links, f"a {kind}, b {kind}")
    rows = connected_components(df, "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_graph_chain_and_hub(spark):
    rng = random.Random(7)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    links += [(1000 + i, 1001 + i) for i in range(40)]          # a chain
    links += [(2000, 2001 + i) for i in range(300)]             # a hub
    links += [(5, 5), (None, 3), (4, None), links[0]]
    assert components(spark, links) == brute(links)


def test_text_nodes_and_no_links(spark):
    assert components(spark, [("b", "a"), ("c", "b"), ("x", "y")], "string") == {
        "a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
    assert components(spark, []) == {}
