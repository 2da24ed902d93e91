import numpy as np

from chirpflow.operators.graph import connected_components, pagerank


def _frames(spark, nodes, edges):
    return (spark.createDataFrame([(n,) for n in nodes], "node string"),
            spark.createDataFrame(edges, "src string, dst string"))


def test_pagerank_matches_power_iteration(spark):
    nodes = list("abcdefg")
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "a"), ("a", "f"), ("f", "b")]
    n, idx = len(nodes), {x: i for i, x in enumerate(nodes)}
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1 / n)
    while True:
        inflow = np.zeros(n)
        for s, d in edges:
            inflow[idx[d]] += r[idx[s]] / out[idx[s]]
        new = 0.15 / n + 0.85 * (inflow + r[out == 0].sum() / n)
        done = np.abs(new - r).sum() < 1e-10
        r = new
        if done:
            break
    got = {row.node: row.rank for row in pagerank(*_frames(spark, nodes, edges)).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) < 1e-9


def test_components_on_a_long_chain(spark):
    chain = [f"n{i:03d}" for i in range(40)]
    edges = [(chain[i + 1], chain[i]) for i in range(39)] + [("x", "y")]
    nodes = chain + ["x", "y", "z"]
    got = {r.node: r.comp for r in connected_components(*_frames(spark, nodes, edges)).collect()}
    assert all(got[c] == "n000" for c in chain)
    assert (got["x"], got["y"], got["z"]) == ("x", "x", "z")
