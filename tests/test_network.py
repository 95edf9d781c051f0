"""Connected components on long chains and hubs, and ranks against the solved equations."""

from __future__ import annotations

import numpy as np

from participa.operators.network import pagerank, star_components


def test_long_chain_and_hub_are_followed_to_their_end(spark):
    chain = [(i, i + 1) for i in range(1000, 1400)]
    hub = [(5000, 5000 + i) for i in range(1, 300)]
    links = spark.createDataFrame(chain + hub + [(7, 7)], "u long, v long")
    roots = {r.node: r.root for r in star_components(links).collect()}
    assert roots == {**{i: 1000 for i in range(1000, 1401)}, **{5000 + i: 5000 for i in range(300)}}


def test_ranks_solve_the_equations_in_few_rounds(spark, monkeypatch):
    rounds, checkpoint = [], type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, *a: rounds.append(1) or checkpoint(df, *a))
    names = [f"p{i:02d}" for i in range(40)]
    edges = [(i, i + 1) for i in range(20)] + [(0, i) for i in range(25, 36)]
    links = np.zeros((40, 40))
    for a, b in edges:
        links[a, b] = links[b, a] = 1
    degree = links.sum(axis=0)
    passed = np.where(degree > 0, links / np.maximum(degree, 1), 1 / 40)
    exact = np.linalg.solve(np.eye(40) - 0.85 * passed, np.full(40, 0.15 / 40))
    found = pagerank(spark.createDataFrame([(n,) for n in names], "person_key string"), spark.createDataFrame([(names[a], names[b]) for a, b in edges], "person_a string, person_b string"))
    ranks = {r.person_key: r["rank"] for r in found.collect()}
    assert np.allclose([ranks[n] for n in names], exact, rtol=1e-4, atol=0) and abs(sum(ranks.values()) - 1) < 1e-9
    assert len(rounds) < 35
