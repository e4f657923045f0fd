"""Graph jobs and the block correlation matrix against brute force on small inputs built here."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tickerpulse.operators import correlation as CO
from tickerpulse.operators import graph as G


def test_pagerank_matches_dense_power_iteration(spark):
    # A made-up weighted graph with a dangling node ("d") and a repeated edge weight.
    edges = [("a", "b", 2.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("c", "d", 3.0), ("e", "a", 1.0)]
    got = dict(G.pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect())
    nodes = sorted({n for e in edges for n in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[s], idx[d]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for node in nodes:
        assert math.isclose(got[node], r[idx[node]], rel_tol=1e-6)


def test_components_match_union_find(spark):
    nodes = [("a",), ("b",), ("c",), ("d",), ("e",), ("f",)]
    edges = [("b", "a"), ("c", "b"), ("e", "d"), ("d", "d")]
    got = {r.node: (r.component, r.size) for r in G.connected_components(
        spark.createDataFrame(nodes, "node string"), spark.createDataFrame(edges, "src string, dst string")
    ).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2), "f": ("f", 1)}


def test_long_chain_is_one_component(spark, monkeypatch):
    rounds = []
    star = G._star_round
    monkeypatch.setattr(G, "_star_round", lambda links: rounds.append(1) or star(links))
    n = 2000
    # Node names in a shuffled order, so that neighbours on the chain are far apart in rank.
    names = np.random.default_rng(5).permutation(n).tolist()
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    got = G.component_labels(edges).collect()
    assert len(got) == n and {r.component for r in got} == {0}
    assert len(rounds) <= 14


def test_components_of_no_links(spark):
    nodes = spark.createDataFrame([("a",), ("b",)], "node string")
    edges = spark.createDataFrame([("a", "a"), (None, "b")], "src string, dst string")
    got = {r.node: (r.component, r.size) for r in G.connected_components(nodes, edges).collect()}
    assert got == {"a": ("a", 1), "b": ("b", 1)}


def test_block_correlation_matches_pairwise(spark):
    rng = np.random.default_rng(3)
    dates = pd.date_range("2024-01-01", periods=60).date
    rows = []
    for s in ["A", "B", "C", "D", "E"]:
        for i, d in enumerate(dates):
            if s == "E" and i % 3 == 0:
                continue  # fewer common dates
            value = 0.0 if s == "D" else float(rng.normal())
            rows.append((s, d, value))
    rows.append(("F", dates[0], 0.1))  # too few days for any pair
    df = spark.createDataFrame(rows, "symbol string, date date, daily_return double")
    got = {(r.symbol_a, r.symbol_b): (r.n, r.correlation)
           for r in CO.return_correlation_matrix(df, min_days=30, block_size=2).collect()}
    pdf = pd.DataFrame(rows, columns=["symbol", "date", "r"]).pivot(index="date", columns="symbol", values="r")
    want = {}
    for a, b in itertools.combinations(sorted(pdf.columns), 2):
        both = pdf[[a, b]].dropna()
        if len(both) >= 30:
            flat = both[a].std() == 0 or both[b].std() == 0
            want[(a, b)] = (len(both), None if flat else float(both[a].corr(both[b])))
    assert set(got) == set(want)
    for k, (n, c) in want.items():
        assert got[k][0] == n
        assert (c is None and got[k][1] is None) or math.isclose(got[k][1], c, rel_tol=1e-9, abs_tol=1e-12)


def test_pagerank_that_does_not_settle_is_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 2.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError):
        G.pagerank(edges, check_every=1, max_rounds=2)
