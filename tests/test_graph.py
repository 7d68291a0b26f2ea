"""Identity clusters and crosswalk chains against straightforward Python versions."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_built_graph(spark):
    from quillspark.operators.graph import connected_components

    # A long chain, a star, a cycle, a self-loop and an isolated pair.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    edges += [("hub", f"s{i}") for i in range(10)] + [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("self", "self"), ("x", "y")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _components(edges)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_work_identity_clusters(spark, folder):
    from quillspark.plans.crosswalk import work_identity_clusters

    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)

    def ok(v):
        return v is not None and v != ""

    edges = []
    for r in spark.read.parquet(os.path.join(sf001, "pricing.parquet")).collect():
        if ok(r.isbn13) and ok(r.primary_isbn13):
            edges.append((("isbn", r.isbn13), ("isbn", r.primary_isbn13)))
    for r in spark.read.parquet(os.path.join(sf001, "catalog_asins.parquet")).collect():
        if ok(r.asin) and ok(r.reference_id):
            edges.append((("asin", r.asin), ("isbn", r.reference_id)))
    for r in spark.read.parquet(os.path.join(sf001, "book_docs.parquet")).collect():
        if ok(r.primary_isbn) and ok(r.asin):
            edges.append((("isbn", r.primary_isbn), ("asin", r.asin)))
    def key(n):
        return (0 if n[0] == "isbn" else 1, n[1].encode())

    comp = defaultdict(set)
    nodes = set()
    for a, b in edges:
        nodes |= {a, b}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            lo, hi = sorted([ra, rb], key=key)
            parent[hi] = lo
    for n in nodes:
        comp[find(n)].add(n)
    want = {}
    for members in comp.values():
        best = min(members, key=key)
        for n in members:
            want[n] = (best[1], len(members))
    got = {(r.kind, r.id): (r.cluster, r.size) for r in work_identity_clusters(spark, sf001).collect()}
    assert got == want


def _walk(links, start):
    steps, cur, seen = 0, start, {start}
    while True:
        targets = links.get(cur, set())
        if not targets:
            return cur, "ok", steps
        if len(targets) > 1:
            return None, "ambiguous", steps
        nxt = next(iter(targets))
        if nxt in seen:
            return None, "cycle", steps + 1
        seen.add(nxt)
        cur, steps = nxt, steps + 1


def test_chain_resolution_built_rows(spark, schemas, tmp_tables):
    from quillspark.plans.crosswalk import crosswalk_chain_resolution
    from tests.conftest import make_df
    import datetime as dt

    # Made-up editions: a chain, a fork, a cycle, a blank target and a self link.
    pairs = [("a", "b"), ("b", "c"), ("f", "g"), ("f", "h"), ("x", "y"), ("y", "x"), ("z", ""), ("s", "s"), ("e", "f"), ("n", None)]
    rows = [{"isbn13": a, "primary_isbn13": b, "currency": "USD", "updated_at": dt.datetime(2024, 1, 1)} for a, b in pairs]
    d = tmp_tables({"pricing": make_df(spark, schemas["pricing"], rows)})
    links = defaultdict(set)
    for a, b in pairs:
        if b and a != b:
            links[a].add(b)
    got = {r.isbn13: (r.resolved, r.status, r.steps) for r in crosswalk_chain_resolution(spark, d).collect()}
    want = {a: _walk(links, a) for a in {p[0] for p in pairs}}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chain_resolution_on_tables(spark, folder):
    from quillspark.plans.crosswalk import crosswalk_chain_resolution

    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)

    pricing = spark.read.parquet(os.path.join(sf001, "pricing.parquet")).where(F.col("isbn13").isNotNull()).collect()
    links = defaultdict(set)
    for r in pricing:
        if r.primary_isbn13 not in (None, "") and r.isbn13 != r.primary_isbn13:
            links[r.isbn13].add(r.primary_isbn13)
    want = {r.isbn13: _walk(links, r.isbn13) for r in pricing}
    got = {r.isbn13: (r.resolved, r.status, r.steps) for r in crosswalk_chain_resolution(spark, sf001).collect()}
    assert got == want


def test_walks_equal_single_steps(spark):
    import random

    from quillspark.operators.graph import follow_single_links

    rng = random.Random(3)
    edges = {(rng.randrange(60), rng.randrange(90)) for _ in range(50)}
    edges |= {(200, 201), (201, 202), (202, 200), (203, 201), (204, 203), (300, 300), (301, 300)}
    links = {}
    for a, b in edges:
        links.setdefault(a, []).append(b)
    nodes = sorted({x for e in edges for x in e})
    got = follow_single_links(spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(list(edges), "src long, dst long"))
    assert {r.node: (r.resolved, r.status, r.steps) for r in got.collect()} == {n: _walk(links, n) for n in nodes}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from quillspark.operators import graph

    rounds, double = [], graph._double
    monkeypatch.setattr(graph, "_double", lambda *args: rounds.append(1) or double(*args))
    n = 10_000
    links = spark.range(n).selectExpr("id AS src", "id + 1 AS dst")
    got = graph.follow_single_links(spark.range(n + 1).toDF("node"), links)
    assert got.where(f"resolved = {n} AND status = 'ok' AND steps = {n} - node").count() == n + 1
    assert len(rounds) <= 15


def test_finished_components_take_no_round(spark, monkeypatch):
    from quillspark.operators import graph

    monkeypatch.setattr(graph, "_large_star", lambda edges: pytest.fail("a star needs no round"))
    edges = spark.createDataFrame([(1, 2), (3, 1), (3, 1), (7, 7), (8, 9)], "src long, dst long")
    assert sorted(map(tuple, graph.connected_components(edges).collect())) == [(1, 1), (2, 1), (3, 1), (7, 7), (8, 8), (9, 8)]
