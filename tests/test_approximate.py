"""Approximate reports stay within their stated error of the exact answers, and the
near-duplicate search finds what a brute-force comparison finds."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections import defaultdict


def _exact_rows(spark, data_dir):
    from quillspark.plans.traffic import _checked_rows

    return _checked_rows(spark, data_dir).select("date", "asin", "total_gv_pct").collect()


def test_distinct_asins_within_five_percent(spark, sf001):
    from quillspark.plans.traffic import traffic_distinct_asins_approx

    exact = defaultdict(set)
    for r in _exact_rows(spark, sf001):
        exact[r.date]
        if r.asin is not None:
            exact[r.date].add(r.asin)
    got = {r.date: r.asins for r in traffic_distinct_asins_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, s in exact.items():
        assert abs(got[d] - len(s)) <= 0.05 * len(s) + 1e-9


def test_quantiles_rank_bound(spark, sf001):
    from quillspark.plans.traffic import traffic_gv_quantiles_approx

    vals = defaultdict(list)
    for r in _exact_rows(spark, sf001):
        if r.total_gv_pct is not None:
            vals[r.date].append(r.total_gv_pct)
    got = {r.date: r for r in traffic_gv_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(vals)
    for d, v in vals.items():
        v.sort()
        n = len(v)
        assert got[d].n == n
        slack = max(1, math.floor(0.01 * n))
        for q, x in ((0.5, got[d].p50), (0.9, got[d].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def _shingles(text):
    if text is None:
        return set()
    t = re.sub(r"<[^>\n]*>", "", text).lower()
    words = [w for w in re.split(r"[\W_]+", t) if w]
    return {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_against_brute_force(spark, sf001):
    from quillspark.plans.books import description_near_duplicates

    docs = spark.read.parquet(os.path.join(sf001, "book_docs.parquet")).select("doc_id", "description").collect()
    sets = {r.doc_id: _shingles(r.description) for r in docs}
    sets = {k: v for k, v in sets.items() if v}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        truth[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    got = {(r.doc_a, r.doc_b): r.similarity for r in description_near_duplicates(spark, sf001).collect()}
    must = {p for p, j in truth.items() if j >= 0.9}
    assert must <= set(got)
    for p, j in got.items():
        assert truth[p] >= 0.7
        assert abs(truth[p] - j) < 1e-9


def test_near_duplicates_built_texts(spark):
    from quillspark.operators.near_duplicates import near_duplicate_pairs

    base = " ".join(f"word{i}" for i in range(60))
    rows = [
        ("a", base), ("b", base), ("c", base + " extra tail words"), ("d", "<p>" + base.upper() + "</p>"),
        ("e", " ".join(f"other{i}" for i in range(60))), ("f", "too short"), ("g", None),
    ]
    df = spark.createDataFrame(rows, "doc_id string, description string")
    got = {(r.doc_a, r.doc_b) for r in near_duplicate_pairs(df, "doc_id", "description").collect()}
    assert got == {("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "d")}


def test_near_duplicates_broadcast_no_texts(spark, capsys, tmp_path):
    """Their size is underestimated, so a broadcast can take all of the driver's memory."""
    from quillspark.operators.near_duplicates import near_duplicate_pairs

    df = spark.createDataFrame([("a", "one two three four"), ("b", "one two three four")], "doc_id string, description string")
    df.write.parquet(str(tmp_path / "docs"))
    pairs = near_duplicate_pairs(spark.read.parquet(str(tmp_path / "docs")), "doc_id", "description")
    assert [tuple(r) for r in pairs.collect()] == [("a", "b", 1.0)]
    pairs.explain()
    assert "Join" in (plan := capsys.readouterr().out) and "Broadcast" not in plan
