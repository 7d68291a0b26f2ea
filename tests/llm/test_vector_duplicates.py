"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillspark.llm import vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def all_pairs(rows, threshold=0.93):
    """``vec_id, n_links, component_id, kept`` by comparing every two vectors."""
    links = {i: set() for i in range(len(rows))}
    sound = [i for i, (_, v, label, _) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for i in sound:
        for j in sound:
            a, b = (np.array(rows[k][1], dtype=np.float32).astype(float) for k in (i, j))
            if i != j and rows[i][2] == rows[j][2] and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= threshold:
                links[i].add(j)
    out = []
    for i in links:
        reached, new = {i}, {i}
        while new:
            new = set().union(*(links[k] for k in new)) - reached
            reached |= new
        least = min(rows[k][0] for k in reached)
        out.append((rows[i][0], len(links[i]), least, least == rows[i][0]))
    return sorted(out)


def made_up_vectors(groups, noise, dim=16, labels=3, seed=0):
    """Vectors made up for the test: groups of near copies and single vectors."""
    rng = np.random.default_rng(seed)
    rows = []
    for size in groups:
        middle, label = rng.standard_normal(dim), int(rng.integers(labels))
        rows += [(middle + noise * rng.standard_normal(dim), label) for _ in range(size)]
    order = rng.permutation(len(rows))
    return [(int(i), [float(np.float32(x)) for x in rows[k][0]], rows[k][1], "x") for i, k in enumerate(order)]


def result(spark, rows, **options):
    return sorted(map(tuple, vector_duplicates.near_vectors(spark.createDataFrame(rows, SCHEMA), **options).collect()))


@pytest.mark.parametrize("noise", [0.05, 0.2])
@pytest.mark.parametrize("block_rows", [8, 2048])
def test_links_equal_those_of_all_pairs(spark, noise, block_rows):
    rows = made_up_vectors([60, 25, 3, 2] + [1] * 60, noise)
    assert result(spark, rows, missed=1e-7, block_rows=block_rows) == all_pairs(rows)


def test_odd_vectors(spark):
    one = [1.0] + [0.0] * 7
    rows = [
        (1, None, 1, "a"), (2, [0.0] * 8, 1, "a"), (3, [float("nan")] * 8, 1, "a"), (4, [None, 1.0], 1, "a"), (5, [], 1, "a"),
        (6, one, None, "a"), (7, one, 1, "a"), (7, one, 1, "a"), (8, [2.0], 1, "a"), (9, one, 2, "a"), (10, [3e38] * 8, 3, "a"), (11, [1e-38] * 8, 3, "a"),
    ]
    assert result(spark, rows) == [
        (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True),
        (7, 2, 7, True), (7, 2, 7, True), (8, 2, 7, False), (9, 0, 9, True), (10, 1, 10, True), (11, 1, 10, False),
    ]
    assert result(spark, []) == []


def test_pairs_at_the_threshold_meet():
    tables = vector_duplicates.tables_needed(64, 2, 0.93, 1e-2)
    rng = np.random.default_rng(8)
    first, other = np.linalg.qr(rng.standard_normal((3000, 64, 2)))[0].transpose(2, 0, 1)
    a, b = (vector_duplicates.bucket_codes(v, tables, 2) for v in (first, 0.93 * first + np.sqrt(1 - 0.93**2) * other))
    assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean() > 0.98


def test_rotations_keep_angles():
    vectors = np.random.default_rng(3).standard_normal((5, 32))
    turned = vector_duplicates.rotate(vectors, 4)
    assert np.allclose(turned @ turned.T, vectors @ vectors.T * 32**3)


def test_embeddings_of_the_tables(spark, odd_dir):
    found = vector_duplicates.embedding_duplicates(spark, odd_dir)
    assert found.count() == spark.read.parquet(f"{odd_dir}/embeddings.parquet").count()
    assert found.where(F.col("n_links") < 0).isEmpty()
