"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms, and its hash is the axis it then lies
closest to. Several such hashes make a bucket's code, and several codes make independent tables. A vector
also probes the buckets that it came close to. Vectors that share a bucket are compared exactly, and a pair
counts in the first of its common buckets only, so links are counted without listing all pairs.

Large groups of near copies would still cost a comparison for every pair. In crowded buckets a few vectors
are therefore drawn as centres. Vectors within half the allowed angle of a centre form a ball: any two of
them are linked, by the triangle inequality, and need no comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.jaccard_join import spanning_links
from quillspark.operators.graph import connected_components
from quillspark.session import work_dir
from quillspark.tables import read_table

#: Vectors of one label that a bucket holds on average at most, but for groups of near copies.
BUCKET_ROWS = 512
#: Buckets that a vector probes in each table, besides its own.
PROBES = 2
#: Vectors that are compared in one step, and from which on a bucket counts as crowded.
BLOCK_ROWS = 2048
#: Centres drawn in a crowded bucket, on average.
CENTRES = 32


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform; the width is a power of two."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, vectors.shape[1]))
    for flips in signs:
        vectors, half = vectors * flips, 1
        while half < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(vectors.shape)
            half *= 2
    return vectors


def bucket_codes(vectors: np.ndarray, tables: int, digits: int) -> np.ndarray:
    """For each vector the codes of its own bucket and of the probed ones, table by table."""
    width = 1 << max(1, vectors.shape[1] - 1).bit_length()
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    rows, codes = np.arange(len(vectors)), []
    for table in range(tables):
        own, moves = np.full(len(vectors), table, dtype=np.int64), []
        for digit in range(digits):
            turned = rotate(padded, table * digits + digit)
            nearest = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, : PROBES + 1]
            axes = nearest + width * (turned[rows[:, None], nearest] < 0)
            size = np.abs(turned[rows[:, None], nearest])
            own = own * 2 * width + axes[:, 0]
            place = (2 * width) ** (digits - 1 - digit)
            moves += [(size[:, 0] - size[:, i], (axes[:, i] - axes[:, 0]) * place) for i in range(1, nearest.shape[1])]
        # The probes change the digit whose axis was the least clear choice.
        loss, change = (np.stack(part, axis=1) for part in zip(*moves))
        easiest = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        codes += [own[:, None], own[:, None] + change[rows[:, None], easiest]]
    return np.concatenate(codes, axis=1)


def tables_needed(dim: int, digits: int, threshold: float, missed: float) -> int:
    """Tables after which a pair at ``threshold`` has met but for a probability of ``missed``.

    How often such a pair shares a bucket of a table is measured on 4,000 random pairs.
    """
    rng = np.random.default_rng(1)
    first, other = rng.standard_normal((2, 4000, dim))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (first * other).sum(axis=1, keepdims=True) * first
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    second = threshold * first + math.sqrt(1 - threshold**2) * other
    a, b = (bucket_codes(v, 1, digits) for v in (first, second))
    apart = 1 - (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean()
    return max(1, math.ceil(math.log(missed) / math.log(max(apart, 1e-4))))


def unit_rows(vectors: list[np.ndarray] | pd.Series, dim: int) -> np.ndarray:
    """The vectors as rows of length 1 in double precision, padded with zeros to ``dim``."""
    rows = np.zeros((len(vectors), dim))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    # Scaled first, so that the squares of very large or small components neither overflow nor vanish.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def first_common(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The least code that both rows hold, for every pair of rows."""
    least = np.full(len(codes), np.iinfo(np.int64).max)
    for code in codes.T:
        shared = (others == code[:, None]).any(axis=1)
        least = np.where(shared, np.minimum(least, code), least)
    return least


def _members(dim: int, threshold: float):
    """For the vectors of a crowded bucket's part, the first centre within half the allowed angle."""
    near = math.cos(math.acos(threshold) / 2) + 1e-9

    @F.pandas_udf("array<struct<node:long,ball:long>>")
    def members(nodes: pd.Series, vectors: pd.Series, centres: pd.Series, centre_vectors: pd.Series) -> pd.Series:
        out = []
        for names, rows, balls, middles in zip(nodes, vectors, centres, centre_vectors):
            order = np.argsort(balls)
            within = unit_rows(rows, dim) @ unit_rows(middles, dim)[order].T >= near
            first = np.asarray(balls)[order][within.argmax(axis=1)]
            out.append([{"node": names[i], "ball": first[i]} for i in np.flatnonzero(within.any(axis=1))])
        return pd.Series(out)

    return members


def _linked(dim: int, threshold: float):
    """Compares the vectors of one part, or those of two parts with each other."""

    @F.pandas_udf("array<struct<node:long,n_links:long,linked:long>>")
    def linked(bucket: pd.Series, halves: pd.Series, nodes: pd.Series, balls: pd.Series, codes: pd.Series, vectors: pd.Series) -> pd.Series:
        out = []
        for code, half, names, ball, own, rows in zip(bucket, halves, nodes, balls, codes, vectors):
            half, ball, own, units = np.asarray(half), np.asarray(ball), np.vstack(list(own)), unit_rows(rows, dim)
            a, b = np.flatnonzero(half <= 0), np.flatnonzero(half >= 0)
            close = np.zeros((len(half), len(half)), dtype=bool)
            close[np.ix_(a, b)] = (units[a] @ units[b].T >= threshold) & ((ball[a][:, None] != ball[b]) | (ball[a] < 0)[:, None])
            close |= close.T
            i, j = np.nonzero(np.triu(close, 1))
            new = first_common(own[i], own[j]) == code
            i, j = i[new], j[new]
            count = np.bincount(i, minlength=len(half)) + np.bincount(j, minlength=len(half))
            close[:] = False
            close[i, j] = close[j, i] = True
            root = spanning_links(close)
            out.append([{"node": names[r], "n_links": count[r], "linked": names[root[r]]} for r in np.flatnonzero(count)])
        return pd.Series(out)

    return linked


def vector_links(sound: DataFrame, dim: int, tables: int, digits: int, threshold: float, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Links between ``sound(node, label, embedding)``: ``node, n_links, linked`` and ``node, ball``.

    A node's direct links are the sum of ``n_links`` and the other members of its ball. The pairs
    ``node, linked`` and ``node, ball`` connect all that is linked.
    """

    @F.pandas_udf("array<long>")
    def codes(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(bucket_codes(unit_rows(vectors, dim), tables, digits)))

    hashed = sound.withColumn("codes", codes("embedding")).checkpoint()

    home = ["label", F.get("codes", F.lit(0)).alias("home")]
    crowded = hashed.groupBy(*home).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows)
    dense = hashed.select("node", "embedding", *home).join(crowded, ["label", "home"])
    centres = dense.where(F.pmod(F.xxhash64("node"), "n") < CENTRES).groupBy("label", "home").agg(
        F.collect_list("node").alias("centres"), F.collect_list("embedding").alias("centre_vectors")
    )
    parts = dense.groupBy("label", "home", F.pmod(F.hash("node"), F.ceil(F.col("n") / block_rows)).alias("part")).agg(
        F.collect_list("node").alias("nodes"), F.collect_list("embedding").alias("vectors")
    )
    members = _members(dim, threshold)
    balls = parts.join(centres, ["label", "home"]).select(F.inline(members("nodes", "vectors", "centres", "centre_vectors"))).checkpoint()

    placed = hashed.join(balls, "node", "left").withColumn("ball", F.coalesce("ball", F.lit(-1))).withColumn("code", F.explode("codes"))
    # Crowded buckets are dealt to parts that hold members of one ball, or vectors outside all balls.
    counts = placed.groupBy("label", "code", "ball").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("label", "code").agg(F.sum("n").alias("all")).where("all > 1")
    split = counts.join(sizes, ["label", "code"]).select(
        "label", "code", "ball", F.when(F.col("all") > block_rows, F.ceil(F.col("n") / block_rows * 2)).otherwise(0).alias("parts")
    ).checkpoint()
    pieces = split.where("parts > 0").select("label", "code", "ball", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    other = pieces.withColumnsRenamed({"ball": "other_ball", "part": "other_part"})
    # Two parts of one ball need not meet.
    meetings = pieces.join(other, ["label", "code"]).where((F.col("ball") != F.col("other_ball")) | (F.col("ball") < 0))
    place, other_place = F.struct("ball", "part"), F.struct(F.col("other_ball").alias("ball"), F.col("other_part").alias("part"))
    meetings = meetings.select(
        "label", "code", "ball", "part", F.least(place, other_place).alias("low"), F.greatest(place, other_place).alias("high"),
        F.when(place < other_place, -1).when(place > other_place, 1).otherwise(0).alias("half"),
    )
    dealt = placed.join(split, ["label", "code", "ball"])
    nowhere = F.lit(None).cast("struct<ball:long,part:long>")
    columns = ["label", "code", "node", "ball", "codes", "embedding"]
    small = dealt.where("parts = 0").select(*columns, nowhere.alias("low"), nowhere.alias("high"), F.lit(0).alias("half"))
    large = dealt.where("parts > 0").withColumn("part", F.pmod(F.hash("node"), "parts")).join(meetings, ["label", "code", "ball", "part"])
    blocks = small.unionByName(large.select(*columns, "low", "high", "half")).groupBy("label", "code", "low", "high").agg(
        *(F.collect_list(c).alias(c) for c in ("half", "node", "ball", "codes", "embedding"))
    )
    return blocks.select(F.inline(_linked(dim, threshold)("code", "half", "node", "ball", "codes", "embedding"))).checkpoint(), balls


def near_vectors(vectors: DataFrame, threshold: float = 0.93, missed: float = 1e-3, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Near-duplicates among ``vectors(vec_id, embedding, label)``, one row per input row.

    Two vectors of one label are linked if their cosine is ``threshold`` or more; a link is missed with a
    probability of about ``missed`` at most, and none is made below the threshold. Returns ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id that links lead to) and ``kept`` (whether that is the
    vector's own id).

    Vectors without a label, null or zero vectors and those with null, infinite or NaN components have no
    links. Shorter vectors count as padded with zeros. Rows that repeat an id are vectors of their own. Other
    columns are ignored.
    """
    work_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", "label", "embedding").withColumn("node", F.monotonically_increasing_id()).checkpoint()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sound = rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select("node", "label", "embedding")
    largest = sound.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("dim")).agg(F.max("n"), F.max("dim")).first()
    n, dim = largest[0] or 1, largest[1] or 1
    digits = max(1, math.ceil(math.log(n / BUCKET_ROWS) / math.log(2 * max(dim, 2))))
    links, balls = vector_links(sound, dim, tables_needed(dim, digits, threshold, missed), digits, threshold, block_rows)

    edges = links.select(F.col("node").alias("src"), F.col("linked").alias("dst")).union(balls)
    components = connected_components(edges)
    in_ball = balls.join(balls.groupBy("ball").agg((F.count(F.lit(1)) - 1).alias("n_links")), "ball").select("node", "n_links")
    counts = links.select("node", "n_links").union(in_ball).groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labeled = rows.select("node", "vec_id").join(components, "node", "left").join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labeled.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return labeled.join(least, "component").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every embedding and its number of links."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
