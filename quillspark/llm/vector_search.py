"""Exact top-k inner product search over quantised vectors with MaxScore.

A dimension is a query term and holds a posting for every vector. As components may be
negative, a dimension serves as two terms: its distance above the shard's least value for
positive query weights, and below its greatest for negative ones. All postings are then
non-negative and a term's score is bounded by its weight times the widest distance.

Terms are split by these bounds. The essential ones are traversed for the whole shard; of the
others it is known that together they add no more than their bounds, so they are only looked
up for vectors that can still reach the k-th best score. Shards are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.tables import read_table

SHARD_ROWS = 8192
QUERY_ROWS = 1024


def search_shard(shard: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its id, and the ids and scores of the shard's k best other vectors.

    ``shard`` has a row per dimension and a column per vector. Ties go to the smaller id.
    """
    order = np.argsort(ids, kind="stable")
    shard, ids = shard[:, order], ids[order]
    low, high = shard.min(axis=1), shard.max(axis=1)
    width = high - low
    for query, own in zip(queries, query_ids):
        bounds = np.abs(query) * width
        terms = np.argsort(-bounds, kind="stable")
        rest = bounds.sum() - np.cumsum(bounds[terms])
        others = ids != own
        need = min(k, int(others.sum()))
        if not need:
            continue
        base = np.where(query > 0, query * low, query * high).sum()
        score, alive, done = np.full(len(ids), base), np.flatnonzero(others), 0
        score = score[alive]
        while done < len(terms):
            step = terms[done : done + max(8, done)]
            weights = query[step]
            score = score + weights @ (shard[step] if len(alive) == len(ids) else shard[np.ix_(step, alive)]) - np.where(weights > 0, weights * low[step], weights * high[step]).sum()
            done += len(step)
            # The k-th best partial score is a lower bound of the k-th best score.
            least = np.partition(score, len(score) - need)[len(score) - need]
            left = score + rest[done - 1] >= least
            alive, score = alive[left], score[left]
        best = np.lexsort((ids[alive], -score))[:need]
        yield int(own), ids[alive[best]], score[best].astype(np.int64)


def _packed(rows: DataFrame, name: str, blocks: int) -> DataFrame:
    """Rows ``(vec_id, terms)`` packed into ``blocks`` blocks of about equal size, a row each."""
    return (
        rows.groupBy(F.pmod(F.xxhash64(F.lit(name), "vec_id", "terms"), F.lit(blocks)).alias(name))
        .agg(F.collect_list("vec_id").alias(f"{name}_ids"), F.collect_list("terms").alias(f"{name}_terms"))
    )


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best partners of every query row of ``vectors(vec_id, embedding)``.

    Components are quantised to ``floor(scale * x)`` and scores are integer inner products,
    exact up to 2^53. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``; fewer rows where there are fewer partners. Rows with a null id, and vectors
    that are null or hold null, infinite or NaN components take no part. Shorter vectors count
    as padded with zeros. Rows that repeat an id are candidates of their own, but never partners of
    a query with that id. Other columns are ignored.
    """
    component = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), component.alias("terms"), is_query.alias("is_query")
    )
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards = _packed(rows, "shard", total // SHARD_ROWS + 1)
    queries = _packed(rows.where("is_query"), "query", asked // QUERY_ROWS + 1)
    # Every block of queries visits every shard.
    visits = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(total // SHARD_ROWS)).cast("array<long>")))

    def matrix(parts: np.ndarray, width: int) -> np.ndarray:
        if all(len(p) == width for p in parts):
            return np.vstack(list(parts)) if width else np.zeros((len(parts), 0))
        return np.vstack([np.pad(p, (0, width - len(p))) for p in parts])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                width = max(len(p) for part in (row.shard_terms, row.query_terms) for p in part)
                shard = np.ascontiguousarray(matrix(row.shard_terms, width).T)
                found = search_shard(shard, np.asarray(row.shard_ids), matrix(row.query_terms, width), np.asarray(row.query_ids), k)
                parts = [pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores}) for q, ids, scores in found]
                if parts:
                    yield pd.concat(parts)

    found = visits.join(shards, "shard").drop("shard").mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every embedding whose id is divisible by 20."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
