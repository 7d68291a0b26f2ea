"""Near-duplicate text search with MinHash signatures and LSH banding.

Documents are turned into sets of word 3-shingles. Identical sets are grouped first, so
copies of one text never produce candidate work; only distinct sets get a MinHash
signature (``bands * rows`` minima of salted 64-bit hashes, computed JVM-side with
higher-order functions). Sets sharing any band bucket become candidate pairs, whose exact
Jaccard similarity is computed from the shingle sets; pairs at or above the threshold
are kept and expanded back to documents.

With ``rows = 5`` and ``bands = 10`` a pair with similarity 0.9 is found with probability
1 - (1 - 0.9^5)^10 > 0.9998, and one with similarity 0.8 with probability above 0.98.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillspark.functions.text import strip_html
from quillspark.session import work_dir
from quillspark.tables import spread


def words(text: Column) -> Column:
    """Tags without line feeds removed, lower-cased, split on non letter/digit characters."""
    parts = F.split(F.lower(strip_html(text)), r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda w: w != "")


def shingles(tokens: Column, k: int = 3) -> Column:
    """Distinct k-word shingles; empty for fewer than k words.

    Built by zipping the word list with its shifted copies, so the word list is evaluated
    k times per document rather than once per position.
    """
    grams = tokens
    for j in range(1, k):
        grams = F.zip_with(grams, F.slice(tokens, j + 1, 1 << 30), lambda x, y: F.concat(x, F.lit(" "), y))
    n = F.size(tokens) - (k - 1)
    return F.when(n > 0, F.array_distinct(F.slice(grams, 1, n))).otherwise(F.array().cast("array<string>"))


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two arrays of distinct values."""
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(
    docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8, bands: int = 10, rows: int = 5, k: int = 3
) -> DataFrame:
    """Unordered pairs ``(doc_a < doc_b)`` whose texts have shingle Jaccard >= ``threshold``.

    Returns ``doc_a, doc_b, similarity`` with the exact similarity of each pair.
    """
    texts = spread(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")))
    sets = texts.select("doc", shingles(words(F.col("text")), k).alias("sh")).where(F.size("sh") > 0)
    sets = sets.withColumn("sh", F.array_sort("sh")).withColumn("set_id", F.sha2(F.array_join("sh", "\u0001"), 256))
    # Each shingle is hashed once to 64 bits; the i-th MinHash function rehashes that value
    # with salt i, which is cheaper than rehashing the shingle text for every function.
    sets = sets.withColumn("hashes", F.transform("sh", lambda s: F.xxhash64(s)))
    # Shingling is the expensive step and its result is used three times: write it once.
    # The checkpoint also keeps the per-shingle hashes from being recomputed inside the
    # per-function loop below.
    work_dir(docs.sparkSession)
    sets = sets.checkpoint()
    members = sets.select("set_id", "doc")
    distinct_sets = sets.groupBy("set_id").agg(F.first("sh").alias("sh"), F.first("hashes").alias("hashes"))

    n_hash = bands * rows
    sig = F.transform(
        F.sequence(F.lit(0), F.lit(n_hash - 1)),
        lambda i: F.array_min(F.transform(F.col("hashes"), lambda h: F.xxhash64(h, i))),
    )
    signed = distinct_sets.select("set_id", sig.alias("sig"))
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(b, F.slice(F.col("sig"), b * rows + 1, rows)),
    )
    buckets = signed.select("set_id", F.explode(F.array_distinct(band_keys)).alias("bucket"))
    # Spark takes shingles and exploded buckets for far smaller than they are, and would broadcast them.
    a = buckets.alias("a")
    b = buckets.hint("merge").alias("b")
    cand = (
        a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.set_id") < F.col("b.set_id")))
        .select(F.col("a.set_id").alias("sa"), F.col("b.set_id").alias("sb"))
        .distinct()
    )
    sa = distinct_sets.select(F.col("set_id").alias("sa"), F.col("sh").alias("sh_a"))
    sb = distinct_sets.select(F.col("set_id").alias("sb"), F.col("sh").alias("sh_b"))
    scored = cand.join(sa.hint("merge"), "sa").join(sb.hint("merge"), "sb").select("sa", "sb", jaccard(F.col("sh_a"), F.col("sh_b")).alias("similarity"))
    similar = scored.where(F.col("similarity") >= threshold)

    ma = members.select(F.col("set_id").alias("sa"), F.col("doc").alias("da"))
    mb = members.select(F.col("set_id").alias("sb"), F.col("doc").alias("db"))
    across = similar.join(ma.hint("merge"), "sa").join(mb.hint("merge"), "sb").select("da", "db", "similarity")
    same = (
        ma.join(mb.hint("merge"), ma.sa == mb.sb)
        .where(F.col("da") < F.col("db"))
        .select("da", "db", F.lit(1.0).alias("similarity"))
    )
    both = across.unionByName(same)
    return both.select(
        F.least("da", "db").alias("doc_a"), F.greatest("da", "db").alias("doc_b"), "similarity"
    ).where(F.col("doc_a") != F.col("doc_b"))
