"""Sharding documents under a byte limit by extendible hashing.

Shards are prefixes of a hash's bits. All documents start in the shard of the empty prefix; a shard
over the limit is split on its next bit, and only such shards are, until all fit. The directory that
maps hash prefixes to shards is a table and never leaves the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.session import work_dir
from quillspark.tables import read_table

#: Bits taken of one hash: 16 million prefixes, whose sizes are summed once.
BITS = 24


def _prefix(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 64 - BITS)


def directory(sizes: DataFrame, keys: list[str], max_bytes: int) -> DataFrame:
    """The shard of every row of ``sizes(*keys, bucket, n_bytes)``.

    ``bucket`` holds ``BITS`` hash bits; rows are split among equal ``keys``. Returns ``keys``, ``bucket``,
    ``bits`` (the shard's prefix as text) and ``full``: true if the shard is still over the limit with all
    bits used.
    """
    placed, rest = [], sizes.checkpoint()
    for depth in range(BITS + 1):
        prefix = F.shiftrightunsigned("bucket", BITS - depth)
        rows = rest.withColumn("prefix", prefix)
        totals = rows.groupBy(*keys, "prefix").agg(F.sum("n_bytes").alias("total"))
        level = rows.join(totals, [*keys, "prefix"]).withColumn("full", F.col("total") > max_bytes).checkpoint()
        last = depth == BITS or level.where("full").isEmpty()
        done = level if last else level.where("not full")
        bits = F.lpad(F.bin("prefix"), depth, "0") if depth else F.lit("")
        placed.append(done.select(*keys, "bucket", bits.alias("bits"), "full"))
        if last:
            break
        rest = level.where("full").select(*keys, "bucket", "n_bytes")
    return reduce(DataFrame.unionByName, placed)


def shard_documents(docs: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """``doc_id``, ``shard`` and ``n_bytes`` of ``docs(doc_id, text)``, no shard above ``max_bytes`` of text.

    Documents are placed by their id. Where rows repeat an id so often that its shard cannot fit, they
    are split further by their place in the input. A single text above the limit has a shard of its
    own, but for empty texts that may share it. Null texts have 0 bytes; null ids hash like any other.
    One row per input row; other columns are ignored.
    """
    work_dir(docs.sparkSession)
    rows = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        _prefix(F.col("doc_id")).alias("bucket"), _prefix(F.monotonically_increasing_id()).alias("row_bucket"),
    ).checkpoint()
    by_id = directory(rows.groupBy("bucket").agg(F.sum("n_bytes").alias("n_bytes")), [], max_bytes)
    placed = rows.join(by_id, "bucket")
    crowded = placed.where("full").groupBy("bucket", "row_bucket").agg(F.sum("n_bytes").alias("n_bytes"))
    by_row = directory(crowded.select("bucket", F.col("row_bucket"), "n_bytes").withColumnsRenamed({"bucket": "id_bucket", "row_bucket": "bucket"}), ["id_bucket"], max_bytes)
    by_row = by_row.select(F.col("id_bucket").alias("bucket"), F.col("bucket").alias("row_bucket"), F.col("bits").alias("more_bits"))
    return placed.join(by_row, ["bucket", "row_bucket"], "left").select(
        "doc_id", F.concat("bits", F.coalesce("more_bits", F.lit(""))).alias("shard"), "n_bytes"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with at most 64 MB of text in each."""
    return shard_documents(read_table(spark, data_dir, "documents"))
