"""Mixing document sources to target weights.

Every source gets a target number of words. Its documents, put in a random order, form a
stream that is cut into blocks of equal length; a source whose target exceeds its size
repeats its stream. The exact numbers of blocks per source are then dealt to the output
shards by a splitting tree: a node halves its shards and draws, by a multivariate
hypergeometric distribution, which blocks of each source go left. Each shard thus takes a
disjoint run of every source's randomly ordered blocks, and its rows carry a random position
for the shuffle inside the shard.

The tree needs only the block counts, so every shard walks its own path from the root with
random generators seeded by the node. Nothing but one row per source reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.session import work_dir
from quillspark.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: A word with the white space before it, so that joined pieces keep their spacing.
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
#: Documents of one source are ordered within so many ranges of their random number.
ORDER_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Share the total size by weight, no source above ``max_repeats`` times its size.

    What a source cannot take is shared again among the others, until none is above.
    """
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def shard_quotas(blocks: Sequence[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks that ``shard`` takes of every source."""
    have, first = np.array(blocks, dtype=np.int64), np.zeros(len(blocks), dtype=np.int64)
    total, low, high = int(have.sum()), 0, shards
    while high - low > 1:
        mid = (low + high) // 2
        slots = mid * total // shards - low * total // shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(have, slots, method="marginals")
        if shard < mid:
            have, high = left, mid
        else:
            have, first, low = have - left, first + left, mid
    return first, have


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    block_words: int = 1 << 15,
    shard_blocks: int = 512,
    seed: int = 17,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The pieces of ``docs(doc_id, text, source)`` that make up the mix, shard by shard.

    ``weights`` are given to the sources in code point order, null last, and repeat. A piece
    is a document or, where a shard or the mix ends inside one, a part of it: ``shard``,
    ``position`` (random order in the shard), ``doc_id``, ``source``, ``size`` (words of the
    document), ``source_size``, ``target``, ``start`` (the document's place in its source's
    stream), ``epoch`` (how often the stream ran before), ``first_word``, ``n_words``,
    ``text`` and the columns of ``keep`` in the struct ``kept``.

    A document that the mix leaves out, such as one with null or blank text, has one row with
    null ``shard`` and 0 words. Repeated rows count as documents of their own. Other columns
    are ignored. The sources must fit the driver (one row each), and the mix may have up to
    10^9 blocks.
    """
    spark = docs.sparkSession
    work_dir(spark)
    order = F.xxhash64(F.lit(seed), "doc_id")
    rows = docs.select(
        "doc_id", "text", "source", F.struct(*(keep or ["doc_id"])).alias("kept"), word_count(F.col("text")).alias("size"),
        order.alias("order"), F.shiftrightunsigned(order, 64 - ORDER_BITS).alias("range"),
    )
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size")).checkpoint()

    sizes = {r.source: r.size for r in ranges.groupBy("source").agg(F.sum("range_size").alias("size")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = word_targets([sizes[s] for s in sources], [weights[i % len(weights)] for i in range(len(sources))], max_repeats)
    takes = [round(t) for t in targets]
    blocks = [-(-t // block_words) for t in takes]
    shards = max(1, -(-sum(blocks) // shard_blocks))
    layout = spark.createDataFrame(
        [(i, s, sizes[s], t, n, max(block_words, -(-n // shards))) for i, (s, t, n) in enumerate(zip(sources, targets, takes))],
        "source_no int, name string, source_size long, target double, take long, cell_words long",
    )

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, have = shard_quotas(blocks, shards, shard, seed)
                out = pd.DataFrame({"shard": shard, "source_no": range(len(blocks)), "low": first, "high": first + have})
                yield out[have > 0]

    quotas = (
        spark.range(shards)
        .mapInPandas(walk, "shard long, source_no int, low long, high long")
        .join(F.broadcast(layout.select("source_no", "take", "cell_words")), "source_no")
        .select(
            "source_no", "shard", (F.col("low") * block_words).alias("low"),
            F.least(F.col("high") * block_words, "take").alias("high"), "cell_words",
        )
        .withColumn("cell", F.explode(F.expr("sequence(low div cell_words, (high - 1) div cell_words)")))
        .drop("cell_words")
    )

    named = F.broadcast(layout)
    by_range = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.join(named, F.col("source").eqNullSafe(F.col("name"))).select(
        "source_no", "range", F.coalesce(F.sum("range_size").over(by_range), F.lit(0)).alias("range_start")
    )
    before = (
        Window.partitionBy("source_no", "range")
        .orderBy("order", "doc_id", "tie")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        rows.withColumn("tie", F.xxhash64("text"))
        .join(named, F.col("source").eqNullSafe(F.col("name")))
        .join(offsets, ["source_no", "range"])
        .withColumn("start", F.col("range_start") + F.coalesce(F.sum("size").over(before), F.lit(0)))
    )
    epochs = F.when((F.col("size") > 0) & (F.col("start") < F.col("take")), F.expr("sequence(0, (take - start - 1) div source_size)"))
    pieces = (
        placed.withColumn("epoch", F.explode_outer(epochs))
        .withColumn("from", F.expr("start + epoch * source_size"))
        .withColumn("to", F.least(F.expr("from + size"), "take"))
        .withColumn("cell", F.explode_outer(F.expr("sequence(from div cell_words, (to - 1) div cell_words)")))
    )
    # A piece meets a shard in every cell that both touch; the cell where their common part
    # begins keeps it.
    met = pieces.join(quotas, ["source_no", "cell"], "left").where(
        F.col("epoch").isNull()
        | F.expr("low < to and high > from and greatest(low, from) div cell_words = cell")
    )
    first, count = F.expr("greatest(low, from) - from"), F.expr("least(high, to) - greatest(low, from)")
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0)), F.col("first_word") + 1, F.col("n_words")), "")
    return (
        met.withColumn("first_word", first.cast("int"))
        .withColumn("n_words", F.coalesce(count, F.lit(0)).cast("int"))
        .select(
            "shard", F.xxhash64(F.lit(seed), "shard", "start", "epoch", "first_word").alias("position"), "doc_id", "source",
            "size", "source_size", "target", "start", "epoch", "first_word", "n_words",
            F.when(F.col("n_words") == F.col("size"), F.col("text")).when(F.col("n_words") > 0, part).alias("text"), "kept",
        )
    )


def shuffled_shards(mix: DataFrame) -> DataFrame:
    """The mix with every shard's pieces together and in their random order."""
    taken = mix.where(F.col("shard").isNotNull())
    return taken.repartition("shard").sortWithinPartitions("shard", "position")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's size and target, and the words the mix takes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    by_document = mix.groupBy("doc_id", "source", "start", "size", "source_size", "target").agg(F.sum("n_words").alias("taken"))
    return by_document.select("doc_id", "size", "source_size", "target", "taken", "source")
