"""Graph operators over edge DataFrames: connected components and walks along links.

Both run as a short loop of DataFrame rounds on the cluster. Each round cuts its lineage
with a reliable ``checkpoint()`` into the shared checkpoint folder, so a lost executor
recomputes one round, not the whole history. The driver only reads whether a round was the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.session import work_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.select(F.col("hi").alias("a"), F.col("lo").alias("b")).unionByName(
        edges.select(F.col("lo").alias("a"), F.col("hi").alias("b"))
    )
    mins = both.groupBy("a").agg(F.min("b").alias("mb")).select("a", F.least("mb", "a").alias("m"))
    out = both.where(F.col("b") > F.col("a")).join(mins, "a").select(F.col("b").alias("hi"), F.col("m").alias("lo"))
    return out.where(F.col("hi") != F.col("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    mins = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = edges.join(mins, "hi")
    out = joined.select(F.col("lo").alias("hi"), F.col("m").alias("lo")).unionByName(
        joined.select("hi", F.col("m").alias("lo"))
    )
    return out.where(F.col("hi") != F.col("lo")).distinct()


def _unfinished(edges: DataFrame) -> DataFrame:
    """Nodes with several smaller neighbours, or with both smaller and larger ones."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger"))
    )
    found = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return found.where("smaller + larger > 1 and smaller > 0")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of an undirected edge list with the smallest node of its component.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) converge in O(log n) rounds for typical graphs, and end as soon as
    every component is a star around its smallest node. Each round is two aggregations and two
    joins; a hub node is reduced by partial aggregation, and its joins are split by AQE's skew
    handling. Returns ``(node, component)``.
    """
    spark = edges.sparkSession
    work_dir(spark)
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).distinct()
    cur = (
        edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
        .distinct()
        .checkpoint()
    )
    while not _unfinished(cur).isEmpty():
        cur = _small_star(_large_star(cur)).checkpoint()
    labels = cur.select("hi", F.col("lo").alias("component"))
    return nodes.join(labels, nodes.node == labels.hi, "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def _double(jumps: DataFrame, ahead: DataFrame) -> DataFrame:
    """Let every jump go on with the jump of the node it reaches, if that has one."""
    ahead = ahead.select(F.col("node").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"), F.col("ended").alias("next_ended"))
    return jumps.join(ahead, "to", "left").select(
        "node", F.coalesce("next", "to").alias("to"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
        F.coalesce("next_ended", F.lit(True)).alias("ended"),
    )


def walk_to_ends(links: DataFrame) -> DataFrame:
    """Follow ``links(node, to)``, one for each node, to the first node that has none.

    Jumps double in length each round, so a walk of n links takes about log2(n) rounds. Returns ``node``, ``to``,
    ``steps`` and ``ended``, which is false for nodes that lead to a cycle. No walk is left behind when a round
    ends none: a longer walk passes through nodes with shorter ones.
    """
    jumps, before = links.select("node", "to", F.lit(1).alias("steps"), F.lit(False).alias("ended")), 0
    while True:
        ended = jumps.where("ended")
        jumps = ended.unionByName(_double(jumps.where("not ended"), jumps)).checkpoint()
        n, n_ended = jumps.agg(F.count(F.lit(1)), F.count_if("ended")).first()
        if n_ended in (before, n):
            return jumps
        before = n_ended


def steps_into_cycles(links: DataFrame, jumps: DataFrame) -> DataFrame:
    """``node`` and ``steps`` until a walk repeats a node, for ``links(node, to)`` that all lead to cycles.

    ``jumps`` are equally long walks from the same nodes. They are doubled until they reach no fewer nodes than
    before; those nodes are the cycles.
    """
    reached = jumps.select("to").distinct().count()
    while True:
        jumps = _double(jumps, jumps).checkpoint()
        cycles = jumps.select(F.col("to").alias("node")).distinct()
        n = cycles.count()
        if n == reached:
            break
        reached = n
    on_cycle = links.join(cycles, "node", "left_semi")
    labels = connected_components(on_cycle, "node", "to").checkpoint()
    lengths = labels.join(labels.groupBy("component").agg(F.count(F.lit(1)).alias("length")), "component").select("node", "length")
    tails = walk_to_ends(links.join(cycles, "node", "left_anti"))
    into = tails.join(lengths.withColumnRenamed("node", "to"), "to").select("node", (F.col("steps") + F.col("length")).alias("steps"))
    return lengths.select("node", F.col("length").alias("steps")).unionByName(into)


def follow_single_links(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Walk each start node along its unique outgoing link until the walk stops.

    ``starts(node)``; ``links(src, dst)`` distinct. A walk stops with status ``ok`` at a
    node without links (resolved to it), ``ambiguous`` at a node with two or more links,
    or ``cycle`` when it steps onto a node it already visited. ``steps`` counts the links
    followed, that step included.
    """
    work_dir(starts.sparkSession)
    targets = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("n_out"), F.first("dst").alias("to")).checkpoint()
    single = targets.where("n_out = 1").select("node", "to")
    walks = walk_to_ends(single)
    walked = starts.join(walks, "node", "left")
    found = walked.where("ended is null or ended").select("node", F.coalesce("to", "node").alias("end"), F.coalesce("steps", F.lit(0)).alias("steps"))
    forks = targets.where("n_out > 1").select(F.col("node").alias("end"), F.lit(True).alias("fork"))
    fork = F.col("fork").isNotNull()
    result = found.join(forks, "end", "left").select(
        "node", F.when(~fork, F.col("end")).alias("resolved"), F.when(fork, "ambiguous").otherwise("ok").alias("status"), F.col("steps").cast("int").alias("steps")
    )
    endless = walks.where("not ended")
    if endless.isEmpty():
        return result
    cycles = steps_into_cycles(single.join(endless, "node", "left_semi"), endless)
    return result.unionByName(starts.join(cycles, "node").select(
        "node", F.lit(None).cast(starts.schema["node"].dataType).alias("resolved"), F.lit("cycle").alias("status"), F.col("steps").cast("int").alias("steps")
    ))
