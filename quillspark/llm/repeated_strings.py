"""Removing byte strings that occurred before, anywhere in the documents.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier is removed. To find such
strings without comparing all of them, each text is anchored: of the short grams in every string of
``LENGTH`` bytes, the one with the least hash is an anchor, so equal strings have equal anchors at equal
places. Only texts around anchors that occur more than once can hold repeats. Where all surroundings of
an anchor are equal, all but the first are repeats; where they differ, their strings are compared.

Occurrences of an anchor are only reduced and joined, so one that most documents share is no burden to a
single task: its surroundings are compared string by string once they are too many for one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from quillspark.llm.word_hashes import BASE, INVERSE, mix, powers
from quillspark.session import fresh_dir, work_dir
from quillspark.tables import read_table

LENGTH = 100
GRAM = 24
#: Grams in a string, and bytes that a string can reach before an anchor.
GRAMS = LENGTH - GRAM + 1
#: Surroundings of one anchor that are compared within a group.
GROUP_ROWS = 2000
#: Texts whose surroundings are cut out before they are passed on.
TEXTS_AT_ONCE = 256
#: Rows sent to a Python worker at once; a row can hold all surroundings of an anchor.
BATCH_ROWS = 500


class Rolling:
    """Hashes of the substrings of a byte array."""

    def __init__(self, raw: np.ndarray):
        self.inverse = powers(INVERSE, len(raw) + 1)
        weighted = (raw.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(raw) + 1)[: len(raw)]
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(weighted)])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all substrings of ``length`` bytes, by start."""
        found = self.sums[length:] - self.sums[:-length]
        return mix(found * self.inverse[: len(found)])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts]) ^ (ends - starts).astype(np.uint64)


def sliding(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours, by doubling."""
    done, out = 1, values
    while done * 2 <= width:
        out, done = best(out[:-done], out[done:]), done * 2
    return best(out[: len(values) - width + 1], out[width - done :]) if width > done else out


def anchors(text: Rolling) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are the least of some string; ties all count."""
    grams = text.every(GRAM)
    least = sliding(grams, GRAMS, np.minimum)
    edge = np.zeros(GRAMS - 1, dtype=np.uint64)
    places = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), GRAMS, np.maximum) == grams)
    return places, grams[places]


def surroundings(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all strings that hold the anchors at ``places``."""
    return np.maximum(places - (LENGTH - GRAM), 0), np.minimum(places + LENGTH, length)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), dtype=np.uint8)


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, version, text in zip(batch["doc_id"], batch["version"], batch["text"]):
            raw = _bytes(text)
            if len(raw) >= LENGTH:
                rolling = Rolling(raw)
                places, grams = anchors(rolling)
                low, high = surroundings(places, len(raw))
                # With the distance, as in _strings_around: two places in a short text can both be surrounded by all of it.
                around = mix(rolling.between(low, high) + (places - low).astype(np.uint64))
                # The text's version and the place share a number, which orders like the pair.
                spots = (np.int64(version) << 32) | places
                rows.append((grams.view(np.int64), around.view(np.int64), np.full(len(spots), doc_id), spots))
        if rows:
            yield pd.DataFrame(dict(zip(("anchor", "around", "doc_id", "spot"), map(np.concatenate, zip(*rows)))))


def runs(repeated: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges covered by the strings at ``starts`` marked as repeated; starts are consecutive."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
    return [(int(starts[a]), int(starts[b - 1]) + LENGTH) for a, b in zip(edges[::2], edges[1::2])]


def _strings_around(raw: bytes, before: int) -> np.ndarray:
    """Hashes of the strings of ``raw``, each with its distance to the anchor ``before`` bytes from the start.

    Surroundings of neighbouring anchors overlap. With the distance, a string is not taken for its own repeat.
    """
    strings = Rolling(np.frombuffer(raw, dtype=np.uint8)).every(LENGTH)
    return mix(strings + np.arange(before, before - len(strings), -1).astype(np.uint64))


def _compare_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges around each occurrence of an anchor whose strings an earlier occurrence has."""
    for batch in batches:
        found = []
        for docs, spots, lows, parts in zip(batch["doc_ids"], batch["spots"], batch["lows"], batch["parts"]):
            order = np.lexsort((spots, docs))
            # Rows that repeat a document give its occurrences again.
            again = (docs[order[1:]] == docs[order[:-1]]) & (spots[order[1:]] == spots[order[:-1]])
            order = order[np.concatenate([[True], ~again])]
            strings = [_strings_around(parts[i], int(spots[i] & 0xFFFFFFFF) - int(lows[i])) for i in order]
            _, first = np.unique(np.concatenate(strings), return_index=True)
            seen = np.ones(sum(map(len, strings)), dtype=bool)
            seen[first] = False
            at = 0
            for i, own in zip(order, strings):
                repeated = seen[at : at + len(own)]
                at += len(own)
                if repeated.any():
                    found += [(docs[i], spots[i], *ends) for ends in runs(repeated, np.arange(len(own)) + lows[i])]
        if found:
            yield pd.DataFrame(found, columns=["doc_id", "spot", "low", "high"])


@F.pandas_udf(ArrayType(LongType()))
def _string_hashes(parts: pd.Series, before: pd.Series) -> pd.Series:
    return pd.Series([_strings_around(*pair).view(np.int64) for pair in zip(parts, before)])


def _cut_surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            part, lows, cut = batch.iloc[start : start + TEXTS_AT_ONCE], [], []
            for text, spots in zip(part["text"], part["spots"]):
                raw = text.encode()
                low, high = surroundings(spots & 0xFFFFFFFF, len(raw))
                lows.append(low)
                cut += [raw[a:b] for a, b in zip(low, high)]
            yield pd.DataFrame({
                "anchor": np.concatenate(list(part["anchors"])), "doc_id": np.repeat(part["doc_id"].to_numpy(), part["spots"].map(len)),
                "spot": np.concatenate(list(part["spots"])), "low": np.concatenate(lows), "bytes": cut,
            })


@F.pandas_udf(StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary"))
def _remove(texts: pd.Series, covered: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    def one(text: str | None, spots: np.ndarray | None, pairs: list[dict] | None) -> tuple:
        raw = _bytes(text)
        low, high = surroundings(np.asarray([] if spots is None else spots, dtype=np.int64) & 0xFFFFFFFF, len(raw))
        pairs = [] if pairs is None else pairs
        change = np.zeros(len(raw) + 1, dtype=np.int64)
        np.add.at(change, np.concatenate([low, np.array([p["low"] for p in pairs], dtype=np.int64)]), 1)
        np.add.at(change, np.concatenate([high, np.array([p["high"] for p in pairs], dtype=np.int64)]), -1)
        gone = np.cumsum(change)[:-1] > 0
        spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
        return len(raw), int(gone.sum()), spans, raw[~gone].tobytes()

    return pd.DataFrame([one(*row) for row in zip(texts, covered, ranges)], columns=["n_bytes", "n_removed", "n_spans", "kept"])


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within this, actions send ``BATCH_ROWS`` rows at a time to Python workers."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` without the bytes of strings that start earlier in the documents.

    A string of ``LENGTH`` bytes starts earlier in a document with a smaller integer ``doc_id``, or before in the
    same one; strings are judged on the input, and matches never cross documents. Returns ``doc_id``, ``n_bytes``
    and ``n_removed`` of the text's UTF-8 bytes, ``n_spans`` (unbroken runs removed) and ``kept`` (the other bytes).

    Null texts count as empty, and texts shorter than ``LENGTH`` stay whole. A null id comes before all others.
    Rows that repeat both id and text count as one document and keep the same bytes; different texts with one
    id are ordered by a hash. Equality is that of two 64-bit hashes. Other columns are ignored.
    """
    work_dir(docs.sparkSession)
    own_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long"))
    texts = docs.select(own_id.alias("doc_id"), F.shiftrightunsigned(F.xxhash64("text"), 33).alias("version"), "text")
    # Dealt out once, for both the counts of anchors and the join with them.
    found = texts.mapInPandas(_anchor_rows, "anchor long, around long, doc_id long, spot long").repartition("anchor")
    at = F.struct("doc_id", "spot")
    repeated = (
        found.groupBy("anchor")
        .agg(F.min(at).alias("first"), F.max(at).alias("last"), (F.min("around") != F.max("around")).alias("mixed"))
        .where(F.col("first") != F.col("last"))
        .select("anchor", "first", "mixed")
    )
    # Written as a table rather than a checkpoint, which would take several times the disk.
    path = fresh_dir(docs.sparkSession, "repeated-anchors")
    only_mixed = [F.when(F.col("mixed"), F.col(c)).alias(c) for c in ("anchor", "around")]
    kept = found.join(repeated, "anchor").where("mixed or struct(doc_id, spot) != first").select("doc_id", "spot", "mixed", *only_mixed)
    with small_batches(docs.sparkSession):
        kept.write.parquet(path)
    places = docs.sparkSession.read.parquet(path)
    mixed = places.where("mixed").drop("mixed")
    firsts = mixed.groupBy("anchor", "around").agg(F.min(at).alias("first")).checkpoint()
    later = mixed.join(firsts, ["anchor", "around"]).where("struct(doc_id, spot) != first")
    covered = places.where("not mixed").select("doc_id", "spot").unionByName(later.select("doc_id", "spot"))

    by_text = lambda rows: rows.groupBy("doc_id", F.shiftright("spot", 32).alias("version"))
    sizes = firsts.groupBy("anchor").agg((F.count(F.lit(1)) <= GROUP_ROWS).alias("grouped"))
    sized = firsts.select("anchor", "first.*").join(sizes, "anchor")

    def around(rows: DataFrame) -> DataFrame:
        wanted = by_text(rows).agg(F.collect_list("anchor").alias("anchors"), F.collect_list("spot").alias("spots"))
        found = texts.join(wanted, ["doc_id", "version"]).select("doc_id", "text", "anchors", "spots")
        return found.mapInPandas(_cut_surroundings, "anchor long, doc_id long, spot long, low int, bytes binary")

    lists = {"doc_id": "doc_ids", "spot": "spots", "low": "lows", "bytes": "parts"}
    groups = around(sized.where("grouped")).groupBy("anchor").agg(*(F.collect_list(c).alias(name) for c, name in lists.items()))
    compared = groups.drop("anchor").mapInPandas(_compare_groups, "doc_id long, spot long, low int, high int")
    strings = around(sized.where("not grouped")).select("anchor", "doc_id", "spot", "low", F.posexplode(_string_hashes("bytes", F.col("spot").bitwiseAND(0xFFFFFFFF) - F.col("low"))).alias("i", "string"))
    strings = strings.select("anchor", "string", "doc_id", "spot", (F.col("low") + F.col("i")).cast("int").alias("start")).repartition("anchor", "string")
    earliest = strings.groupBy("anchor", "string").agg(F.min(F.struct("doc_id", "spot", "start")).alias("first"))
    alone = strings.join(earliest, ["anchor", "string"]).where("struct(doc_id, spot, start) != first")
    # Written before the texts are cut, and one after the other, so that the steps do not take memory and disk at the same time.
    path = fresh_dir(docs.sparkSession, "repeated-ranges")
    with small_batches(docs.sparkSession):
        compared.write.parquet(path)
        alone.select("doc_id", "spot", F.col("start").alias("low"), (F.col("start") + LENGTH).alias("high")).write.mode("append").parquet(path)
    ranges = docs.sparkSession.read.parquet(path)

    whole = by_text(covered).agg(F.collect_list("spot").alias("covered"))
    parts = by_text(ranges).agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    gone = whole.join(parts, ["doc_id", "version"], "full")
    cleaned = docs.select("doc_id", "text", own_id.alias("own_id"), F.shiftrightunsigned(F.xxhash64("text"), 33).alias("version"))
    result = cleaned.join(gone.withColumnRenamed("doc_id", "own_id"), ["own_id", "version"], "left")
    return result.select("doc_id", _remove("text", "covered", "ranges").alias("r")).select("doc_id", "r.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as repeats, in how many runs, and a digest of the rest."""
    cleaned = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
