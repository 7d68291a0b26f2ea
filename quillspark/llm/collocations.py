"""Collocations: short phrases whose words occur together far more often than their parts suggest.

Texts are read in shards. A shard's words are indexed like an FM-index: suffixes are sorted by their first
words, and the words before them make up the transform. Sorting its rows by that word maps the interval
of each phrase to those of all phrases that are one word longer to the left, with their counts. Counts are then
summed over the shards.

A phrase can only be frequent if the phrases within it are. So words are counted first, then pairs and so on, and only
intervals of phrases that may be frequent are extended. To shards, the frequent phrases are known by a bit
filter of fixed size: it may let a rare phrase pass, which then fails the exact count, but never stops a
frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quillspark.llm.word_hashes import mix, span_hashes
from quillspark.session import work_dir
from quillspark.tables import read_table

#: Bytes of text that a shard holds, and rows that are added to it at once.
SHARD_BYTES = 4 << 20
ROWS_AT_ONCE = 256
#: Phrases that are passed on at once.
PHRASES_AT_ONCE = 1 << 16
#: 64-bit words of the filter of frequent phrases: 8 MB.
FILTER_WORDS = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: What a byte is: 0 part of a word, 1 a space, 2 the end of a piece.
KINDS = np.zeros(256, dtype=np.int8)
KINDS[list(b" \t")] = 1
KINDS[list(b".,;:!?\n\v\f\r")] = 2

#: The same collocations in DuckDB, from all phrases.
COLLOCATIONS_SQL = r"""
with pieces as (
    select coalesce(lang, 'und') lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) piece
    from documents
), words as (
    select lang, list_filter(regexp_split_to_array(piece, '[\x20\x09]+'), lambda w: w <> '') w from pieces
), phrases as (
    select lang, w[i:i + k - 1] p, k from (select *, unnest(range(1, len(w) + 1)) i from words), (values (1), (2), (3)) sizes(k)
    where i + k - 1 <= len(w)
), counts as materialized (
    select lang, p, k, count(*)::hugeint f from phrases group by all
), totals as (
    select lang, sum(f)::bigint n from counts where k = 1 group by lang
), candidates as (
    select * from counts where k > 1 and f >= 10
), cuts as (
    select c.lang, c.p, c.k, c.f a, l.f l, r.f r, cut, 1000000 * c.f * c.f // (l.f * r.f) score
    from (select *, unnest(range(1, k)) cut from candidates) c
    join counts l on l.lang = c.lang and l.p = c.p[:cut]
    join counts r on r.lang = c.lang and r.p = c.p[cut + 1:]
), lowest as (
    select * from cuts qualify row_number() over (partition by lang, p order by score, cut) = 1
), inner_pairs as (
    select lang, unnest([p[1:2], p[2:3]]) p, f from candidates where k = 3
), longer as (
    select lang, p, max(f) f from inner_pairs group by all
), kept as (
    select w.*, array_to_string(w.p, ' ') phrase from lowest w left join longer o on w.k = 2 and o.lang = w.lang and o.p = w.p
    where o.f is null or 100 * o.f < 50 * w.a
)
select lang, row_number() over (partition by lang order by score desc, a desc, phrase) as rank, phrase,
    a::bigint a, l::bigint l, r::bigint r, n, score::bigint score
from kept join totals using (lang) qualify rank <= 2000
"""


def letters_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a ``large_string`` array that is no slice, and where each text starts and ends."""
    _, offsets, letters = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[: len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    return np.frombuffer(letters or b"", dtype=np.uint8)[: ends[-1]], ends


def read_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts as numbers from 1, with 0 between pieces, and the words that they stand for."""
    lines = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string()), *(pa.scalar(end, pa.large_string()) for end in ("", "\n")))
    raw, _ = letters_of(lines)
    kinds = KINDS[raw]
    inside = kinds == 0
    starts = kinds == 2
    starts[1:] |= inside[1:] & ~inside[:-1]
    starts[:1] |= inside[:1]
    solid = kinds != 1
    letters, starts = raw[solid], starts[solid]
    offsets = np.append(np.flatnonzero(starts), len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    numbers = words.indices.to_numpy() + np.int32(1)
    numbers[KINDS[letters[offsets[:-1]]] == 2] = 0
    return numbers, words.dictionary


def hashes_of(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word."""
    letters, ends = letters_of(words)
    return span_hashes(letters, ends[:-1], ends[1:])


def passes(bits: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Which phrases, given by their hashes, may be frequent."""
    at = mix(phrases)
    return (bits[at % np.uint64(FILTER_WORDS)] >> (at >> np.uint64(58))) & np.uint64(1) == 1


def phrase_counts(numbers: np.ndarray, names: np.ndarray, size: int, bits: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``size`` words, one row of numbers each, and how often they occur.

    ``names`` holds the words' hashes. Left out are phrases of which a part does not pass the filter ``bits``.
    """
    # Intervals of single words among the suffixes, which are sorted by as many words as a later step needs.
    order = np.argsort(numbers, kind="stable")
    if size > 2:
        rank = numbers
        for _ in range(size - 2):
            key = numbers * (np.int64(rank.max(initial=0)) + 1) + np.append(rank[1:], 0)
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(key)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
            del key
    before = numbers[order - 1]
    del order
    by_word = np.argsort(before, kind="stable").astype(np.int32) if size > 1 else None
    first, counts = np.unique(numbers, return_counts=True)
    phrases, full, head = first[:, None], np.append(np.uint64(0), names)[first], np.zeros(len(first), dtype=np.uint64)
    kept = first > 0
    for length in range(1, size):
        kept &= passes(bits, full)
        interval = np.repeat(np.where(kept, np.arange(len(counts), dtype=np.int32), np.int32(-1)), counts)
        # Rows in the order of the word before them: the next intervals are runs of one word and one old interval.
        word, old = before[by_word], interval[by_word]
        edges = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (old[1:] != old[:-1])))
        word, old, counts = word[edges], old[edges], np.diff(np.append(edges, len(by_word)))
        name = np.append(np.uint64(0), names)[word]
        phrases, full, head = np.column_stack([word, phrases[old]]), name + FACTOR * full[old], name + FACTOR * head[old]
        # The part without the last word must be frequent too.
        kept = (word > 0) & (old >= 0) & passes(bits, head)
    return phrases[kept], counts[kept]


def count_phrases(texts: DataFrame, size: int, bits: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, n`` for all phrases of ``size`` words that may be frequent, summed over the shards.

    With single words comes the empty phrase, which counts all of a language's words.
    """
    known = texts.sparkSession.sparkContext.broadcast(bits)

    def count_shard(shard: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(shard)
        for lang in pc.unique(rows["lang"]).to_pylist():
            numbers, words = read_words(rows.filter(pc.equal(rows["lang"], lang))["text"].combine_chunks())
            phrases, counts = phrase_counts(numbers, hashes_of(words), size, known.value)
            columns = [words.take(pa.array(column - 1)) for column in phrases.T]
            text = pc.binary_join_element_wise(*columns, pa.scalar(" ", pa.large_string())).cast(pa.string()) if len(counts) else pa.array([], pa.string())
            if size == 1:
                text, counts = pa.concat_arrays([text, pa.array([""])]), np.append(counts, counts.sum())
            for low in range(0, len(text), PHRASES_AT_ONCE):
                some = text[low : low + PHRASES_AT_ONCE]
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(some)), some, pa.array(counts[low : low + len(some)], pa.int64())], ["lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = [], 0
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                shard.append(batch.slice(low, ROWS_AT_ONCE))
                held += shard[-1].nbytes
                if held >= SHARD_BYTES:
                    yield from count_shard(shard)
                    shard, held = [], 0
        if shard:
            yield from count_shard(shard)

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


@F.pandas_udf(LongType())
def _filter_place(phrases: pd.Series) -> pd.Series:
    numbers, words = read_words(pa.array(phrases, pa.string()))
    names, ends = np.append(np.uint64(0), hashes_of(words)), np.flatnonzero(numbers == 0)
    starts = np.append(0, ends[:-1] + 1)
    full = np.zeros(len(ends), dtype=np.uint64)
    for back in range(1, int((ends - starts).max(initial=0)) + 1):
        inside = ends - back >= starts
        full[inside] = names[numbers[ends[inside] - back]] + FACTOR * full[inside]
    at = mix(full)
    return pd.Series((at % np.uint64(FILTER_WORDS) * np.uint64(64) + (at >> np.uint64(58))).astype(np.int64))


def filter_of(phrases: DataFrame, bits: np.ndarray) -> np.ndarray:
    """``bits`` with the bits of these phrases set; Spark returns at most ``FILTER_WORDS`` rows."""
    places = phrases.select(_filter_place("phrase").alias("place"))
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    bits = bits.copy()
    bits[words["word"].to_numpy()] |= words["bits"].to_numpy().view(np.uint64)
    return bits


def collocations(docs: DataFrame, max_words: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of 2 to ``max_words`` words for each language of ``docs(lang, text)``.

    ASCII letters count as lower case. Phrases do not cross line ends or the marks ``. , ; : ! ?``. A phrase that occurs
    ``a`` times, at least ``least``, is cut in two parts that occur ``l`` and ``r`` times, and its score is the whole part of
    1,000,000 a^2 / (l r) at the lowest-scoring cut. Left out are phrases within a longer frequent one that occurs at
    least ``covered`` percent as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is the number of the language's words. Ties go to the more
    frequent phrase, then by text. A null language counts as ``und``; null and empty texts have no words. Other
    columns are ignored.
    """
    work_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    bits, frequent = np.zeros(FILTER_WORDS, dtype=np.uint64), []
    for size in range(1, max_words + 1):
        counted = count_phrases(texts, size, bits).where((F.col("n") >= least) | (F.col("phrase") == ""))
        frequent.append(counted.checkpoint())
        if size < max_words:
            bits = filter_of(frequent[-1].where("phrase != ''"), bits)

    counts = reduce(DataFrame.union, frequent)
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    candidates = reduce(DataFrame.union, frequent[1:]).withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " "))
    n_words = F.size("words")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1))).select(
        "lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("left"), joined(F.col("cut") + 1, n_words - F.col("cut")).alias("right")
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # The products are decimals of up to 38 digits.
    score = F.expr("1000000BD * (cast(a as decimal(20,0)) * a) div (cast(l as decimal(20,0)) * r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    parts = F.flatten(F.transform(F.sequence(F.lit(2), n_words - 1), lambda k: F.transform(F.sequence(F.lit(1), n_words - k + 1), lambda i: joined(i, k))))
    longer = candidates.where(n_words > 2).select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.col("longest").isNull() | (100 * F.col("longest") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = frequent[0].where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
