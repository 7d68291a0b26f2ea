"""Language identification with Bloom filters that hold a bit per language.

Each language's frequent letter trigrams are put in one bit-sliced Bloom filter: a slot is a
row of bits, one per language, so reading a trigram's slots and combining them by AND gives
all languages that contain it. A text's trigrams are counted per language, the counts are
corrected for the filter's known rate of false positives, and the largest decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.tables import read_table

UNKNOWN = "und"
SLOTS = 1 << 20
PROBES = 3
NOT_LETTERS = re.compile(r"[\W\d_]+")
CHUNK_CHARS = 1 << 20


def trigrams(text: str) -> np.ndarray:
    """64-bit hashes of the letter trigrams of a text, words set off by single spaces."""
    letters = NOT_LETTERS.sub(" ", f" {text.lower()} ")
    code = np.frombuffer(letters.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    gram = (code[:-2] << np.uint64(42)) ^ (code[1:-1] << np.uint64(21)) ^ code[2:]
    gram = gram * np.uint64(0x9E3779B97F4A7C15)
    gram ^= gram >> np.uint64(29)
    return gram * np.uint64(0xBF58476D1CE4E5B9)


def slots(grams: np.ndarray) -> list[np.ndarray]:
    """The filter slots of every trigram, one array per probe."""
    return [((grams >> np.uint64(4 + 20 * i)) & np.uint64(SLOTS - 1)).astype(np.int64) for i in range(PROBES)]


@dataclass
class LanguageFilter:
    """``bits`` has a row per slot and a bit per language, in the order of ``languages``."""

    languages: list[str]
    bits: np.ndarray

    def false_positives(self) -> np.ndarray:
        """For each language, the chance that an unseen trigram seems to be in it."""
        filled = [np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64) for part in np.array_split(self.bits, 16)]
        return ((np.sum(filled, axis=0) / SLOTS) ** PROBES)[: len(self.languages)]

    def count(self, grams: np.ndarray) -> np.ndarray:
        """How many of ``grams`` each language seems to contain."""
        first, *rest = slots(grams)
        found = self.bits[first]
        for slot in rest:
            found &= self.bits[slot]
        each = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
        return np.concatenate([np.bincount(column, minlength=256) @ each for column in found.T])[: len(self.languages)]


def build_filter(grams: dict[str, np.ndarray]) -> LanguageFilter:
    """A filter from each language's trigram hashes."""
    languages = sorted(grams)
    bits = np.zeros((SLOTS, max(1, -(-len(languages) // 8))), dtype=np.uint8)
    for i, language in enumerate(languages):
        for slot in slots(grams[language]):
            bits[slot, i // 8] |= np.uint8(128 >> i % 8)
    return LanguageFilter(languages, bits)


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            for _, part in texts.groupby(texts.str.len().cumsum() // CHUNK_CHARS):
                gram, count = np.unique(np.concatenate([trigrams(t) for t in part]), return_counts=True)
                yield pd.DataFrame({"lang": language, "gram": gram.view(np.int64), "n": count})


def learn(labeled: DataFrame, rows_per_language: int = 50_000, least_share: float = 5e-5, loan_share: float = 0.05) -> LanguageFilter:
    """Learn a filter from ``labeled(doc_id, lang, text)``; rows with a null are left out.

    A language is learned from about ``rows_per_language`` of its rows at most, chosen by a hash
    of their ids. Its filter takes the trigrams that make up at least ``least_share`` of its
    trigrams, hence 1 / ``least_share`` at most, and at least ``loan_share`` of the share that
    they have in any other language, so that quotations do not count.
    """
    rows = labeled.select("doc_id", "lang", "text").dropna()
    counts = rows.groupBy("lang").count()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = rows.join(F.broadcast(counts), "lang").where(chance * F.col("count") < rows_per_language)
    grams = chosen.select("lang", "text").mapInPandas(_count_trigrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = grams.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= least_share)
    most = shares.groupBy("gram").agg(F.max("share").alias("most"))
    kept = shares.join(most, "gram").where(F.col("share") >= loan_share * F.col("most")).select("lang", "gram").toPandas()
    return build_filter({language: part.to_numpy().view(np.uint64) for language, part in kept.groupby("lang")["gram"]})


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs(doc_id, text)`` with ``lang_pred`` and ``score``, the share of the text's trigrams
    that the language contains.

    A text that is null or has no letter is ``und`` with score 0, and so is every text when no
    language was learned. Ties go to the first language by name; so does a text of unknown
    trigrams, with score 0. One row per input row; columns of those two names are replaced,
    all others are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.bits))

    @F.pandas_udf("lang_pred string, score double")
    def predict(parts: pd.Series) -> pd.DataFrame:
        own = LanguageFilter(*shared.value)
        chance = own.false_positives()

        def one(text: str | None) -> tuple[str, float]:
            if text is None or not own.languages:
                return UNKNOWN, 0.0
            seen, total = np.zeros(len(own.languages)), 0
            for at in range(0, len(text), CHUNK_CHARS):
                grams = trigrams(text[at : at + CHUNK_CHARS])
                seen, total = seen + own.count(grams), total + len(grams)
            share = np.clip((seen / max(1, total) - chance) / (1 - chance), 0, 1)
            best = int(np.argmax(share))
            return own.languages[best], float(share[best])

        return pd.DataFrame([one(t) for t in parts], columns=["lang_pred", "score"])

    # Texts without a letter are passed on as null.
    guess = predict(F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    return docs.withColumn("_guess", guess).withColumns({"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")}).drop("_guess")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a quarter of all, by the CRC of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_documents(docs: DataFrame) -> LanguageFilter:
    """Learn from the documents that are not held out."""
    return learn(docs.where(~held_out(F.col("doc_id"))))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, with a mark on those kept from learning."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs.select("doc_id", "text"), learn_from_documents(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
