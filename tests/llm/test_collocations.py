"""Collocations against counts of all phrases."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from quillspark.llm import collocations
from tests.oracle import compare, duck

SCHEMA = "doc_id long, lang string, text string, phrase string, n long"


def test_documents_match_reference_sql(spark, sf001, duck001):
    ok, message = compare(collocations.document_collocations(spark, sf001), duck001, collocations.COLLOCATIONS_SQL)
    assert ok, message


def test_small_shards_and_odd_texts_match_reference_sql(spark, tmp_tables, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 2000)
    monkeypatch.setattr(collocations, "ROWS_AT_ONCE", 5)
    rng = random.Random(1)
    words = ["New", "york", "City", "hall", "größe", "a b", "the", "of", "x" * 30, "\U0001f600"]
    piece = lambda: rng.choice(["new York city", "City\tHALL ", " the of the", "größe", *words])
    rows = [(i, rng.choice(["en", "de", None]), " ".join(piece() + rng.choice(["", "", "", ".", "\r\n", ";"]) for _ in range(rng.randint(0, 60))), "clash", 1) for i in range(150)]
    rows += [(900, "en", None, "clash", 1), (901, "fr", "", "clash", 1), (902, None, " \t.,\n", "clash", 1), (903, "en", "new york " * 500, "clash", 1), rows[0], rows[0]]
    folder = tmp_tables({"documents": spark.createDataFrame(rows, SCHEMA)})
    ok, message = compare(collocations.document_collocations(spark, folder), duck(folder), collocations.COLLOCATIONS_SQL)
    assert ok, message


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_extended_intervals_count_every_phrase():
    rng = np.random.default_rng(2)
    numbers = np.append(rng.integers(0, 5, 400), 0)
    names = rng.integers(1, 1 << 62, 4).astype(np.uint64)
    everything = np.full(collocations.FILTER_WORDS, ~np.uint64(0))
    for size in (1, 2, 3, 4):
        phrases, counts = collocations.phrase_counts(numbers, names, size, everything)
        expected = {}
        for i in range(len(numbers) - size + 1):
            phrase = tuple(numbers[i : i + size].tolist())
            if 0 not in phrase:
                expected[phrase] = expected.get(phrase, 0) + 1
        assert dict(zip(map(tuple, phrases.tolist()), counts.tolist())) == expected


def test_words_and_pieces():
    numbers, words = collocations.read_words(pa.array(["It IS, it\tis", None, "É é"]))
    text = ["|" if n == 0 else words[n - 1].as_py() for n in numbers.tolist()]
    assert text == ["it", "is", "|", "it", "is", "|", "|", "É", "é", "|"]


def test_very_long_text(spark):
    rows = [(1, "en", "one two " * 300_000, "clash", 1)]
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA)).orderBy("rank").collect()
    assert [tuple(r)[2:7] for r in found] == [(phrase, 299_999, 300_000, 300_000, 600_000) for phrase in ("one two one", "two one two")]
