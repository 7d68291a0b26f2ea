"""Text operators against brute force on small rows, made up for the tests, with odd cases."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, size int, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared lines, nulls, blanks and a long text; names clash with columns in use."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(2, 7)))
    line = lambda n: " ".join(word() for _ in range(n)) + "."
    texts = ["\n".join(line(pick.randint(5, 15)) for _ in range(6)) for _ in range(30)]
    texts += [texts[0], texts[0] + " End.", texts[1].replace("a", "b", 2), texts[2] + "\n" + texts[3], "\n".join(texts[:12])]
    texts += [None, "", " \n\t", "one", "one", "x" * 300, "日本語 テキスト", "\n\n\n"]
    out = [(i, t, "xx", None if i % 7 == 0 else f"s{i % 3}", 1, "k") for i, t in enumerate(texts)]
    return out + [out[4], (None, texts[5], None, "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets(docs, empty, rows):
    from quillspark.llm.mixing import mix_sources, shuffled_shards, word_targets

    assert word_targets([10, 100], [5, 1], 3) == [30, 80]
    mix = mix_sources(docs, block_words=16, shard_blocks=8)
    pieces = mix.collect()
    taken = Counter()
    for p in pieces:
        taken[p.source] += p.n_words
        assert len(WORD.findall(p.text or "")) == p.n_words or p.shard is None
    assert all(abs(taken[p.source] - p.target) <= 1 for p in pieces)
    by_shard = Counter()
    for p in pieces:
        by_shard[p.shard] += p.n_words
    assert len(by_shard) > 5 and max(by_shard.values()) <= 9 * 16
    assert {r.doc_id for r in pieces} == {r[0] for r in rows}
    assert sorted(map(str, pieces)) == sorted(map(str, mix_sources(docs, block_words=16, shard_blocks=8).collect()))
    assert shuffled_shards(mix).count() == sum(p.shard is not None for p in pieces)
    assert mix_sources(empty).count() == 0


def test_bpe_equals_direct_coding(docs, empty):
    from quillspark.llm.bpe import TreeCodec, encode_documents, read_ranks

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for r in encode_documents(docs, path).collect():
        assert bytes(r.decoded) == (r.text or "").encode()
    assert encode_documents(empty, path).count() == 0
    codec, pick = TreeCodec(read_ranks(path), leaf_chars=5), random.Random(1)
    for _ in range(300):
        text = "".join(pick.choice(["ab", " ", "\n", "12", "'s", "é", "...", "the", " "]) for _ in range(60))
        assert codec.encode(text).tolist() == codec.codec.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()


def test_repeated_passages_against_brute_force(docs, empty):
    from quillspark.llm.line_chunks import remove_repeated_chunks

    got = {r.doc_id: r for r in remove_repeated_chunks(docs).collect()}
    seen, removed = {}, 0
    for doc_id, text in sorted({(r.doc_id, r.text) for r in docs.collect()}, key=lambda r: (r[0] is not None, r[0])):
        lines = re.split(r"\n(?=[^\S\n]*\S)", text or "")
        plain, gone = [x.rstrip() for x in lines], set()
        for i, line in enumerate(plain):
            for size in (1, 2):
                passage = tuple(plain[i : i + size])
                if len(passage) == size and line and (size == 2 or len(line.split()) > 50 or len(line) > 300):
                    first = seen.setdefault(passage, (doc_id, i))
                    if first[0] != doc_id or i >= first[1] + size:
                        gone.update(range(i, i + size))
        assert got[doc_id].text == (None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))
        removed += got[doc_id].n_removed
    assert removed > 20
    assert remove_repeated_chunks(empty).count() == 0


def test_planted_passages_are_removed(spark):
    """Passages of 2 to 7 lines and a long line, made up for the test, at shifting places in different documents."""
    from quillspark.llm.line_chunks import remove_repeated_chunks

    passages = {n: [f"Line {i} of the notice with {n} lines." for i in range(n)] for n in range(2, 8)} | {1: [" ".join(f"word{i}" for i in range(51))]}
    rows, want = [], {}
    for n, passage in passages.items():
        for copy in range(5):
            own = [f"Own line {i} of text {copy} on {n}." for i in range(6)]
            rows.append((10 * n + copy, "\n".join(own[:copy] + passage + own[copy:])))
            want[10 * n + copy] = ("\n".join(own[:copy] + passage * (copy == 0) + own[copy:]), n * (copy > 0))
    rows.append((100, "la\nla\nla"))
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == want | {100: ("la\nla\nla", 0)}


def test_long_copies_take_time_in_proportion_to_their_lines(spark):
    """A made-up text of many lines and its copy; keeping all lines beside every repeated passage fills the memory."""
    from quillspark.llm.line_chunks import remove_repeated_chunks

    text = "\n".join(f"Entry {i} of a long list, with a few more words." for i in range(20_000))
    start = time.monotonic()
    got = remove_repeated_chunks(spark.createDataFrame([(1, text), (2, text + "\nThe end.")], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in got} == {1: (text, 20_000, 0), 2: ("The end.", 20_001, 20_000)}
    assert time.monotonic() - start < 45


def test_repeated_strings_against_brute_force(docs, empty, monkeypatch):
    from quillspark.llm import repeated_strings

    # Made up: short texts that repeat a phrase, some without an earlier string of 100 bytes.
    phrases = [(100 + i, ("Click here to subscribe now! " * 9)[i : i + n]) for i, n in enumerate((116, 100, 130, 176, 177, 210))]
    phrases += [(200 + n, f"{n} bottles on the wall, " * 7) for n in (10, 11)] + [(300, "ab" * 70)]
    docs = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(phrases, "doc_id long, text string"))
    want, seen = {}, set()
    for doc_id, text in sorted({(r.doc_id, r.text or "") for r in docs.collect()}, key=lambda r: (r[0] is not None, r[0])):
        raw, gone = text.encode(), set()
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(raw[i : i + 100])
        want[doc_id] = (len(raw), len(gone), bytes(b for i, b in enumerate(raw) if i not in gone))
    for limit in (2000, 2):
        monkeypatch.setattr(repeated_strings, "GROUP_ROWS", limit)
        got = repeated_strings.remove_repeated_strings(docs).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == want and len(got) == docs.count()
    assert repeated_strings.remove_repeated_strings(empty).count() == 0


def test_anchors_are_found_once(spark, monkeypatch):
    from quillspark.llm import repeated_strings

    read, find = spark.sparkContext.accumulator(0), repeated_strings._anchor_rows

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield from find([batch])

    monkeypatch.setattr(repeated_strings, "_anchor_rows", counted)
    rows = [(i, f"{i} " + " ".join(f"word{n}" for n in range(40))) for i in range(6)]
    got = repeated_strings.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.n_removed > 0 for r in got) == 5 and read.value == 6


def test_texts_reach_workers_in_batches_of_few_bytes(spark, tmp_path):
    from quillspark.llm.bpe import encode_documents

    (tmp_path / "ranks").write_text("YQ== 0\n")
    coded = encode_documents(spark.createDataFrame([(1, "aaa")], "doc_id long, text string"), str(tmp_path / "ranks"))
    assert coded.first().ids == [0, 0, 0]
    assert int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")) <= 4 << 20


def test_languages_are_learned(spark, docs, empty):
    from quillspark.llm.language_id import identify, learn

    labeled = [(i, f"{w} {w}en {i}", lang) for i in range(40) for lang, w in (("aa", "kolata mi"), ("bb", "zuzu erenu"))]
    model = learn(spark.createDataFrame(labeled, "doc_id long, text string, lang string"))
    texts = [("kolata",), ("ZUZU erenu!",), (None,), ("12 !",), ("",), ("ж",)]
    got = identify(spark.createDataFrame(texts, "text string"), model).collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got)
    assert identify(docs, learn(empty)).where("lang_pred != 'und'").count() == 0


def test_shards_fit(docs, empty):
    from quillspark.llm.sharding import shard_documents

    many = docs.where("doc_id < 30").unionByName(docs.where("doc_id = 4")).crossJoin(docs.sparkSession.range(3)).drop("id")
    sizes, rows = Counter(), shard_documents(many, 1500).collect()
    for r in rows:
        sizes[r.shard] += r.n_bytes
    assert len(rows) == many.count() and max(sizes.values()) <= 1500
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert {r.shard for r in shard_documents(docs).collect()} == {""}
    assert shard_documents(empty).count() == 0


def test_quality_measures_and_votes(docs, empty):
    from quillspark.llm.quality_votes import estimate_accuracies, judge_quality

    for r in judge_quality(docs.where("doc_id is not null")).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = WORD.findall(r.text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines)) and 0 <= r.quality <= 1
    assert judge_quality(empty).count() == 0
    # Two rules agree on a tenth of the documents; the third votes good on everything.
    model = estimate_accuracies([([1, 1, 1], 900), ([-1, -1, 1], 100)])
    assert model.good > 0.85 and model.weights(0)[0] < -3 and abs(model.weights(2)[2]) < 0.5


def test_quotations_are_linked(spark):
    from quillspark.llm.quotation import link_quotations

    rows = [
        ("a", 1, "user", "Where is it?\nTell me."), ("b", 2, "helper", "Here.\n\nOn Monday, Ann wrote:\n> where is it?\n> Tell  me."),
        ("c", 3, "user", "Thanks\n> Here.\n> > Where is it?\n> > Tell me."), ("d", 4, "user", "> never sent\nHm"), ("e", 5, "user", None),
        ("b", 2, "helper", "Here.\n\nOn Monday, Ann wrote:\n> where is it?\n> Tell  me."),
    ]
    got = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in link_quotations(spark.createDataFrame(rows, "message_id string, sent int, role string, text string")).collect()}
    assert got == {
        "a": ("a", 0, None, "Where is it?\nTell me."), "b": ("a", 1, "a", "Here."), "c": ("a", 2, "b", "Thanks"),
        "d": ("d", 0, None, "Hm"), "e": ("e", 0, None, ""),
    }
    assert link_quotations(spark.createDataFrame([], "message_id string, sent int, role string, text string")).count() == 0


def test_partial_quotations_are_linked(spark):
    """Trimmed quotes and answers between quoted parts. The messages are made up for the test."""
    from quillspark.llm.quotation import link_quotations

    first = "Hello Ann,\n\nthe boxes came today. Two are wet.\nWho pays?\n\nShall I send them back?\n\nThanks"
    rows = [
        ("a", 1, first), ("b", 2, "Hello Ann,\n\nlunch at noon?\n\nThanks"),
        ("paragraph", 3, "Yes.\n> Shall I send them back?"), ("sentence", 4, "Oh no!\n> Two are wet."),
        ("between", 5, "> the boxes came today. Two are wet.\n> Who pays?\n\nWe do.\n\n> Shall I send them back?\n\nPlease."),
        ("two of them", 6, "> Who pays?\n>\n> Shall I send them back?\nNo idea."), ("most", 7, "> Hello Ann,\n>\n> lunch at noon?\nSure."),
        ("unknown", 8, "> This was never sent to anybody here.\n>\n> Thanks\nHm."),
    ]
    found = link_quotations(spark.createDataFrame([(i, t, "user", x) for i, t, x in rows], "message_id string, sent int, role string, text string"))
    got = {r.message_id: r.parent_id for r in found.collect()}
    assert got == {"a": None, "b": None, "paragraph": "a", "sentence": "a", "between": "a", "two of them": "a", "most": "b", "unknown": None}


def test_vector_search_against_brute_force(spark):
    from quillspark.llm.vector_search import top_k

    pick = random.Random(2)
    rows = [(i, [pick.choice([-0.5, 0.0, 0.25, 0.3]) for _ in range(6)]) for i in range(60)]
    odd = [(100, None), (101, [None] * 6), (102, [float("nan")] * 6), (103, [float("inf")] * 6)]
    got = top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5)
    whole = {i: [int(64 * x // 1) if x != 0.3 else 19 for x in v] for i, v in rows}
    want = set()
    for q in (0, 20, 40):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got.collect()} == want
    assert top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
