"""Conversation repair against a search through all edits. The turns are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from quillspark.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, conversation string"
COSTS = {"I": 5, "D": 2, "R": 1, "K": 0}


def cheapest(rows):
    """Cost, edits and repaired rows by trying all edits of up to two inserted rows per gap."""
    seen, kept = set(), []
    for role, text in rows:
        fault = "blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen else None
        if not fault and text.rstrip(" \t\n\v\f\r")[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        kept.append((role, text, fault))
    # Every reachable list of initials, with the cheapest edits and rows that give it.
    paths = {"": (0, "", ())}

    def extend(found, initials, path):
        if re.fullmatch("s?(ua)*u?", initials) and (initials not in found or path[:2] < found[initials][:2]):
            found[initials] = path

    def inserted(paths):
        for _ in range(2):
            found = dict(paths)
            for initials, (cost, edits, out) in paths.items():
                for role in ("user", "assistant"):
                    extend(found, initials + role[0], (cost + 5, edits + "I", out + ((role, ""),)))
            paths = found
        return paths

    for role, text, fault in kept:
        found = {}
        for initials, (cost, edits, out) in inserted(paths).items():
            extend(found, initials, (cost + 2, edits + "D", out))
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                extend(found, initials + role[:1], (cost + extra, edits + "K", out + ((role, text),)))
                for new in ("user", "assistant"):
                    extend(found, initials + new[0], (cost + 1 + extra, edits + "R", out + ((new, text),)))
        paths = found
    cost, edits, out = min(p for initials, p in inserted(paths).items() if re.fullmatch("(s?(ua)+)?", initials))
    return cost, edits, sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def report(spark, rows):
    return {r.conv_id: r for r in turn_repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool"], ["Yes.", "No!", "So", "", "Why? ", "Well."]
    made_up = {
        c: sorted((t, rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Line {c} {t}.") for t in rng.sample(range(9), rng.randint(1, 6)))
        for c in range(150)
    }
    found = report(spark, [(c, *row, "x") for c, turns in made_up.items() for row in turns])
    for c, turns in made_up.items():
        assert (found[c].cost, found[c].audit, found[c].repaired_sha256) == cheapest([row[1:] for row in turns]), turns
        assert found[c].gaps == turns[-1][0] - turns[0][0] + 1 - len(turns)


def test_faults_and_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello", "x"), (1, 1, "user", "Hello", "x"), (1, 5, "assistant", " \n", "x"),
        (None, None, None, None, "x"), (None, 2, "user", "A.", "x"), (None, None, "assistant", "B.", "x"),
        (3, 4, "user", "Is it? \n", "x"), (3, 5, "assistant", "It is.", "x"),
    ]
    found = report(spark, rows)
    assert [found[1][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [3, 1, 1, 1, 1]
    assert (found[1].cost, found[1].audit) == (8, "DDDD")
    assert [found[None][c] for c in ("gaps", "blank", "illegal", "audit")] == [0, 1, 1, "DRR"]
    assert (found[3].cost, found[3].audit, found[3].repaired_sha256) == (0, "KK", sha256(b"user:Is it? \n\nassistant:It is.").hexdigest())
    assert report(spark, []) == {}


@pytest.mark.parametrize("spool_bytes", [64, 4 << 20])
def test_long_conversations_go_to_files(spark, monkeypatch, spool_bytes):
    monkeypatch.setattr(turn_repair, "SPOOL_BYTES", spool_bytes)
    monkeypatch.setattr(turn_repair, "NOTES_AT_ONCE", 1000)
    n = 25_000
    long_text = "word " * 200_000 + "."
    rows = [(7, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}." if t else long_text, "x") for t in range(n)]
    found = report(spark, rows)[7]
    assert (found.cost, found.audit) == (0, "K" * n)
    assert found.repaired_sha256 == sha256("\n".join(f"{r[2]}:{r[3]}" for r in rows).encode()).hexdigest()


def test_repaired_rows(spark):
    rows = [(1, 0, "user", "A?", "x"), (1, 1, "user", "B.", "x"), (1, 2, "assistant", "C", "x"), (2, 0, "user", "Hi", "x")]
    repaired = turn_repair.repaired_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "turn").collect()
    assert [tuple(r) for r in repaired] == [(1, 0, "user", "A?", "K"), (1, 1, "assistant", "B.", "R")]
