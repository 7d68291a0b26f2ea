"""Repair of damaged conversations with the fewest edits.

A sound conversation has an optional system turn and then user and assistant turns in pairs. Rows are
dealt by conversation and sorted by turn, so each task reads its conversations as a stream. For every role
that the repaired text may have reached, the cheapest edits so far are kept; these few states pass from one
Arrow batch to the next. One byte a state and row notes where it came from. These notes, and the rows
that they will apply to, go to temporary files once a conversation outgrows memory.

Costs only matter relative to the cheapest state, and states that are far behind never win. There are
therefore few different steps, and each is worked out once.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import islice
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a conversation's rows, and of its notes, that stay in memory.
SPOOL_BYTES = 4 << 20
NOTES_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 1024
#: The role reached after a row of that role: 0 nothing yet, 1 system, 2 user, 3 assistant.
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The role reached after an inserted row, or one whose role is set as needed.
NEXT = (2, 2, 3, 2)
INSERT, DELETE, REROLE, UNFINISHED = 5, 2, 1, 5
EDITS = "DKR"
#: Inserted rows that close a conversation from each role, and the most that a state can be behind and still win.
CLOSING = (0, 2, 1, 0)
FURTHEST = 12
#: Cost and alphabetical place of the edits that lead to each role; at first there is only "nothing yet".
START = ((0, 0), None, None, None)


@lru_cache(maxsize=None)
def step(states: tuple, initial: str, fault: str | None) -> tuple[tuple, int, bytes]:
    """The states after one more row, what all of them cost more, and a note for each.

    A note holds the earlier state, the number of rows inserted before this one and the row's own edit.
    Of equally cheap edits the alphabetically first win. No edits of one state begin with all those
    of another, as they end with the row's own edit, so their order never changes later.
    """
    found: list[list] = [[], [], [], []]
    for state, (cost, place) in ((s, path) for s, path in enumerate(states) if path):
        reached = state
        for inserted in range(3):
            moves = [(0, reached, DELETE)]
            if fault in (None, "truncated"):
                extra = UNFINISHED if fault else 0
                moves.append((2, NEXT[reached], REROLE + extra))
                if (reached, initial) in FOLLOWS:
                    moves.append((1, FOLLOWS[reached, initial], extra))
            for edit, target, price in moves:
                text = "I" * inserted + EDITS[edit]
                found[target].append((cost + INSERT * inserted + price, place, text, state | inserted << 2 | edit << 4))
            reached = NEXT[reached]
    best = [min(options, default=None) for options in found]
    least = min(option[0] for option in best if option)
    order = sorted(option[1:3] for option in best if option)
    after = tuple((o[0] - least, order.index(o[1:3])) if o and o[0] - least <= FURTHEST else None for o in best)
    return after, least, bytes(o[3] if o else 0 for o in best)


class Conversation:
    """One conversation while its rows are read, and its repair afterwards."""

    def __init__(self, name: str | None):
        self.name, self.faults, self.illegal, self.gaps = name, Counter(), 0, 0
        self.rows, self.notes = SpooledTemporaryFile(SPOOL_BYTES), SpooledTemporaryFile(SPOOL_BYTES)
        self.states, self.cost, self.n, self.initial, self.turn = START, 0, 0, None, None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        if turn is not None:
            self.gaps += max(0, turn - self.turn - 1) if self.turn is not None else 0
            self.turn = turn
        self.faults[fault], self.initial, self.n = self.faults[fault] + 1, initial, self.n + 1
        self.states, more, note = step(self.states, initial if initial in ("s", "u", "a") else "", fault)
        self.cost += more
        self.notes.write(note)
        pickle.dump((role, text), self.rows)

    def close(self) -> str:
        """Settle the cheapest edits and return their initials."""
        ends = [(path[0] + INSERT * CLOSING[s], path[1], s) for s, path in enumerate(self.states) if path]
        cost, _, state = min(ends)
        self.cost += cost
        edits = bytearray(b"I" * CLOSING[state])
        for high in range(self.n, 0, -NOTES_AT_ONCE):
            low = max(0, high - NOTES_AT_ONCE)
            self.notes.seek(4 * low)
            notes = self.notes.read(4 * (high - low))
            for at in range(len(notes) - 4, -1, -4):
                note = notes[at + state]
                edits += EDITS[note >> 4].encode() + b"I" * (note >> 2 & 3)
                state = note & 3
        edits.reverse()
        self.notes.close()
        return edits.decode()

    def repaired(self, edits: str) -> Iterator[tuple[str, str, str]]:
        """The edit, role and text of every row that the repaired conversation has."""
        self.rows.seek(0)
        state = 0
        for edit in edits:
            role, text = pickle.load(self.rows) if edit != "I" else ("", "")
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if state == 2 else "user"
            state = FOLLOWS[state, role[0]]
            yield edit, role, text
        self.rows.close()


def conversations_in(batches: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """The conversations of sorted rows, each as soon as its last row is read."""
    current = None
    for batch in batches:
        columns = (batch[c] for c in ("conversation", "has_turn", "turn_no", "role", "text", "fault"))
        for name, has_turn, turn, role, text, fault in zip(*columns):
            if current is None or name != current.name:
                if current:
                    yield current
                current = Conversation(name)
            current.add(int(turn) if has_turn else None, role, text, fault)
    if current:
        yield current


def _frames(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    while some := list(islice(rows, ROWS_AT_ONCE)):
        yield pd.DataFrame(some)


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """The rows of each conversation in one partition, by turn, each with its first fault."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("string").alias("conversation"), "turn", text("role").alias("role"), text("text").alias("text"))
    # The search for repeats works on the same partitions, so rows are dealt once.
    alike = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    rows = rows.repartition("conversation").withColumn("copy", F.row_number().over(alike))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return rows.sortWithinPartitions("conversation", "turn", "role", "text", "copy").select(
        "conversation", F.col("turn").isNotNull().alias("has_turn"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn_no"), "role", "text", fault.alias("fault")
    )


def _conv_id(turns: DataFrame) -> Column:
    return F.col("conversation").cast(turns.schema["conv_id"].dataType).alias("conv_id")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The rows of all repaired conversations: ``conv_id``, ``turn`` from 0, ``role``, ``text`` and ``edit``.

    ``edit`` is K for a kept row, R for one with a new role and I for an inserted one. See ``repair_report`` for
    the rules and for odd input.
    """

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for conversation in conversations_in(batches):
            for turn, (edit, role, text) in enumerate(conversation.repaired(conversation.close())):
                yield conversation.name, turn, role, text, edit

    repaired = _sorted_turns(turns).mapInPandas(lambda batches: _frames(repair(batches)), "conversation string, turn long, role string, text string, edit string")
    return repaired.select(_conv_id(turns), "turn", "role", "text", "edit")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns(conv_id, turn, role, text)``.

    Rows are taken by turn, then role and text. A row is blank, a duplicate of an earlier row's role and text, or
    truncated, if its text does not end with ``.``, ``!`` or ``?``; only the first of these counts. Blank and duplicate
    rows are deleted (2). Others may be kept (0), get another role (1) or be deleted; a truncated row that stays costs
    5 more. Empty rows may be inserted (5). Of equally cheap repairs the alphabetically first is taken.

    Returns per conversation ``conv_id``, ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not follow each other), ``cost``, ``audit`` (the edits'
    initials: Keep, Rerole, Delete, Insert) and ``repaired_sha256`` (of the lines ``role:text``).

    Null texts and roles count as one space, so the former are blank and the latter no known role. Rows without a
    turn come first. Rows without a ``conv_id`` form one conversation. Other columns are ignored.
    """

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for c in conversations_in(batches):
            edits, digest, line_end = c.close(), sha256(), ""
            for _, role, text in c.repaired(edits):
                digest.update(f"{line_end}{role}:{text}".encode())
                line_end = "\n"
            yield c.name, c.gaps, *(c.faults[f] for f in ("blank", "duplicate", "truncated")), c.illegal, c.cost, edits, digest.hexdigest()

    numbers = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    found = _sorted_turns(turns).mapInPandas(lambda batches: _frames(report(batches)), f"conversation string, {numbers}, audit string, repaired_sha256 string")
    return found.select(_conv_id(turns), *found.columns[1:])
