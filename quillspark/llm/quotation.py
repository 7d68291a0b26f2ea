"""Linking mail replies by what they quote, to build conversations without quotes.

A line's quote level is its number of leading ``>`` marks. Runs of lines at one level are
passages. The passages that a reply quotes at level 1 are its parent's own passages, and those at
level 2 are what the parent itself quoted. As replies often quote only a part, or answer between the
quoted parts, passages are also split into paragraphs, lines and sentences. All are normalised and hashed, so
possible parents are found by joins on hashes. The one with the most quoted text is the parent, and
conversations are found by following parents to the first message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillspark.session import work_dir

QUOTE_MARKS = r"^(?:>[ \t]?)+"
#: The line that mail programs put above a quote.
ATTRIBUTION = r"(?m)^On [^\n]{1,300} wrote:[ \t]*\n(?=>)"
GAP = "\u0000"
SENTENCE_END = r"(?<=[.!?])\s+|(?<=[。！？])"
#: Share of the quoted text that a parent must hold if it holds no quoted passage whole. A common line like a
#: greeting alone links nothing.
LEAST_SHARE = 0.5


def passages(lines: Column, level: int) -> Column:
    """The runs of lines at quote level ``level``, marks removed, blank ones left out."""
    marks = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), "[^>]", ""))
    kept = F.transform(lines, lambda line: F.when(marks(line) == level, F.regexp_replace(line, QUOTE_MARKS, "")).otherwise(GAP))
    runs = F.split(F.array_join(kept, "\n"), f"(?:{GAP}\n?)+")
    return F.filter(F.transform(runs, lambda run: F.trim(run, F.lit(" \t\r\n"))), lambda run: run != "")


def passage_hash(passage: Column) -> Column:
    """Hash of a passage without regard to case and spacing."""
    return F.xxhash64(F.regexp_replace(F.lower(passage), r"\s+", " "))


def pieces(runs: Column) -> Column:
    """The passages ``runs`` as ``kind``, ``hash`` and ``length`` of their pieces.

    Kinds 0 to 3 are passages, paragraphs, lines and sentences. Kind 4, without a length, is all of the text and
    every two neighbouring sentences, which tell apart messages that share single sentences.
    """
    split = lambda texts, pattern: F.flatten(F.transform(texts, lambda text: F.split(text, pattern)))
    paragraphs = split(runs, r"\n\s*\n")
    sentences = split(paragraphs, SENTENCE_END)
    pairs = F.zip_with(sentences, F.slice(sentences, F.lit(2), F.size(sentences)), lambda a, b: F.concat(a, F.lit(" "), b))
    kinds = [runs, paragraphs, split(runs, "\n"), sentences, F.concat(F.array(F.array_join(runs, " ")), pairs)]

    def hashed(kind: int, texts: Column) -> Column:
        plain = F.filter(F.transform(texts, lambda text: F.trim(text, F.lit(" \t\r\n"))), lambda text: text != "")
        length = lambda text: F.length(F.regexp_replace(text, r"\s+", "")) if kind < 4 else F.lit(0)
        return F.transform(plain, lambda text: F.struct(F.lit(kind).alias("kind"), passage_hash(text).alias("hash"), length(text).alias("length")))

    return F.concat(*(hashed(*kind) for kind in enumerate(kinds)))


def first_messages(parents: DataFrame) -> DataFrame:
    """Follow ``parents(message_id, parent_id)`` to the first message and count the steps.

    Every round doubles the distance covered, so a chain of n replies takes log n rounds.
    """
    walks = parents.select("message_id", F.coalesce("parent_id", "message_id").alias("at"), F.col("parent_id").isNotNull().cast("int").alias("depth")).checkpoint()
    while True:
        ahead = walks.select(F.col("message_id").alias("at"), F.col("at").alias("next"), F.col("depth").alias("more"))
        walks, before = walks.join(ahead, "at").select("message_id", F.col("next").alias("at"), (F.col("depth") + F.col("more")).alias("depth")).checkpoint(), walks
        if walks.agg(F.sum("depth")).first() == before.agg(F.sum("depth")).first():
            return walks.withColumnRenamed("at", "conversation_id")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations from ``messages(message_id, sent, role, text)``.

    Returns one row per message: ``conversation_id`` (id of its first message), ``depth``
    (replies before it), ``message_id``, ``parent_id``, ``role`` and ``text`` without quotes. Ordering a
    conversation by ``depth``, ``sent`` and ``message_id`` puts every reply after its parent.

    A parent must have been sent earlier, and hold a quoted passage whole or half of the quoted text in
    paragraphs, lines or sentences. Of several such messages, the one with the most quoted text is the parent; of
    equal ones, those that quoted the same passages themselves come first, then the earliest, then the smallest id.
    Messages without a quote, or whose quotes match nothing, start a conversation; so do null and
    empty texts, which give an empty text. Rows with a null id are left out; of rows that repeat
    an id, the one with the smallest ``sent``, role and text counts. Other columns are ignored.
    """
    work_dir(messages.sparkSession)
    one = F.min(F.struct("sent", "role", F.coalesce("text", F.lit("")).alias("text"))).alias("m")
    unique = messages.where(F.col("message_id").isNotNull()).groupBy("message_id").agg(one).select("message_id", "m.*")
    plain = F.regexp_replace(F.translate("text", f"\r{GAP}", ""), ATTRIBUTION, "")
    levels = [passages(F.col("lines"), level).alias(f"level_{level}") for level in range(3)]
    parsed = unique.withColumn("lines", F.split(plain, "\n")).select("message_id", "sent", "role", *levels).checkpoint()

    context = lambda level: F.xxhash64(F.transform(level, passage_hash)).alias("context")
    known = parsed.select("message_id", "sent", context("level_1"), F.explode(F.array_distinct(pieces(F.col("level_0"))["hash"])).alias("hash")).checkpoint()
    by_context = known.groupBy("hash", "context").agg(F.min(F.struct("sent", "message_id")).alias("same_context"))
    by_hash = by_context.groupBy("hash").agg(F.min("same_context").alias("any_context"))
    quoted = parsed.select("message_id", "sent", context("level_2"), F.inline(pieces(F.col("level_1")))).checkpoint()

    # The earliest messages with each piece are the possible parents; then all their text is compared.
    possible = (
        quoted.join(by_hash, "hash")
        .join(by_context, ["hash", "context"], "left")
        .select("message_id", "sent", F.explode(F.array("same_context", "any_context")).alias("origin"))
        .where(F.col("origin.sent") < F.col("sent"))
        .select("message_id", F.col("origin.message_id").alias("parent_id"))
        .distinct()
    )
    held = known.select(F.col("message_id").alias("parent_id"), F.col("sent").alias("parent_sent"), F.col("context").alias("parent_context"), "hash")
    of_kind = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("length")).otherwise(0))
    total = quoted.groupBy("message_id").agg(of_kind(0).alias("total"))
    linked = (
        quoted.join(possible, "message_id")
        .join(held, ["parent_id", "hash"])
        .groupBy("message_id", "parent_id", "parent_sent", (F.col("context") != F.col("parent_context")).alias("other_context"))
        .agg(of_kind(0).alias("whole"), F.greatest(*map(of_kind, range(4))).alias("matched"))
        .join(total, "message_id")
        .where((F.col("whole") > 0) | (F.col("matched") >= LEAST_SHARE * F.col("total")))
        .groupBy("message_id")
        .agg(F.min(F.struct(-F.col("matched"), "other_context", "parent_sent", "parent_id")).alias("best"))
        .select("message_id", F.col("best.parent_id").alias("parent_id"))
    )
    replies = parsed.join(linked, "message_id", "left").select("message_id", "parent_id", "role", "sent", F.array_join("level_0", "\n").alias("text"))
    firsts = first_messages(replies.select("message_id", "parent_id"))
    return replies.join(firsts, "message_id").select("conversation_id", "depth", "sent", "message_id", "parent_id", "role", "text")
