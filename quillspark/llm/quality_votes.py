"""Quality filtering by weak supervision.

Simple rules look at a document and vote that it is good, that it is bad, or abstain. No rule has to
be right: expectation-maximisation estimates, without labels, how often each rule agrees with the
documents' unknown quality, and the votes weighed by these accuracies give the probability that a
document is good. Only the distinct combinations of votes, whose number the rules bound, reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.session import work_dir
from quillspark.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: A word of letters, with the punctuation that prose puts around it.
PLAIN_WORD = r"""(?<![^\x20\x09-\x0D])[("'«„“¿¡]?\p{L}[\p{L}\p{M}'’-]*[.,;:!?)"'»“”…]*(?![^\x20\x09-\x0D])"""


def _next(values: Column, steps: int) -> Column:
    """The array moved forward, so that zipping pairs each value with the one ``steps`` later."""
    return F.slice(values, steps + 1, F.greatest(F.size(values) - steps, F.lit(0)))


def _differences(starts: Column) -> Column:
    return F.zip_with(starts, _next(starts, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over the whole text of ``docs(doc_id, text)``; null counts as empty.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_dup_lines``, lines with a word that
    equal an earlier line; ``n_repeat_words``, words in windows of eight words that the text holds
    twice or more; and for the rules ``n_lines`` (with a word), ``n_ends`` (lines that end a sentence),
    ``n_plain`` (words of letters with usual punctuation), ``n_upper``, ``n_letters`` and ``n_digits``.
    """
    text = F.col("text")
    count = lambda kept: F.length(F.regexp_replace(text, kept, "")).cast("long")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        count(r"[\x20\x09-\x0D]+").alias("word_chars"),
        count(f"[^{SYMBOLS}]+").alias("n_symbols"),
        count(r"\P{Lu}+").alias("n_upper"),
        count(r"\P{L}+").alias("n_letters"),
        count(r"\P{Nd}+").alias("n_digits"),
        F.regexp_count(text, F.lit(PLAIN_WORD)).cast("long").alias("n_plain"),
    )
    # Windows of 2, 4 and then 8 words are hashed from those of half the length.
    for name, before, steps in (("two", "words", 1), ("four", "two", 2), ("eight", "four", 4)):
        rows = rows.withColumn(name, F.zip_with(before, _next(F.col(before), steps), lambda a, b: F.xxhash64(a, b)))
    rows = rows.withColumn("windows", F.slice("eight", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    rows = rows.withColumn("places", F.when(repeats, F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    equal = F.zip_with("places", _next(F.col("places"), 1), lambda a, b: F.when(a.w == b.w, F.array(a.i, b.i)))
    rows = rows.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull())))))
    covered = F.aggregate(_differences(F.col("starts")), F.lit(0), lambda total, n: total + n)
    line_hashes = F.transform("lines", lambda line: F.xxhash64(line))
    long = lambda value: F.coalesce(value, F.lit(0)).cast("long")
    return rows.select(
        "doc_id", long(F.size("words")).alias("n_words"), "word_chars", "n_symbols",
        long(F.size("lines") - F.size(F.array_distinct(line_hashes))).alias("n_dup_lines"),
        long(covered).alias("n_repeat_words"), long(F.size("lines")).alias("n_lines"),
        long(F.size(F.filter("lines", lambda line: line.rlike(r"[.!?。！？…:;\"'”»)]\s*$")))).alias("n_ends"),
        "n_plain", "n_upper", "n_letters", "n_digits",
    )


def _vote(value: Column, bad: Column, good: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Votes over ``text_measures``: 1 for good, -1 for bad, 0 to abstain."""
    words, lines, chars, letters = (F.nullif(F.col(c), F.lit(0)) for c in ("n_words", "n_lines", "word_chars", "n_letters"))
    share = {
        "length": F.col("n_words"),
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "plain_words": F.col("n_plain") / words,
        "letters": F.col("n_letters") / chars,
        "capitals": F.col("n_upper") / letters,
        "digits": F.col("n_digits") / chars,
        "repeated_lines": F.col("n_dup_lines") / lines,
        "repeated_words": F.col("n_repeat_words") / words,
        "sentence_ends": F.col("n_ends") / lines,
    }
    limits = {  # bad below, good from, good to, bad above
        "length": (20, 50, 100_000, math.inf),
        "word_length": (2.5, 3, 10, 14),
        "symbols": (-1, 0, 0.02, 0.1),
        "plain_words": (0.65, 0.85, 1, 1.1),
        "letters": (0.88, 0.92, 1, 1.1),
        "capitals": (-1, 0, 0.15, 0.4),
        "digits": (-1, 0, 0.05, 0.2),
        "repeated_lines": (-1, 0, 0.1, 0.3),
        "repeated_words": (-1, 0, 0.1, 0.3),
        "sentence_ends": (0.2, 0.6, 1, 1.1),
    }
    return {
        name: _vote(value, (value < limits[name][0]) | (value > limits[name][3]), value.between(*limits[name][1:3]))
        for name, value in share.items()
    }


@dataclass
class VoteModel:
    """``good`` is the share of good documents; ``votes[quality][rule]`` has the chances of the votes -1, 0
    and 1 of a rule on bad (0) and good (1) documents."""

    good: float
    votes: list[list[list[float]]]

    def prior(self) -> float:
        return math.log(self.good / (1 - self.good))

    def weights(self, rule: int) -> list[float]:
        """What the votes -1, 0 and 1 of a rule add to the logarithm of the odds that a document is good."""
        return [math.log(g / b) for b, g in zip(self.votes[0][rule], self.votes[1][rule])]


#: What is assumed of a rule before any document is seen: chances of the votes -1, 0 and 1.
ASSUMED = ((0.5, 0.25, 0.25), (0.05, 0.15, 0.8))


def estimate_accuracies(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = 100, assumed_share: float = 0.01) -> VoteModel:
    """How right each rule's votes are on good and on bad documents, from vote combinations and their counts.

    Expectation-maximisation starts from ``ASSUMED``, which goes on counting as ``assumed_share`` of the
    documents; this keeps a rule that never votes from deciding, and good from turning into bad.
    """
    rules = range(len(patterns[0][0]) if patterns else 0)
    total = sum(n for _, n in patterns)
    model = VoteModel(0.8, [[list(ASSUMED[q]) for _ in rules] for q in (0, 1)])
    for _ in range(rounds if total else 0):
        extra = assumed_share * total
        seen = [[[extra * share for share in ASSUMED[q]] for _ in rules] for q in (0, 1)]
        weights = [model.weights(rule) for rule in rules]
        good = 0.0
        for votes, n in patterns:
            odds = model.prior() + sum(w[v + 1] for w, v in zip(weights, votes))
            chance = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            good += n * chance
            for rule, vote in zip(rules, votes):
                seen[1][rule][vote + 1] += n * chance
                seen[0][rule][vote + 1] += n * (1 - chance)
        good = (good + 0.8 * extra) / (total + extra)
        model = VoteModel(good, [[[x / sum(counts) for x in counts] for counts in seen[q]] for q in (0, 1)])
    return model


def judge_quality(docs: DataFrame, rules: dict[str, Column] | None = None, eligible: Column | None = None) -> DataFrame:
    """``text_measures`` of ``docs(doc_id, text)`` with ``quality``, the probability that a document is good.

    ``rules`` are votes over the measures, and the accuracies are estimated on the ``eligible`` documents, a
    condition over the measures; by default on all. One row per input row, repeated rows included; documents with
    null or blank text are judged by the rules that do not abstain. Other columns are ignored.
    """
    work_dir(docs.sparkSession)
    rules = rules or default_rules()
    measures = text_measures(docs).checkpoint()
    voted = measures.withColumn("votes", F.array(*rules.values()))
    patterns = [(r.votes, r["count"]) for r in voted.where(F.lit(True) if eligible is None else eligible).groupBy("votes").count().collect()]
    model = estimate_accuracies(patterns)
    odds = F.lit(model.prior())
    for rule in range(len(rules)):
        bad, none, good = model.weights(rule) if patterns else (0.0, 0.0, 0.0)
        odds = odds + F.when(F.col("votes")[rule] > 0, good).when(F.col("votes")[rule] < 0, bad).otherwise(none)
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds))).drop("votes")


def kept_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept.

    Documents under 20 words, or with over 30% of their words in repeated windows, fail at once; the
    others are kept if they are more probably good than bad.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = judge_quality(read_table(spark, data_dir, "documents"), eligible=~failed)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality",
    )
