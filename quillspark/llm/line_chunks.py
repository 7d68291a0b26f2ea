"""Removing repeated passages of lines.

A passage is two or more neighbouring lines, or one long line. Every two neighbouring lines and every long
line are hashed, so a repeated passage of any length is found as a row of repeated pairs, wherever it
stands in its document and whatever is around it. A pair or long line that occurred before, in any
document, is removed once its text is found equal to the first occurrence.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.session import work_dir
from quillspark.tables import read_table

#: A line feed before a line that is not blank. Blank lines belong to the line before them.
LINE_FEED = r"\n(?=[^\S\n]*+\S)"
#: Lines of over 50 words, or over 300 characters in scripts without spaces, are passages of their own.
LONG_LINE_CHARS = 300
LONG_LINE_WORDS = r"^\s*+(?:\S++\s++){50}\S"
#: These do not count at a line's end.
BLANKS = " \t\r\n\f\x0b"


def text_lines(text: Column) -> Column:
    """The text's lines, each with the blank lines after it; joined by line feeds they give the text again."""
    return F.split(text, LINE_FEED)


def _compared(line: Column) -> Column:
    # Trimming a set of characters reads the whole line, and few lines end with a blank.
    ends_blank = reduce(or_, (F.endswith(line, F.lit(blank)) for blank in BLANKS))
    return F.when(ends_blank, F.rtrim(line, F.lit(BLANKS))).otherwise(line)


def _count_lines(text: Column) -> Column:
    return F.coalesce(F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(0))


def _passages(lines: Column) -> Column:
    """For every line, the hashes of the passages that start there, with their number of lines."""
    unit = lambda n, *parts: F.struct(F.lit(n).alias("size"), F.xxhash64(*parts).alias("hash"))
    is_long = lambda line: (F.length(line) > LONG_LINE_CHARS) | line.rlike(LONG_LINE_WORDS)
    return F.zip_with(
        lines,
        F.slice(lines, F.lit(2), F.greatest(F.size(lines), F.lit(0))),
        lambda line, after: F.array_compact(
            F.array(F.when((line != "") & after.isNotNull(), unit(2, line, after)), F.when(is_long(line), unit(1, line)))
        ),
    )


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` without the passages seen before.

    The first occurrence, by ``doc_id`` (null first) and place in the text, stays; passages are judged on the
    input. Blank lines and blanks at a line's end do not count when lines are compared, and go with the line
    before them. ``text`` holds the remaining lines; ``n_lines`` and ``n_removed`` count lines before and removed.
    All other columns are kept, but for columns of these two names, which are replaced. Null texts
    stay null with 0 lines. Rows that repeat both id and text count as one document and are all kept alike.
    """
    work_dir(docs.sparkSession)
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_lines", "n_removed")]
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc"), "text")
    lines = texts.select("doc", F.transform(text_lines(F.col("text")), _compared).alias("lines"))
    passages = lines.select("doc", F.posexplode(_passages(F.col("lines"))).alias("place", "found")).select("doc", "place", F.inline("found")).checkpoint()
    occurrences = passages.groupBy("hash").agg(F.min(F.struct("doc", "place")).alias("first"), F.max(F.struct("doc", "place")).alias("last"))
    repeated = occurrences.where(F.col("first") != F.col("last")).select("hash", "first").checkpoint()
    # An occurrence that shares a line with the first one is no repeat.
    again = (F.col("doc") != F.col("first.doc")) | (F.col("place") >= F.col("first.place") + F.col("size"))
    held = passages.join(repeated, "hash").withColumn("again", again).where("again or place = first.place")
    wanted = held.groupBy("doc").agg(F.collect_set(F.struct("place", "size", "hash", "again")).alias("wanted"))

    def with_rows(left: DataFrame, rows: DataFrame, how: str) -> DataFrame:
        named = rows.withColumns({"found_id": F.col("doc.doc_id"), "found_version": F.col("doc.version")}).drop("doc")
        match = F.col("doc.doc_id").eqNullSafe(F.col("found_id")) & (F.col("doc.version") == F.col("found_version"))
        return left.join(named, match, how).drop("found_id", "found_version")

    # Each text is split once, before its passages become rows, and lines are read by their place: slices copy the whole array.
    cut = with_rows(texts, wanted, "inner").select("doc", "wanted", F.transform(text_lines(F.col("text")), _compared).alias("lines"))
    line = lambda place: F.get("lines", place)
    passage = lambda w: F.when(w["size"] == 1, line(w["place"])).otherwise(F.concat(line(w["place"]), F.lit("\n"), line(w["place"] + 1)))
    read = cut.select("doc", F.inline(F.transform("wanted", lambda w: w.withField("passage", passage(w))))).checkpoint()
    originals = read.where("not again").groupBy("hash").agg(F.first("passage").alias("original"))
    gone = (
        read.where("again")
        .join(originals, "hash")
        .where(F.col("passage") == F.col("original"))
        .select("doc", F.explode(F.sequence("place", F.col("place") + F.col("size") - 1)).alias("line"))
        .groupBy("doc")
        .agg(F.array_sort(F.collect_set("line")).alias("gone"))
    )
    own = docs.select(F.struct(*others).alias("others") if others else F.lit(None).alias("others"), F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc"), "text")
    split = with_rows(own, gone, "left").withColumn("lines", F.when(F.col("gone").isNotNull(), text_lines(F.col("text"))))
    # What stays are the runs of lines between those that go.
    between = F.zip_with(
        F.concat(F.array(F.lit(-1)), "gone"), F.concat("gone", F.array(F.size("lines"))),
        lambda before, after: F.when(after > before + 1, F.slice("lines", before + 2, after - before - 1)).otherwise(F.array().cast("array<string>")),
    )
    result = split.withColumn("left", F.flatten(between)).select(
        "others", "doc", "gone", _count_lines(F.col("text")).alias("n_lines"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join("left", "\n")).alias("kept"),
        F.coalesce(F.size("left") == 0, F.lit(False)).alias("emptied"),
    )
    remaining = F.when(F.col("gone").isNull(), F.col("n_lines")).when(F.col("emptied"), 0).otherwise(_count_lines(F.col("kept")))
    return result.select(
        F.col("doc.doc_id").alias("doc_id"), F.col("kept").alias("text"), *(F.col("others")[c].alias(c) for c in others),
        F.col("n_lines").cast("long").alias("n_lines"), (F.col("n_lines") - remaining).cast("long").alias("n_removed"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many lines that removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs).select("doc_id", "n_lines", "n_removed", "text")
