"""Subject code prefix suggestions for book documents that have no subject codes.

A multinomial naive Bayes model with add-one smoothing is learned from documents that do
have codes: features are the distinct words of the title and description (tags removed,
lower-cased) plus the publisher, the series name and the work ISBN
(another document of the same work usually carries the same subjects); classes are the
three-letter code prefixes of the document.

For a document d and prefix p the log score is

    log P(p) - n(d) * log(N(p) + V) + sum over words w of d with count(w, p) > 0 of log(count(w, p) + 1)

where n(d) counts d's words seen in training, N(p) is the total word count of p and V the
vocabulary size. Only (word, prefix) pairs that occur in training contribute a term, so
scoring is a join of each document's words with those pairs followed by an aggregation;
prefixes that share no word with a document are not suggested for it. A document without any
word seen in training gets the most common prefixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.text import NULL_TOKENS, strip_html
from quillspark.tables import read_table, spread

TOP_K = 3


def document_features(docs: DataFrame) -> DataFrame:
    """Distinct features ``(doc_id, feature)`` of each document."""
    text = F.concat_ws(" ", F.col("title"), strip_html(F.col("description")))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    extra = F.array(
        F.concat(F.lit("publisher:"), F.lower(F.col("publisher"))),
        F.concat(F.lit("series:"), F.lower(F.col("series_name"))),
        F.concat(F.lit("work:"), F.col("primary_isbn")),
    )
    feats = F.array_distinct(F.filter(F.concat(words, extra), lambda w: w.isNotNull()))
    return docs.select("doc_id", F.explode(feats).alias("feature"))


def document_prefixes(docs: DataFrame) -> DataFrame:
    """Distinct ``(doc_id, prefix)`` of documents with valid subject codes."""
    codes = docs.select("doc_id", F.explode("bisacs").alias("code")).where(
        F.col("code").isNotNull() & (F.col("code") != "") & ~F.col("code").isin(*NULL_TOKENS)
    )
    return codes.select("doc_id", F.substring("code", 1, 3).alias("prefix")).distinct()


def train(labeled: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Word-prefix counts, per-prefix totals with log prior, and the vocabulary size."""
    feats = document_features(labeled)
    pair_counts = feats.join(labels, "doc_id").groupBy("feature", "prefix").agg(F.count(F.lit(1)).alias("n"))
    n_docs = labels.select("doc_id").distinct().count()
    vocab = pair_counts.select("feature").distinct().count()
    priors = (
        labels.groupBy("prefix")
        .agg(F.count(F.lit(1)).alias("docs"))
        .join(pair_counts.groupBy("prefix").agg(F.sum("n").alias("total")), "prefix")
        .select("prefix", (F.log(F.col("docs") / F.lit(n_docs))).alias("log_prior"), F.log(F.col("total") + F.lit(vocab)).alias("log_norm"))
    )
    return pair_counts, priors, vocab


def suggest(targets: DataFrame, pair_counts: DataFrame, priors: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` prefixes per target document by naive Bayes log score."""
    feats = document_features(targets)
    known = feats.join(pair_counts.select("feature").distinct(), "feature", "left_semi")
    n_known = known.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_words"))
    evidence = (
        known.join(pair_counts, "feature")
        .groupBy("doc_id", "prefix")
        .agg(F.sum(F.log(F.col("n") + F.lit(1))).alias("evidence"))
    )
    scored = (
        evidence.join(n_known, "doc_id")
        .join(priors, "prefix")
        .select("doc_id", "prefix", (F.col("log_prior") - F.col("n_words") * F.col("log_norm") + F.col("evidence")).alias("score"))
    )
    w = Window.partitionBy("doc_id").orderBy(F.col("score").desc(), F.col("prefix").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    common = priors.orderBy(F.col("log_prior").desc(), "prefix").limit(k).collect()
    if not common:
        return ranked
    usual = F.array(*(F.struct(F.lit(p.prefix).alias("prefix"), F.lit(p.log_prior).alias("score"), F.lit(i).alias("rank")) for i, p in enumerate(common, 1)))
    unknown = targets.select("doc_id").distinct().join(n_known, "doc_id", "left_anti").select("doc_id", F.inline(usual))
    return ranked.unionByName(unknown)


def subject_code_suggest(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Suggest up to ``k`` subject code prefixes for every document without subject codes,
    learned from the documents that have them."""
    scan = read_table(spark, data_dir, "book_docs")
    docs = spread(scan)
    labels = document_prefixes(docs)
    labeled = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    targets = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_anti")
    pair_counts, priors, _ = train(labeled, labels)
    out = suggest(targets, pair_counts, priors, k)
    return out.join(targets.select("doc_id", "primary_isbn", "title"), "doc_id").select(
        "doc_id", "primary_isbn", "title", F.col("rank").cast("int").alias("rank"), "prefix", "score"
    )
