"""Subject prefix suggestions: held-out accuracy against the majority-prefix baseline, and
a built case where the words decide."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import make_df


def test_held_out_accuracy(spark, sf001):
    from quillspark.plans import subjects as sj

    docs = spark.read.parquet(os.path.join(sf001, "book_docs.parquet"))
    labels = sj.document_prefixes(docs)
    ids = labels.select("doc_id").distinct()
    held = ids.where(F.abs(F.xxhash64("doc_id")) % 5 == 0)
    kept = ids.join(held, "doc_id", "left_anti")
    pairs, priors, _ = sj.train(docs.join(kept, "doc_id", "left_semi"), labels.join(kept, "doc_id", "left_semi"))
    pred = sj.suggest(docs.join(held, "doc_id", "left_semi"), pairs, priors)
    truth = labels.join(held, "doc_id", "left_semi")
    n = held.count()
    top3 = pred.join(truth, ["doc_id", "prefix"]).select("doc_id").distinct().count() / n
    majority = (
        labels.join(kept, "doc_id", "left_semi").groupBy("prefix").count().orderBy(F.desc("count"), "prefix").first()["prefix"]
    )
    baseline = truth.where(F.col("prefix") == majority).select("doc_id").distinct().count() / n
    assert top3 >= baseline


def test_words_decide(spark, schemas, tmp_tables):
    from quillspark.plans.subjects import subject_code_suggest

    t = dt.datetime(2024, 1, 1)
    # Made-up documents: dragons go with FIC, cooking with CKB.
    rows = [
        {"doc_id": f"f{i}", "title": "dragon castle quest", "bisacs": ["FIC009000"], "updated_at": t} for i in range(5)
    ] + [
        {"doc_id": f"c{i}", "title": "easy soup recipes", "bisacs": ["CKB101000"], "updated_at": t} for i in range(5)
    ] + [
        {"doc_id": "q1", "title": "a dragon quest", "bisacs": [], "updated_at": t},
        {"doc_id": "q2", "title": "soup recipes", "bisacs": None, "updated_at": t},
        {"doc_id": "q3", "title": "zz", "bisacs": ["nan"], "updated_at": t},
    ]
    d = tmp_tables({"book_docs": make_df(spark, schemas["book_docs"], rows)})
    top = {r.doc_id: r.prefix for r in subject_code_suggest(spark, d).where("rank = 1").collect()}
    # Neither word of q3 is known: both prefixes are as common, so the first comes on top.
    assert top == {"q1": "FIC", "q2": "CKB", "q3": "CKB"}
