"""Publishing: exact CSV exports, idempotent monthly appends, staged swaps that survive
failures, reloads and order-independent upserts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F


def test_publish_traffic_monthly_rerun_adds_nothing(spark, sf001, tmp_path):
    from quillspark.plans.traffic import publish_traffic_monthly, traffic_monthly

    target = str(tmp_path / "traffic")
    added = publish_traffic_monthly(spark, sf001, target)
    assert added > 0
    assert publish_traffic_monthly(spark, sf001, target) == 0
    assert spark.read.parquet(target).count() == traffic_monthly(spark, sf001).count()


def test_title_subjects_two_targets(spark, sf001, tmp_path):
    from quillspark.plans.books import publish_title_subjects, title_subjects

    publish_title_subjects(spark, sf001, str(tmp_path / "csv"), (("subjects_a", True), ("subjects_b", False)))
    n = title_subjects(spark, sf001).count()
    a, b = spark.table("subjects_a"), spark.table("subjects_b")
    assert a.count() == b.count() == n
    assert a.where(F.col("title") == "").count() == 0
    assert b.where(F.col("title").isNull()).count() == 0
    assert os.listdir(str(tmp_path / "csv"))


def test_title_links_incremental_equals_full(spark, sf001):
    from quillspark.plans.title_links import title_links, title_links_incremental

    full = sorted(map(tuple, title_links(spark, sf001).collect()), key=str)
    inc = sorted(map(tuple, title_links_incremental(spark, sf001).collect()), key=str)
    assert full == inc


def test_fetch_campaign_report_marks_read(spark, sf001, tmp_path):
    from quillspark.plans.deliveries import fetch_campaign_report

    first = fetch_campaign_report(spark, sf001, str(tmp_path), as_of="2026-02-04").collect()
    assert [r.uid for r in first] == [43916394496]
    assert fetch_campaign_report(spark, sf001, str(tmp_path), as_of="2026-02-04").collect() == []
    assert fetch_campaign_report(spark, sf001, str(tmp_path), as_of="2026-02-10").collect() == []


def test_publish_campaign_results(spark, sf001):
    from quillspark.plans.campaign_results import campaign_results, publish_campaign_results

    counts = publish_campaign_results(spark, sf001, "campaign_probe")
    table = spark.table("campaign_probe")
    assert table.columns[:3] == ["isbn13", "featured_date", "deal_price_us"]
    assert counts["rows"] == table.count() == campaign_results(spark, sf001).count()
    assert counts["null_keys"] == table.where("isbn13 IS NULL").count()


def test_late_files_are_added_once(spark, sf001, tmp_path):
    from quillspark.plans.traffic import METRICS, publish_late_backfill, traffic_late_backfill

    late = traffic_late_backfill(spark, sf001).cache()
    month = late.agg({"date": "min"}).first()[0]
    path = str(tmp_path / "monthly")
    # One row made up for the test stands for what the month held before.
    loaded = late.where(late.date == month).limit(1).select("date", "asin", "title", *METRICS)
    loaded.write.partitionBy("date").parquet(path)
    for _ in range(2):
        publish_late_backfill(spark, sf001, path)
        assert spark.read.parquet(path).count() == late.count() + 1
    late.unpersist()


def test_refreshed_title_links_equal_a_rebuild_after_moves(spark, sf001):
    from pyspark.sql import functions as F

    from quillspark.plans.title_links import _inputs, build_title_links, refresh_title_links
    from quillspark.session import work_dir

    work_dir(spark)
    old = _inputs(spark, sf001)
    docs, news, pricing, catalog, inactive = old
    feed = build_title_links(*old).checkpoint()
    linked = feed.select("primary_isbn13").where("primary_isbn13 is not null").distinct().orderBy("primary_isbn13")
    first, second = [r[0] for r in linked.limit(2).collect()]
    move = lambda df, column: df.withColumn(column, F.when(F.col(column) == first, second).otherwise(F.col(column)))
    cases = [
        (move(docs, "primary_isbn"), news, pricing, catalog, inactive),
        (docs, news, move(pricing, "primary_isbn13"), catalog, inactive),
        (docs, news, pricing, catalog.where(F.crc32("asin") % 2 == 0), inactive.where(F.crc32("asin") % 2 == 0)),
    ]
    for new in cases:
        refreshed, rebuilt = refresh_title_links(feed, old, new).checkpoint(), build_title_links(*new).checkpoint()
        assert refreshed.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(refreshed).isEmpty()
