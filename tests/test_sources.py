"""Readers of landed files: report CSV files into the record table, JSON-lines document
exports with raw JSON kept for polymorphic fields, and positional CSV loads."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F


def test_landed_report_files_round_trip(spark, sf001, tmp_path):
    from quillspark.sources.reports import landed_report_records

    lines = spark.read.parquet(os.path.join(sf001, "traffic_lines.parquet"))
    first = lines.groupBy("path").agg(F.min("landed_at").alias("landed_at")).orderBy("path").limit(6)
    wanted = lines.join(first, ["path", "landed_at"]).orderBy("path", "line_no").collect()
    by_path: dict[str, list[str]] = {}
    for r in wanted:
        by_path.setdefault(r.path, []).append(r.record)
    for path, records in by_path.items():
        target = tmp_path / os.path.basename(path)
        target.write_text("\n".join(records) + "\n", encoding="utf-8")
    got = landed_report_records(spark, str(tmp_path / "*.csv")).collect()
    got_by = {}
    for r in got:
        got_by.setdefault(os.path.basename(r.path), []).append((r.line_no, r.record))
    for path, records in by_path.items():
        assert sorted(got_by[os.path.basename(path)]) == list(enumerate(records, start=1))


def test_monthly_backfill_from_landed_files(spark, sf001, tmp_path):
    import datetime as dt

    from quillspark.plans.traffic import monthly_from_records
    from quillspark.sources.reports import landed_report_records

    lines = spark.read.parquet(os.path.join(sf001, "traffic_lines.parquet"))
    first = lines.groupBy("path").agg(F.min("landed_at").alias("landed_at")).orderBy("path").limit(8)
    chosen = lines.join(first, ["path", "landed_at"])
    for path in [r.path for r in first.collect()]:
        records = [r.record for r in chosen.where(F.col("path") == path).orderBy("line_no").collect()]
        (tmp_path / os.path.basename(path)).write_text("\n".join(records) + "\n", encoding="utf-8")
    loaded = spark.createDataFrame([(dt.date(2018, 2, 1),)], "date date")
    from_files = monthly_from_records(spark, landed_report_records(spark, str(tmp_path / "*.csv")), loaded, as_of="2027-01-01")
    from_table = monthly_from_records(spark, chosen, loaded, as_of="2027-01-01")
    assert sorted(map(str, from_files.collect())) == sorted(map(str, from_table.collect()))
    assert from_table.count() > 0


def test_report_files_are_read_in_blocks(spark, tmp_path):
    from quillspark.sources.reports import landed_report_records

    # Records made up for the test; quoted cells hold line feeds, commas and doubled quotes.
    records = ['"Viewing=[1/1/20 - 1/31/20]"', "A,B"] + [
        f'"{"x" * (i % 40)}\n""{i}"" one,\n\ntwo",{i}' if i % 3 else "" if i % 5 == 0 else f"plain {i},é" for i in range(2000)
    ]
    (tmp_path / "big.csv").write_text("\n".join(records) + "\n", encoding="utf-8")
    (tmp_path / "small.csv").write_text("a\r\nb", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        got = {(os.path.basename(r.path), r.line_no): r.record for r in landed_report_records(spark, str(tmp_path / "*.csv")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {("big.csv", i): r for i, r in enumerate(records, 1)} | {("small.csv", 1): "a", ("small.csv", 2): "b"}
