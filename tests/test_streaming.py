"""Streaming ingestion: each path once, restarts resume without reprocessing."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F


def _land_in_two_parts(spark, sf001, landing):
    lines = spark.read.parquet(os.path.join(sf001, "traffic_lines.parquet"))
    cut = lines.agg(F.expr("percentile_approx(landed_at, 0.5)")).first()[0]
    lines.where(F.col("landed_at") <= cut).write.parquet(os.path.join(landing, "traffic_lines_1.parquet"))
    return lines.where(F.col("landed_at") > cut)


def test_traffic_files_restart(spark, sf001, tmp_path):
    from quillspark.streaming.traffic import ingest_traffic_files, traffic_files_stream

    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    rest = _land_in_two_parts(spark, sf001, landing)
    first = ingest_traffic_files(spark, landing, state, "*.parquet").count()
    rest.write.parquet(os.path.join(landing, "traffic_lines_2.parquet"))
    second = ingest_traffic_files(spark, landing, state, "*.parquet")
    again = ingest_traffic_files(spark, landing, state, "*.parquet")
    one_shot = traffic_files_stream(spark, sf001)
    def key(df):
        return Counter((r.path, r.landed_at, r.line_no) for r in df.select("path", "landed_at", "line_no").collect())

    assert 0 < first < second.count()
    assert key(second) == key(again)
    # Paths seen in the first part keep their first landing even when they land again later.
    assert key(second) == key(one_shot)


def test_watermarked_counts_restart(spark, sf001, tmp_path):
    from quillspark.streaming.traffic import count_with_watermark, traffic_watermarked_counts

    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    rest = _land_in_two_parts(spark, sf001, landing)
    count_with_watermark(spark, landing, state, pattern="*.parquet")
    rest.write.parquet(os.path.join(landing, "traffic_lines_2.parquet"))
    resumed = {tuple(r) for r in count_with_watermark(spark, landing, state, pattern="*.parquet").collect()}
    assert resumed == {tuple(r) for r in traffic_watermarked_counts(spark, sf001).collect()}
    closed = spark.read.parquet(os.path.join(state, "closed_months")).select("date").collect()
    assert len(closed) == len({r.date for r in closed})
    late = spark.read.parquet(os.path.join(state, "late_records")).count()
    assert late == sum(r[2] for r in resumed)


def test_deliveries_restart(spark, sf001, tmp_path):
    from quillspark.streaming.deliveries import process_deliveries, read_marks

    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    d = spark.read.parquet(os.path.join(sf001, "deliveries.parquet"))
    d.limit(3).write.parquet(os.path.join(landing, "deliveries_1.parquet"))
    process_deliveries(spark, landing, state, "*.parquet")
    d.write.parquet(os.path.join(landing, "deliveries_2.parquet"))
    out = process_deliveries(spark, landing, state, "*.parquet").collect()
    paths = [r.path for r in out]
    assert len(paths) == len(set(paths)) == d.where(F.col("path").isNotNull()).select("path").distinct().count()
    assert read_marks(spark, state).count() == len(paths)


def test_tables_of_several_files(spark, sf001, tmp_path):
    """A report's records may be spread over the files of a table, and over two runs, in any order."""
    from quillspark.streaming.deliveries import deliveries_stream
    from quillspark.streaming.traffic import count_with_watermark, ingest_traffic_files, traffic_files_stream, traffic_watermarked_counts

    rows = lambda df: Counter(map(str, df.collect()))
    for name in ("traffic_lines", "deliveries"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(4).write.parquet(str(tmp_path / "whole" / f"{name}.parquet"))
    whole = str(tmp_path / "whole")
    want, counts = rows(traffic_files_stream(spark, sf001)), rows(traffic_watermarked_counts(spark, sf001))
    assert rows(traffic_files_stream(spark, whole)) == want
    assert rows(traffic_watermarked_counts(spark, whole)) == counts
    assert rows(deliveries_stream(spark, whole)) == rows(deliveries_stream(spark, sf001))

    lines = spark.read.parquet(f"{sf001}/traffic_lines.parquet")
    first = lines.groupBy("path").agg(F.min("landed_at").alias("landed_at"))
    lines = lines.join(first, ["path", "landed_at"], "left_semi").select(*lines.columns)
    landing = str(tmp_path / "landing")
    for part in (0, 1):
        lines.where(F.col("line_no") % 2 == part).repartition(3).write.parquet(f"{landing}/traffic_lines_{part}.parquet")
        got = rows(ingest_traffic_files(spark, landing, str(tmp_path / "files")))
        months = rows(count_with_watermark(spark, landing, str(tmp_path / "counts")))
    assert got == want
    assert months == counts
