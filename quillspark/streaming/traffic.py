"""Streaming ingestion of landed traffic report records.

The landing folder holds record tables ``(path, landed_at, line_no, record)`` written as
report files arrive. Each report path is ingested once, at its earliest landing; a path
that lands again later adds nothing, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from quillspark.functions.dates import path_date
from quillspark.session import fresh_dir
from quillspark.sources.reports import METRICS, report_files, report_rows
from quillspark.streaming.batches import read_batches, run_available, write_batch

LINES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("line_no", IntegerType()),
        StructField("record", StringType()),
    ]
)
PATHS_SCHEMA = StructType([StructField("path", StringType()), StructField("landed_at", TimestampNTZType())])
STAGING_COLUMNS = ["path", "landed_at", "line_no", "date", "asin", "title", *METRICS]
STAGING_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("line_no", IntegerType()),
        StructField("date", DateType()),
        StructField("asin", StringType()),
        StructField("title", StringType()),
        *[StructField(m, DoubleType()) for m in METRICS],
    ]
)
GRACE_DAYS = 45


def landed_lines(spark: SparkSession, landing_dir: str, pattern: str = "traffic_lines*.parquet") -> DataFrame:
    """A stream over the record tables in ``landing_dir``, each a file or a folder of files."""
    return spark.readStream.schema(LINES_SCHEMA).parquet(f"{landing_dir.rstrip('/')}/{pattern}")


def _new_landings(batch: DataFrame, state_dir: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Records of every path's first landing, and that landing of the paths not seen before.

    A report's records may arrive in several files and batches: a path seen before goes on with the
    landing it began with.
    """
    seen = read_batches(batch.sparkSession, state_dir, "paths", PATHS_SCHEMA, before=batch_id).select("path", F.col("landed_at").alias("begun"))
    landings = batch.groupBy("path").agg(F.min("landed_at").alias("landed_at")).join(seen, "path", "left")
    chosen = landings.select("path", F.coalesce("begun", "landed_at").alias("landed_at"))
    return batch.join(chosen, ["path", "landed_at"], "left_semi"), landings.where(F.col("begun").isNull()).drop("begun")


def _with_headers(first: DataFrame, state_dir: str, batch_id: int) -> DataFrame:
    """The records that can be parsed now: those of reports whose header is here or came before, and
    records that earlier batches held back for want of it."""
    spark = first.sparkSession
    heads = read_batches(spark, state_dir, "heads", LINES_SCHEMA, before=batch_id).drop("batch_id")
    parsed_before = heads.where(F.col("line_no") == 2).select("path").distinct()
    held = read_batches(spark, state_dir, "held", LINES_SCHEMA, before=batch_id).drop("batch_id").join(parsed_before, "path", "left_anti")
    known = heads.unionByName(first.where(F.col("line_no") <= 2))
    headed = known.where(F.col("line_no") == 2).select("path").distinct()
    data = first.where(F.col("line_no") >= 3)
    write_batch(data.join(headed, "path", "left_anti"), state_dir, "held", batch_id)
    write_batch(first.where(F.col("line_no") <= 2), state_dir, "heads", batch_id)
    return known.unionByName(data.unionByName(held).join(headed, "path", "left_semi"))


def ingest_traffic_files(spark: SparkSession, landing_dir: str, state_dir: str, pattern: str = "traffic_lines*.parquet") -> DataFrame:
    """Ingest newly landed report files into the staging table under ``state_dir``.

    Every month counts; there is no period check. Returns the staging table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        first, fresh = _new_landings(batch, state_dir, batch_id)
        lines = _with_headers(first, state_dir, batch_id)
        rows = report_rows(lines, report_files(lines)).select(*STAGING_COLUMNS)
        write_batch(rows, state_dir, "staging", batch_id)
        write_batch(fresh, state_dir, "paths", batch_id)
        batch.unpersist()

    run_available(landed_lines(spark, landing_dir, pattern), state_dir, handle, "traffic_files")
    return read_batches(spark, state_dir, "staging", STAGING_SCHEMA).select(*STAGING_COLUMNS)


def traffic_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed traffic report file exactly once, with its metric rows parsed."""
    return ingest_traffic_files(spark, data_dir, fresh_dir(spark, "traffic-files"))


COUNT_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("date", DateType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("records", LongType()),
        StructField("late", BooleanType()),
    ]
)
MONTH_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("on_time", LongType()),
        StructField("late", LongType()),
        StructField("files_on_time", LongType()),
        StructField("files_late", LongType()),
    ]
)


def month_close(month: F.Column, grace_days: int) -> F.Column:
    """A file month closes at the first day of the next month plus the grace period."""
    return F.date_add(F.add_months(month, 1), grace_days).cast("timestamp_ntz")


def _month_counts(counts: DataFrame) -> DataFrame:
    # A report whose records came in several batches has a count for each.
    paths = counts.groupBy("path", "date", "late").agg(F.sum("records").alias("records"))
    return paths.groupBy("date").agg(
        F.sum(F.when(~F.col("late"), F.col("records")).otherwise(0)).alias("on_time"),
        F.sum(F.when(F.col("late"), F.col("records")).otherwise(0)).alias("late"),
        F.count_if(~F.col("late")).alias("files_on_time"),
        F.count_if(F.col("late")).alias("files_late"),
    )


def count_with_watermark(
    spark: SparkSession, landing_dir: str, state_dir: str, grace_days: int = GRACE_DAYS, pattern: str = "traffic_lines*.parquet"
) -> DataFrame:
    """Monthly record counts that close each month ``grace_days`` after it ends.

    Files landing after their month's close are counted as late and their records are
    routed to the ``late_records`` table. A month's row is emitted to ``closed_months``
    once the newest landing seen passes its close. Returns the counts of every month.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        first, fresh = _new_landings(batch, state_dir, batch_id)
        data = first.where(F.col("line_no") >= 3)
        per_path = first.select("path", "landed_at").distinct().join(data.groupBy("path").agg(F.count(F.lit(1)).alias("records")), "path", "left").select(
            "path",
            path_date(F.col("path")).alias("date"),
            "landed_at",
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        )
        per_path = per_path.withColumn("late", F.col("landed_at") > month_close(F.col("date"), grace_days))
        write_batch(per_path.select("path", "date", "landed_at", "records", "late"), state_dir, "counts", batch_id)
        late_paths = per_path.where(F.col("late")).select("path", "landed_at")
        write_batch(data.join(late_paths, ["path", "landed_at"], "left_semi"), state_dir, "late_records", batch_id)
        write_batch(fresh, state_dir, "paths", batch_id)
        counts = read_batches(spark, state_dir, "counts", COUNT_SCHEMA, before=batch_id + 1)
        watermark = counts.agg(F.max("landed_at").alias("wm"))
        emitted = read_batches(spark, state_dir, "closed_months", MONTH_SCHEMA, before=batch_id).select("date")
        closed = (
            _month_counts(counts)
            .crossJoin(watermark)
            .where(month_close(F.col("date"), grace_days) <= F.col("wm"))
            .drop("wm")
            .join(emitted, "date", "left_anti")
        )
        write_batch(closed, state_dir, "closed_months", batch_id)
        batch.unpersist()

    run_available(landed_lines(spark, landing_dir, pattern), state_dir, handle, "traffic_counts")
    return _month_counts(read_batches(spark, state_dir, "counts", COUNT_SCHEMA)).select(
        "date", *[F.col(c).cast("long").alias(c) for c in ["on_time", "late", "files_on_time", "files_late"]]
    )


def traffic_watermarked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming monthly record counts with a 45-day grace period; later landings count as late."""
    return count_with_watermark(spark, data_dir, fresh_dir(spark, "traffic-counts"))


def _stream_sql() -> str:
    from quillspark.plans import sqlparts as q

    return f"""
WITH {q.TRAFFIC_BASE}
SELECT path, landed_at, line_no, date, asin, title, {q.METRIC_COLUMNS} FROM traffic_rows
"""


TRAFFIC_FILES_STREAM_SQL = _stream_sql()

TRAFFIC_WATERMARKED_COUNTS_SQL = f"""
WITH f AS (SELECT path, min(landed_at) AS landed_at FROM traffic_lines GROUP BY path),
r AS (
  SELECT f.path, f.landed_at,
         CAST(try_strptime(regexp_extract(f.path, '([0-9]{{8}})[^0-9]*$', 1), '%Y%m%d') AS DATE) AS date,
         (SELECT count(*) FROM traffic_lines l WHERE l.path = f.path AND l.landed_at = f.landed_at AND l.line_no >= 3) AS records
  FROM f
),
c AS (SELECT *, landed_at > CAST(date + INTERVAL 1 MONTH + INTERVAL {GRACE_DAYS} DAY AS TIMESTAMP) AS late FROM r)
SELECT date, CAST(sum(CASE WHEN NOT late THEN records ELSE 0 END) AS BIGINT) AS on_time,
       CAST(sum(CASE WHEN late THEN records ELSE 0 END) AS BIGINT) AS late,
       count(*) FILTER (WHERE NOT late) AS files_on_time, count(*) FILTER (WHERE late) AS files_late
FROM c GROUP BY date
"""
