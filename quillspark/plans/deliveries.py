"""Mailbox deliveries that carry report attachments: which one a run fetches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators.calendar import as_of_column
from quillspark.tables import read_table

# Sender of the daily campaign results report.
REPORT_SENDER = "reports@deals.example.com"
MAX_AGE_DAYS = 3


def pick_delivery(
    deliveries: DataFrame, as_of: str | dt.date | None = None, sender: str = REPORT_SENDER, read_uids: DataFrame | None = None
) -> DataFrame:
    """The unread delivery from ``sender`` naming the day before ``as_of``, received at most
    three days before it: the earliest received, ties by smaller uid; no row when none.

    Without ``as_of`` it is the latest day that has such a delivery. ``read_uids`` (a ``uid`` column) lists
    deliveries already marked as read by earlier runs; see ``quillspark.streaming.deliveries.mark_read``.
    """
    named = F.explode(F.regexp_extract_all("subject", F.lit("(?=([0-9]{4}-[0-9]{2}-[0-9]{2}))"), 1))
    cand = (
        deliveries.where((F.col("sender") == sender) & F.col("unread"))
        .withColumn("named", named)
        .withColumn("day", F.date_add(F.try_to_date("named", "yyyy-MM-dd"), 1))
        .where(F.col("received") >= F.date_sub("day", MAX_AGE_DAYS).cast("timestamp_ntz"))
    )
    if as_of is not None:
        cand = cand.where(F.col("day") == as_of_column(as_of))
    if read_uids is not None:
        cand = cand.join(read_uids.select("uid"), "uid", "left_anti")
    best = F.min_by(F.struct("uid", "received", "subject", "path"), F.struct(-F.unix_date("day"), "received", "uid"))
    return cand.agg(best.alias("r")).where(F.col("r").isNotNull()).select("r.uid", "r.received", "r.subject", "r.path")


def campaign_delivery_pick(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Pick the delivery that carries the campaign results report of the day before ``as_of``, by default the newest."""
    return pick_delivery(read_table(spark, data_dir, "deliveries"), as_of)


CAMPAIGN_DELIVERY_PICK_SQL = f"""
WITH named AS (
  SELECT *, try_cast(unnest(regexp_extract_all(subject, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')) AS DATE) + 1 AS day
  FROM deliveries WHERE sender = '{REPORT_SENDER}' AND unread
)
SELECT uid, received, subject, path FROM named
WHERE received >= day - INTERVAL {MAX_AGE_DAYS} DAY
ORDER BY day DESC, received, uid LIMIT 1
"""


def latest_delivery_per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest delivery of each sender (greatest received, ties by greater uid), read or not."""
    d = read_table(spark, data_dir, "deliveries")
    best = F.max_by(F.struct("uid", "received", "subject", "path"), F.struct("received", "uid"))
    return d.groupBy("sender").agg(best.alias("r")).select("sender", "r.uid", "r.received", "r.subject", "r.path")


LATEST_DELIVERY_PER_SENDER_SQL = """
SELECT sender, uid, received, subject, path FROM (
  SELECT *, row_number() OVER (PARTITION BY sender ORDER BY received DESC, uid DESC) AS rn FROM deliveries
) WHERE rn = 1
"""


def fetch_campaign_report(
    spark: SparkSession, data_dir: str, state_dir: str, as_of: str | dt.date | None = None, sender: str = REPORT_SENDER
) -> DataFrame:
    """Pick the delivery carrying yesterday's campaign report and mark it as read.

    Deliveries marked as read by earlier runs (kept under ``state_dir``) are not picked
    again. Returns the picked delivery, or no row. ``as_of`` is today by default.
    """
    from quillspark.streaming.deliveries import mark_read, read_marks

    picked = pick_delivery(read_table(spark, data_dir, "deliveries"), as_of or dt.date.today(), sender, read_marks(spark, state_dir))
    rows = picked.collect()
    if rows:
        mark_read(spark.createDataFrame(rows, picked.schema), state_dir, int(dt.datetime.now().timestamp() * 1000))
    return spark.createDataFrame(rows, picked.schema)
