"""Streaming processing of mailbox deliveries: each attachment path once, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from quillspark.session import fresh_dir
from quillspark.streaming.batches import read_batches, run_available, write_batch

DELIVERY_SCHEMA = StructType(
    [
        StructField("uid", LongType()),
        StructField("sender", StringType()),
        StructField("subject", StringType()),
        StructField("received", TimestampNTZType()),
        StructField("unread", BooleanType()),
        StructField("path", StringType()),
    ]
)
PROCESSED_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("uid", LongType()),
        StructField("sender", StringType()),
        StructField("received", TimestampNTZType()),
    ]
)
READ_SCHEMA = StructType([StructField("uid", LongType())])


def mark_read(deliveries: DataFrame, state_dir: str, batch_id: int) -> None:
    """Record deliveries as read, so later picks and runs skip them."""
    write_batch(deliveries.select("uid").distinct(), state_dir, "read_marks", batch_id)


def read_marks(spark: SparkSession, state_dir: str) -> DataFrame:
    """Uids of deliveries marked as read by earlier runs."""
    return read_batches(spark, state_dir, "read_marks", READ_SCHEMA).select("uid")


def process_deliveries(spark: SparkSession, landing_dir: str, state_dir: str, pattern: str = "deliveries*.parquet") -> DataFrame:
    """Process each delivered attachment path once, by its earliest delivery (ties by smaller
    uid); deliveries without an attachment are skipped. Returns the processed table."""
    stream = spark.readStream.schema(DELIVERY_SCHEMA).parquet(f"{landing_dir.rstrip('/')}/{pattern}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with_path = batch.where(F.col("path").isNotNull())
        best = F.min_by(F.struct("uid", "sender", "received"), F.struct("received", "uid"))
        first = with_path.groupBy("path").agg(best.alias("d")).select("path", "d.uid", "d.sender", "d.received")
        done = read_batches(spark, state_dir, "processed", PROCESSED_SCHEMA, before=batch_id).select("path")
        fresh = first.join(done, "path", "left_anti")
        write_batch(fresh, state_dir, "processed", batch_id)
        mark_read(fresh, state_dir, batch_id)

    run_available(stream, state_dir, handle, "deliveries")
    return read_batches(spark, state_dir, "processed", PROCESSED_SCHEMA).drop("batch_id")


def deliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each delivered attachment once, in arrival order, surviving restarts."""
    return process_deliveries(spark, data_dir, fresh_dir(spark, "deliveries"))


DELIVERIES_STREAM_SQL = """
SELECT path, uid, sender, received FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY received, uid) AS rn FROM deliveries WHERE path IS NOT NULL
) WHERE rn = 1
"""
