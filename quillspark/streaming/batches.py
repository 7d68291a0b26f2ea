"""Restartable micro-batch ingestion on Structured Streaming.

A stream of landed files is processed with ``foreachBatch``. Every output of a micro-batch
is written under ``<table>/batch_id=<n>`` with overwrite, so a batch that is retried after
a failure replaces its own earlier attempt instead of adding to it; the stream checkpoint
then records the batch as done. Together this gives exactly-once tables that survive
restarts and lost executors.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def table_path(state_dir: str, name: str) -> str:
    return os.path.join(state_dir, name)


def write_batch(df: DataFrame, state_dir: str, name: str, batch_id: int) -> None:
    """Write one micro-batch's rows of table ``name``, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(table_path(state_dir, name), f"{BATCH}={batch_id}"))


def read_batches(
    spark: SparkSession, state_dir: str, name: str, schema: StructType, before: int | None = None
) -> DataFrame:
    """All committed rows of table ``name`` (only batches before ``before`` when given)."""
    full = StructType(list(schema.fields) + [StructField(BATCH, LongType())])
    try:
        df = spark.read.schema(full).parquet(table_path(state_dir, name))
    except AnalysisException:
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df


def run_available(
    stream: DataFrame, state_dir: str, handler: Callable[[DataFrame, int], None], name: str = "ingest"
) -> None:
    """Process everything that has landed so far, then stop (``availableNow``)."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", os.path.join(state_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .queryName(f"{name}_{abs(hash(state_dir)) % 10**8}")
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
