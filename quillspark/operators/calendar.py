"""Calendar spines and backfill work lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_of_column(as_of: str | dt.date | None) -> Column:
    """The run date: the given date, or today's date in the session time zone."""
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def month_starts(spark: SparkSession, start: str, as_of: str | dt.date | None) -> DataFrame:
    """First days of months from ``start`` up to but excluding the ``as_of`` month.

    These are the closed months. A monthly sequence replaces a day-by-day spine filtered to
    first days, which gives the same dates with 30 times fewer rows.
    """
    lo = F.lit(start).cast("date")
    hi = as_of_column(as_of)
    first = F.trunc(lo, "month")
    last = F.add_months(F.trunc(hi, "month"), -1)
    seq = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
    return (
        spark.range(1)
        .select(F.explode(seq).alias("date"))
        .where(F.col("date") >= lo)
    )


def missing_months(spark: SparkSession, loaded: DataFrame, start: str, as_of: str | dt.date | None) -> DataFrame:
    """Closed months not present among ``loaded.date``; only exact dates remove a month."""
    return month_starts(spark, start, as_of).join(loaded.select("date"), "date", "left_anti")
