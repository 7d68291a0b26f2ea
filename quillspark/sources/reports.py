"""Retailer traffic report files.

Each report is a CSV file whose record 1 is a preamble of ``Label=[value]`` cells (the 7th
states the reporting period) and whose record 2 is the header. Landed files are kept as a
record table ``(path, landed_at, line_no, record)``: one row per CSV record, with the raw
record text. A file can land more than once; only its earliest landing counts.

Columns are found by header name in each file, because later files add and move columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.csv_cells import csv_cells
from quillspark.functions.dates import path_date, period_start
from quillspark.functions.numbers import lenient_number
from quillspark.tables import spread

# Header text of each report column we read, with the output column name, in output order.
ID_HEADERS = {"ASIN": "asin", "Product Title": "title"}
METRIC_HEADERS = {
    "% of Total GVs": "total_gv_pct",
    "Change in Glance View - Prior Period": "change_gv_prior_month",
    "Change in GV Last Year": "change_gv_last_year",
    "Unique Visitors - Prior Period": "uv_prior_month",
    "Unique Visitors - Last Year": "uv_last_year",
    "Conversion Percentile": "conv_pctl",
    "Change in Conversion - Prior Period": "change_conv_prior_month",
    "Change in Conversion Last Year": "change_conv_last_year",
    "Fast Track Glance View": "fast_track_gv",
    "Fast Track Glance View - Prior Period": "fast_track_gv_prior_month",
    "Fast Track Glance View - Last Year": "fast_track_gv_last_year",
}
METRICS = list(METRIC_HEADERS.values())
PERIOD_CELL = 7


def first_landings(lines: DataFrame) -> DataFrame:
    """Keep only the records of each path's earliest landing.

    The per-path minimum is a small aggregate (one row per file), so the semi join is
    broadcast by AQE when it fits and falls back to a skew-aware sort-merge join when not.
    """
    earliest = lines.groupBy("path").agg(F.min("landed_at").alias("landed_at"))
    return lines.join(earliest, ["path", "landed_at"], "left_semi")


def report_files(first: DataFrame) -> DataFrame:
    """One row per path (earliest landing): month, preamble and header cells, period check,
    and the 1-based position of each known column (null when the header lacks it)."""
    heads = (
        first.where(F.col("line_no") <= 2)
        .groupBy("path", "landed_at")
        .agg(
            F.max(F.when(F.col("line_no") == 1, F.col("record"))).alias("preamble"),
            F.max(F.when(F.col("line_no") == 2, F.col("record"))).alias("header_record"),
        )
    )
    files = heads.select(
        "path",
        "landed_at",
        path_date(F.col("path")).alias("file_month"),
        csv_cells(F.col("preamble")).alias("preamble_cells"),
        csv_cells(F.col("header_record")).alias("header"),
    )
    period_cell = F.try_element_at(F.col("preamble_cells"), F.lit(PERIOD_CELL))
    files = files.withColumn("period_cell", period_cell).withColumn("stated_start", period_start(F.col("period_cell")))
    files = files.withColumn("period_ok", F.coalesce(F.col("stated_start") == F.col("file_month"), F.lit(False)))
    positions = [
        F.nullif(F.array_position(F.col("header"), text), F.lit(0)).cast("int").alias(f"pos_{name}")
        for text, name in {**ID_HEADERS, **METRIC_HEADERS}.items()
    ]
    return files.select("*", *positions)


def _cell(name: str) -> Column:
    return F.try_element_at(F.col("cells"), F.col(f"pos_{name}"))


def report_rows(lines: DataFrame, files: DataFrame, raw_metrics: bool = False) -> DataFrame:
    """One row per data record (line_no >= 3) of the given files, with header-named cells.

    ``files`` comes from ``report_files`` and may be filtered (period check, wanted months). Only the records of
    these landings are split into cells, and only the metrics that a caller selects are parsed.
    Metrics are lenient numbers unless ``raw_metrics`` keeps the text.
    """
    positions = [c for c in files.columns if c.startswith("pos_")]
    wanted = files.select("path", "landed_at", "file_month", "period_ok", *positions)
    records = spread(lines.where(F.col("line_no") >= 3).join(wanted, ["path", "landed_at"]))
    metric = _cell if raw_metrics else lambda name: lenient_number(_cell(name))
    return records.withColumn("cells", csv_cells(F.col("record"))).select(
        "path",
        "landed_at",
        "line_no",
        "record",
        F.col("file_month").alias("date"),
        "period_ok",
        _cell("asin").alias("asin"),
        _cell("title").alias("title"),
        *[metric(n).alias(n) for n in METRICS],
    )


def landed_report_records(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read landed report CSV files into the record table ``(path, landed_at, line_no, record)``.

    Quoted cells may hold line feeds, so whether a line begins a record depends on all quotes before it.
    Spark still reads a file in blocks, by many tasks: each block counts its quotes and the records it would
    begin in either state, and one row a block is enough to tell in which state, and at which record, each begins.
    The file's modification time stands for its landing time. A carriage return before a record's line feed is dropped.
    """
    n_quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    lines = spark.read.text(path_glob, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        (n_quotes % 2).alias("odd"),
    )
    in_block = Window.partitionBy("path", "block").orderBy("line")
    up_to = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Whether a line begins inside quotes if its block does not.
    lines = lines.withColumn("inside", (F.sum("odd").over(up_to) - F.col("odd")) % 2)
    lines = lines.withColumn("begun_outside", F.sum(1 - F.col("inside")).over(up_to)).withColumn("begun_inside", F.sum("inside").over(up_to))

    blocks = lines.groupBy("path", "block").agg(
        (F.sum("odd") % 2).alias("odd"), F.max("begun_outside").alias("begun_outside"), F.max("begun_inside").alias("begun_inside")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("opened", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("opened") == 0, F.col("begun_outside")).otherwise(F.col("begun_inside"))
    blocks = blocks.select("path", "block", "opened", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("records"))

    placed = lines.join(blocks, ["path", "block"]).withColumn("line_no", (F.col("records") + begun).cast("int"))
    whole = (F.col("inside") == F.col("opened")) & (F.col("odd") == 0)
    record = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "line", "value"))), lambda part: part["value"]), "\n")
    records = placed.where(whole).select("path", "landed_at", "line_no", F.col("value").alias("record")).unionByName(
        placed.where(~whole).groupBy("path", "landed_at", "line_no").agg(record.alias("record"))
    )
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def report_cells(records: DataFrame) -> DataFrame:
    """The named cells of all data records as text: ``path``, ``record_no``, ``asin``, ``title`` and the metrics.

    ``records`` is a record table, such as one read with ``landed_report_records``. Records 1 and 2 are the preamble and
    the header; empty records are left out, and empty and missing cells are null.
    """
    rows = report_rows(records.where("line_no <= 2 or record <> ''"), report_files(records), raw_metrics=True)
    cells = [F.nullif(F.col(c), F.lit("")).alias(c) for c in ("asin", "title", *METRICS)]
    return rows.select("path", F.col("line_no").cast("long").alias("record_no"), *cells)
