"""Monthly retailer traffic: backfill of closed months, report checks and traffic reports.

All jobs start from the landed record table ``traffic_lines`` (one row per CSV record of a
landed report file). Files are parsed in parallel; no step loops over months or files on
the driver. Wide per-record work is pre-aggregated before any join with lookups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.csv_cells import csv_cells
from quillspark.functions.dates import month_index, path_date
from quillspark.functions.numbers import lenient_number
from quillspark.operators.calendar import missing_months
from quillspark.plans import sqlparts as q
from quillspark.sources.reports import METRIC_HEADERS, METRICS, first_landings, report_files, report_rows
from quillspark.tables import read_table, spread

DEFAULT_START = "2018-01-01"
GRACE_DAYS = 45

MONTHLY_COLUMNS = ["date", "asin", "title", *METRICS]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_lines")


def _checked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data records of files whose stated period starts on the file's month."""
    lines = _lines(spark, data_dir)
    return report_rows(lines, report_files(first_landings(lines)).where(F.col("period_ok")))


def _all_rows(spark: SparkSession, data_dir: str, raw_metrics: bool = False) -> DataFrame:
    lines = _lines(spark, data_dir)
    return report_rows(lines, report_files(first_landings(lines)), raw_metrics=raw_metrics)


# --- backfill -----------------------------------------------------------------------------


def traffic_months_to_fetch(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, as_of: str | dt.date | None = None
) -> DataFrame:
    """Closed months, oldest first, from ``start`` that the monthly table still lacks."""
    loaded = read_table(spark, data_dir, "loaded_months")
    return missing_months(spark, loaded, start, as_of).orderBy("date")


TRAFFIC_MONTHS_TO_FETCH_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS date
  FROM generate_series(DATE '2018-01-01', CAST(date_trunc('month', current_date) AS DATE) - INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)
)
SELECT date FROM months WHERE date NOT IN (SELECT date FROM loaded_months) ORDER BY date
"""


def traffic_monthly(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, as_of: str | dt.date | None = None
) -> DataFrame:
    """Cleaned metrics of every closed month not yet loaded, from the landed report files.

    Only files whose own stated period starts on their month are accepted; the others are
    listed by ``traffic_rejected_files``. ASIN and title '' become null. Publish the result
    with ``publish_traffic_monthly`` so that a rerun adds nothing.
    """
    loaded = read_table(spark, data_dir, "loaded_months")
    return monthly_from_records(spark, _lines(spark, data_dir), loaded, start, as_of)


def monthly_from_records(
    spark: SparkSession, lines: DataFrame, loaded: DataFrame, start: str = DEFAULT_START, as_of: str | dt.date | None = None
) -> DataFrame:
    """The monthly backfill from any report record table ``(path, landed_at, line_no, record)``,
    such as one read from landed CSV files with ``sources.reports.landed_report_records``,
    and the loaded months ``(date)``."""
    wanted = missing_months(spark, loaded, start, as_of)
    files = report_files(first_landings(lines)).where(F.col("period_ok"))
    files = files.join(wanted.withColumnRenamed("date", "file_month"), "file_month", "left_semi")
    rows = report_rows(lines, files)
    return rows.select(
        "date",
        F.nullif(F.col("asin"), F.lit("")).alias("asin"),
        F.nullif(F.col("title"), F.lit("")).alias("title"),
        *METRICS,
    )


TRAFFIC_MONTHLY_SQL = f"""
WITH {q.TRAFFIC_BASE},
wanted AS (
  SELECT CAST(m AS DATE) AS date
  FROM generate_series(DATE '2018-01-01', CAST(date_trunc('month', current_date) AS DATE) - INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)
  WHERE CAST(m AS DATE) NOT IN (SELECT date FROM loaded_months)
)
SELECT date, nullif(asin, '') AS asin, nullif(title, '') AS title, {q.METRIC_COLUMNS}
FROM traffic_rows WHERE period_ok AND date IN (SELECT date FROM wanted)
"""


def traffic_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of report files that landed after their month was loaded, which ``traffic_monthly`` never reads again.

    ``path`` and ``line_no`` say where a record stands. Publish the rows with ``publish_late_backfill``.
    """
    lines = _lines(spark, data_dir)
    loads = read_table(spark, data_dir, "loaded_months").groupBy(F.col("date").alias("file_month")).agg(F.max("loaded_at").alias("loaded_at"))
    files = report_files(first_landings(lines)).where(F.col("period_ok")).join(loads, "file_month")
    return report_rows(lines, files.where(F.col("landed_at") > F.col("loaded_at"))).select(
        "path", "line_no", "date",
        F.nullif(F.col("asin"), F.lit("")).alias("asin"),
        F.nullif(F.col("title"), F.lit("")).alias("title"),
        *METRICS,
    )


TRAFFIC_LATE_BACKFILL_SQL = f"""
WITH {q.TRAFFIC_BASE},
loads AS (SELECT date, max(loaded_at) AS loaded_at FROM loaded_months GROUP BY date),
landed AS (SELECT path, min(landed_at) AS landed_at FROM traffic_lines GROUP BY path)
SELECT r.path, r.line_no, r.date, nullif(r.asin, '') AS asin, nullif(r.title, '') AS title, {q.METRIC_COLUMNS}
FROM traffic_rows r JOIN landed f ON f.path = r.path JOIN loads l ON l.date = r.date
WHERE r.period_ok AND f.landed_at > l.loaded_at
"""


# --- record and file checks ---------------------------------------------------------------


def report_records_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record split into its CSV cells, all landings kept."""
    lines = _lines(spark, data_dir)
    return spread(lines).select(
        "path", "landed_at", "line_no", csv_cells(F.col("record")).alias("cells")
    ).withColumn("n_cells", F.size("cells"))


REPORT_RECORDS_PARSE_SQL = f"""
SELECT path, landed_at, line_no, cells, CAST(len(cells) AS INTEGER) AS n_cells
FROM (SELECT path, landed_at, line_no, {q.csv_cells('record')} AS cells FROM traffic_lines)
"""


def report_period_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's stated period start next to the month in its name."""
    files = report_files(first_landings(_lines(spark, data_dir)))
    return files.select(
        "path",
        "file_month",
        "period_cell",
        F.col("stated_start").alias("period_start"),
        F.col("period_ok").alias("matches"),
    )


REPORT_PERIOD_EXTRACT_SQL = f"""
WITH {q.TRAFFIC_BASE}
SELECT path, file_month, pre[7] AS period_cell, stated_start AS period_start, period_ok AS matches FROM files3
"""


def traffic_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list: files whose stated period is missing or is not their month."""
    files = report_files(first_landings(_lines(spark, data_dir)))
    return files.where(~F.col("period_ok")).select("path", "file_month", "stated_start")


TRAFFIC_REJECTED_FILES_SQL = f"""
WITH {q.TRAFFIC_BASE}
SELECT path, file_month, stated_start FROM files3 WHERE NOT period_ok
"""


def traffic_cells_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data records as (header, value) cells by position, whatever each file's column order."""
    lines = _lines(spark, data_dir)
    files = report_files(first_landings(lines)).select("path", "landed_at", "header")
    records = spread(lines.where(F.col("line_no") >= 3).join(files, ["path", "landed_at"]))
    data = records.withColumn("cells", csv_cells(F.col("record")))
    exploded = data.select("path", "line_no", "cells", F.posexplode("header").alias("pos", "header"))
    return exploded.select(
        "path",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        "header",
        F.try_element_at(F.col("cells"), F.col("pos") + 1).alias("value"),
    )


TRAFFIC_CELLS_BY_HEADER_SQL = f"""
WITH {q.TRAFFIC_BASE}
SELECT s.path, s.line_no, CAST(p.i AS INTEGER) AS position, f.header[p.i] AS header, s.cells[p.i] AS value
FROM split s JOIN files f ON s.path = f.path
CROSS JOIN LATERAL (SELECT unnest(range(1, len(f.header) + 1)) AS i) p
WHERE s.line_no >= 3
"""


def metric_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient numeric value of every distinct metric cell text."""
    rows = _all_rows(spark, data_dir, raw_metrics=True)
    raw = rows.select(F.explode(F.array(*[F.col(m) for m in METRICS])).alias("raw")).where(F.col("raw").isNotNull())
    return raw.distinct().select("raw", lenient_number(F.col("raw")).alias("value"))


METRIC_TEXT_VALUES_SQL = f"""
WITH {q.TRAFFIC_BASE},
cells AS (
  SELECT unnest([{', '.join(m + '_raw' for m in q.METRIC_NAMES)}]) AS raw FROM rows_raw
)
SELECT raw, {q.lenient('raw')} AS value FROM (SELECT DISTINCT raw FROM cells WHERE raw IS NOT NULL)
"""


def traffic_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: landings, period check, data records, distinct ASINs and unparseable metrics."""
    lines = _lines(spark, data_dir)
    landings = lines.groupBy("path").agg(F.countDistinct("landed_at").alias("landings"))
    files = report_files(first_landings(lines))
    rows = report_rows(lines, files)
    nulls = sum(F.col(m).isNull().cast("long") for m in METRICS)
    per_file = rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("asin").alias("asins"),
        F.sum(nulls).alias("null_metrics"),
    )
    return (
        files.select("path", "file_month", F.col("period_ok"))
        .join(landings, "path")
        .join(per_file, "path", "left")
        .select(
            "path",
            "file_month",
            "landings",
            "period_ok",
            F.coalesce("records", F.lit(0)).alias("records"),
            F.coalesce("asins", F.lit(0)).alias("asins"),
            F.coalesce("null_metrics", F.lit(0)).alias("null_metrics"),
        )
    )


TRAFFIC_FILE_SUMMARY_SQL = f"""
WITH {q.TRAFFIC_BASE},
landings AS (SELECT path, count(DISTINCT landed_at) AS landings FROM traffic_lines GROUP BY path),
per_file AS (
  SELECT path, count(*) AS records, count(DISTINCT asin) AS asins,
         sum({' + '.join(f'CAST({m} IS NULL AS BIGINT)' for m in q.METRIC_NAMES)}) AS null_metrics
  FROM traffic_rows GROUP BY path
)
SELECT f.path, f.file_month, l.landings, f.period_ok,
       coalesce(p.records, 0) AS records, coalesce(p.asins, 0) AS asins,
       CAST(coalesce(p.null_metrics, 0) AS BIGINT) AS null_metrics
FROM files3 f JOIN landings l ON f.path = l.path LEFT JOIN per_file p ON f.path = p.path
"""


def traffic_metric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and metric header: cells and cells failing the lenient parse.

    Counts are aggregated per month first and only then unpivoted to one row per metric,
    so the shuffle carries one row per month and map task, not one per cell.
    """
    rows = _all_rows(spark, data_dir)
    per_month = rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("cells"),
        *[F.count_if(F.col(m).isNull()).alias(m) for m in METRICS],
    )
    stack = ", ".join(f"'{h.replace(chr(39), chr(39) * 2)}', `{m}`" for h, m in METRIC_HEADERS.items())
    return per_month.select(
        "date", "cells", F.expr(f"stack({len(METRICS)}, {stack}) AS (metric, nulls)")
    ).select("date", "metric", "cells", F.col("nulls").cast("long").alias("nulls"))


TRAFFIC_METRIC_NULLS_SQL = f"""
WITH {q.TRAFFIC_BASE},
long AS (
  SELECT date, unnest([{', '.join(repr(h) for h in METRIC_HEADERS)}]) AS metric,
         unnest([{', '.join(q.METRIC_NAMES)}]) AS value
  FROM traffic_rows
)
SELECT date, metric, count(*) AS cells, count(*) FILTER (WHERE value IS NULL) AS nulls FROM long GROUP BY date, metric
"""


def report_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct header layouts, with how many files used each and in which months."""
    files = report_files(first_landings(_lines(spark, data_dir)))
    return files.groupBy("header").agg(
        F.countDistinct("path").alias("n_files"),
        F.min("file_month").alias("first_month"),
        F.max("file_month").alias("last_month"),
    )


REPORT_LAYOUT_DRIFT_SQL = f"""
WITH {q.TRAFFIC_BASE}
SELECT header, count(DISTINCT path) AS n_files, min(file_month) AS first_month, max(file_month) AS last_month
FROM files GROUP BY header
"""


def traffic_late_landings(spark: SparkSession, data_dir: str, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Files whose earliest landing came more than ``grace_days`` after their month ended."""
    first = _lines(spark, data_dir).groupBy("path").agg(F.min("landed_at").alias("landed_at"))
    month_end = F.add_months(F.col("file_month"), 1)
    return (
        first.select("path", "landed_at", path_date(F.col("path")).alias("file_month"))
        .where(F.col("landed_at") > F.date_add(month_end, grace_days).cast("timestamp_ntz"))
        .select("path", "file_month", "landed_at", F.datediff(F.col("landed_at"), month_end).cast("int").alias("days_late"))
    )


TRAFFIC_LATE_LANDINGS_SQL = f"""
WITH f AS (SELECT path, min(landed_at) AS landed_at FROM traffic_lines GROUP BY path),
g AS (SELECT path, landed_at, {q.path_date('path')} AS file_month FROM f)
SELECT path, file_month, landed_at,
       CAST(floor(epoch(landed_at - CAST(file_month + INTERVAL 1 MONTH AS TIMESTAMP)) / 86400) AS INTEGER) AS days_late
FROM g WHERE landed_at > CAST(file_month + INTERVAL 1 MONTH AS TIMESTAMP) + INTERVAL {GRACE_DAYS} DAY
"""


def traffic_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data records repeated at two or more line numbers inside one file's earliest landing."""
    first = first_landings(_lines(spark, data_dir))
    return (
        first.where(F.col("line_no") >= 3)
        .groupBy("path", "record")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line"))
        .where(F.col("copies") >= 2)
    )


TRAFFIC_DUPLICATE_RECORDS_SQL = f"""
WITH {q.TRAFFIC_BASE}
SELECT path, record, count(*) AS copies, min(line_no) AS first_line
FROM first_landing WHERE line_no >= 3 GROUP BY path, record HAVING count(*) >= 2
"""


# --- traffic reports ----------------------------------------------------------------------


def traffic_asin_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month each ASIN appears in, months present and distinct titles."""
    rows = _checked_rows(spark, data_dir).where(F.col("asin").isNotNull())
    return rows.groupBy("asin").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("date").alias("months"),
        F.countDistinct("title").alias("titles"),
    )


TRAFFIC_ASIN_PRESENCE_SQL = f"""
WITH {q.TRAFFIC_BASE}
SELECT asin, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS months,
       count(DISTINCT title) AS titles
FROM traffic_rows WHERE period_ok AND asin IS NOT NULL GROUP BY asin
"""


def _asin_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _checked_rows(spark, data_dir)
    return rows.groupBy("date", "asin").agg(F.max("total_gv_pct").alias("gv_pct"))


def traffic_top_asins(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` ASINs of each month by largest share of glance views; ties by ASIN.

    The rank filter lets Spark keep only the top rows per month in each map task before
    the shuffle, so a month with many ASINs does not concentrate its rows in one task.
    """
    share = _asin_month_share(spark, data_dir).where(F.col("gv_pct").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("gv_pct").desc(), F.col("asin").asc_nulls_first())
    return (
        share.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int").alias("rank"), "asin", F.col("gv_pct").alias("total_gv_pct"))
    )


TRAFFIC_TOP_ASINS_SQL = f"""
WITH {q.TRAFFIC_BASE},
share AS (
  SELECT date, asin, max(total_gv_pct) AS v FROM traffic_rows WHERE period_ok GROUP BY date, asin
),
ranked AS (
  SELECT date, asin, v, row_number() OVER (PARTITION BY date ORDER BY v DESC, asin ASC NULLS FIRST) AS rank
  FROM share WHERE v IS NOT NULL
)
SELECT date, CAST(rank AS INTEGER) AS rank, asin, v AS total_gv_pct FROM ranked WHERE rank <= 10
"""


def traffic_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ASIN's monthly share next to its share in the previous month it appeared in.

    The window runs over (asin, month) pairs, at most one per month and ASIN, so even the
    busiest ASIN's partition stays small.
    """
    share = _asin_month_share(spark, data_dir)
    w = Window.partitionBy("asin").orderBy("date")
    prev = F.lag("date").over(w)
    out = share.select("asin", "date", "gv_pct", prev.alias("prev_date"), F.lag("gv_pct").over(w).alias("prev_gv_pct"))
    return out.withColumn("months_gap", (month_index(F.col("date")) - month_index(F.col("prev_date"))).cast("int"))


TRAFFIC_MONTH_OVER_MONTH_SQL = f"""
WITH {q.TRAFFIC_BASE},
share AS (SELECT asin, date, max(total_gv_pct) AS gv_pct FROM traffic_rows WHERE period_ok GROUP BY asin, date),
w AS (
  SELECT asin, date, gv_pct,
         lag(date) OVER (PARTITION BY asin ORDER BY date) AS prev_date,
         lag(gv_pct) OVER (PARTITION BY asin ORDER BY date) AS prev_gv_pct
  FROM share
)
SELECT asin, date, gv_pct, prev_date, prev_gv_pct,
       CAST((year(date) * 12 + month(date)) - (year(prev_date) * 12 + month(prev_date)) AS INTEGER) AS months_gap
FROM w
"""


def traffic_distinct_asins_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ASINs per month (1% relative standard deviation).

    Sketches merge map-side, so the cost is one small sketch per month and task however
    long the history.
    """
    rows = _checked_rows(spark, data_dir)
    return rows.groupBy("date").agg(F.approx_count_distinct("asin", rsd).cast("double").alias("asins"))


def traffic_gv_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of glance-view share per month.

    ``percentile_approx`` keeps a mergeable quantile summary per month whose rank error is
    at most n / accuracy (0.1% here, ten times inside a 1% tolerance); the returned values
    are actual data values.
    """
    rows = _checked_rows(spark, data_dir).where(F.col("total_gv_pct").isNotNull())
    agg = rows.groupBy("date").agg(
        F.count("total_gv_pct").alias("n"),
        F.percentile_approx("total_gv_pct", [0.5, 0.9], accuracy).alias("p"),
    )
    return agg.select("date", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


# --- traffic joined to the catalog --------------------------------------------------------


def asin_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (asin, primary_isbn13): active catalog ASINs mapped through the crosswalk."""
    catalog = (
        read_table(spark, data_dir, "catalog_asins")
        .where(F.col("activate") == 1)
        .select("asin", "reference_id")
        .distinct()
    )
    crosswalk = (
        read_table(spark, data_dir, "pricing")
        .where(F.col("primary_isbn13").isNotNull() & (F.col("primary_isbn13") != ""))
        .select("isbn13", "primary_isbn13")
        .distinct()
    )
    return (
        catalog.join(crosswalk, catalog.reference_id == crosswalk.isbn13)
        .select("asin", "primary_isbn13")
        .distinct()
    )


def _asin_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic rows pre-aggregated to (date, asin) before they meet any lookup."""
    rows = _checked_rows(spark, data_dir)
    return rows.groupBy("date", "asin").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_gv_pct").alias("gv")
    )


def traffic_by_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly traffic per work: rows, distinct ASINs and summed share, via catalog and crosswalk."""
    totals = _asin_month_totals(spark, data_dir)
    joined = totals.join(asin_works(spark, data_dir), "asin")
    return joined.groupBy("date", "primary_isbn13").agg(
        F.sum("rows").alias("asin_rows"),
        F.count(F.lit(1)).alias("asins"),
        F.sum("gv").alias("gv_pct_sum"),
    )


_ASIN_WORKS_SQL = """
asin_works AS (
  SELECT DISTINCT c.asin, p.primary_isbn13
  FROM (SELECT DISTINCT asin, reference_id FROM catalog_asins WHERE activate = 1) c
  JOIN (SELECT DISTINCT isbn13, primary_isbn13 FROM pricing WHERE primary_isbn13 IS NOT NULL AND primary_isbn13 <> '') p
    ON c.reference_id = p.isbn13
)
"""

TRAFFIC_BY_WORK_SQL = f"""
WITH {q.TRAFFIC_BASE}, {_ASIN_WORKS_SQL}
SELECT t.date, w.primary_isbn13, count(*) AS asin_rows, count(DISTINCT t.asin) AS asins, sum(t.total_gv_pct) AS gv_pct_sum
FROM traffic_rows t JOIN asin_works w ON t.asin = w.asin
WHERE t.period_ok
GROUP BY t.date, w.primary_isbn13
"""


def traffic_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly traffic per publisher of the works each ASIN reaches; a row counts once per publisher."""
    publishers = (
        read_table(spark, data_dir, "book_docs")
        .where(F.col("publisher").isNotNull() & F.col("primary_isbn").isNotNull())
        .select(F.col("primary_isbn").alias("primary_isbn13"), "publisher")
        .distinct()
    )
    asin_publishers = asin_works(spark, data_dir).join(publishers, "primary_isbn13").select("asin", "publisher").distinct()
    totals = _asin_month_totals(spark, data_dir)
    return (
        totals.join(asin_publishers, "asin")
        .groupBy("date", "publisher")
        .agg(F.sum("rows").alias("asin_rows"), F.sum("gv").alias("gv_pct_sum"))
    )


TRAFFIC_BY_PUBLISHER_SQL = f"""
WITH {q.TRAFFIC_BASE}, {_ASIN_WORKS_SQL},
pubs AS (
  SELECT DISTINCT w.asin, b.publisher
  FROM asin_works w JOIN book_docs b ON b.primary_isbn = w.primary_isbn13
  WHERE b.publisher IS NOT NULL
)
SELECT t.date, p.publisher, count(*) AS asin_rows, sum(t.total_gv_pct) AS gv_pct_sum
FROM traffic_rows t JOIN pubs p ON t.asin = p.asin
WHERE t.period_ok
GROUP BY t.date, p.publisher
"""


def traffic_unknown_asins(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASINs in any report (period check or not) that no catalog row or book document knows."""
    rows = _all_rows(spark, data_dir).where(F.col("asin").isNotNull() & (F.col("asin") != ""))
    per_asin = rows.groupBy("asin").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows")
    )
    known = (
        read_table(spark, data_dir, "catalog_asins").select("asin")
        .unionByName(read_table(spark, data_dir, "book_docs").select("asin"))
        .where(F.col("asin").isNotNull())
    )
    return per_asin.join(known, "asin", "left_anti")


TRAFFIC_UNKNOWN_ASINS_SQL = f"""
WITH {q.TRAFFIC_BASE}
SELECT asin, min(date) AS first_date, max(date) AS last_date, count(*) AS rows
FROM traffic_rows
WHERE asin IS NOT NULL AND asin <> ''
  AND asin NOT IN (SELECT asin FROM catalog_asins WHERE asin IS NOT NULL)
  AND asin NOT IN (SELECT asin FROM book_docs WHERE asin IS NOT NULL)
GROUP BY asin
"""


def publish_traffic_monthly(
    spark: SparkSession, data_dir: str, target_path: str, start: str = DEFAULT_START, as_of: str | dt.date | None = None
) -> int:
    """Append the backfilled months to the month-partitioned table at ``target_path``.

    Only months not yet in the target are written, one partition each; a rerun adds
    nothing. Returns the number of months added.
    """
    from quillspark.sinks.tables import append_new_partitions

    return append_new_partitions(spark, traffic_monthly(spark, data_dir, start, as_of), target_path, "date")


def publish_late_backfill(spark: SparkSession, data_dir: str, target_path: str) -> None:
    """Add the rows of late files to the month-partitioned table at ``target_path``.

    The other rows of their months stay. Added rows name their file in the column ``late_file``, which
    records the load together with the rows: a rerun finds the files there and adds nothing.
    """
    from quillspark.session import fresh_dir
    from quillspark.sinks.files import write_dated

    table = spark.read.option("mergeSchema", "true").parquet(target_path)
    if "late_file" not in table.columns:
        table = table.withColumn("late_file", F.lit(None).cast("string"))
    late = traffic_late_backfill(spark, data_dir).drop("line_no").withColumnRenamed("path", "late_file")
    new = late.join(table.select("late_file").distinct(), "late_file", "left_anti")
    months = table.join(new.select("date").distinct(), "date", "left_semi").unionByName(new)
    # Written elsewhere first, since the months replace partitions that they are read from.
    stage = fresh_dir(spark, "late-traffic")
    months.write.parquet(stage)
    write_dated(spark.read.parquet(stage), target_path)
