"""DuckDB SQL fragments for the reference queries that the tests compare the jobs with.

They restate each job's rules in plain SQL over the input tables, registered as views
under their table names.
"""

from __future__ import annotations


def csv_cells(x: str) -> str:
    """Fields of a CSV record, unquoted."""
    return (
        f"""list_transform(regexp_extract_all(',' || {x}, ',("(?:[^"]|"")*"|[^,]*)', 1), """
        """lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"') """
        """THEN replace(c[2:-2], '""', '"') ELSE c END)"""
    )


def lenient(x: str) -> str:
    """Lenient metric number."""
    t = f"trim(replace(regexp_replace({x}, '[^0-9,.\\-]', ' ', 'g'), ',', ''))"
    return f"(CASE WHEN regexp_full_match({t}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({t} AS DOUBLE) END)"


def path_date(x: str) -> str:
    return f"CAST(try_strptime(regexp_extract({x}, '([0-9]{{8}})[^0-9]*$', 1), '%Y%m%d') AS DATE)"


def period_start(cell: str) -> str:
    s = f"replace({cell}, ' ', '')"
    pat = "'=\\[([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})([^0-9]|$)'"
    return (
        f"CAST(CASE WHEN regexp_matches({s}, {pat}) THEN try_strptime('20' || regexp_extract({s}, {pat}, 3) || '-' "
        f"|| regexp_extract({s}, {pat}, 1) || '-' || regexp_extract({s}, {pat}, 2), '%Y-%m-%d') END AS DATE)"
    )


def us_date(x: str) -> str:
    return f"CAST(CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({x}, '%m/%d/%Y') END AS DATE)"


def plain_decimal(x: str, p: int = 10, s: int = 2) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({x} AS DECIMAL({p},{s})) END)"


def plain_integer(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def trimmed_id(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


# Earliest landing of every report file, its records split into cells, and one row per file.
TRAFFIC_BASE = f"""
first_landing AS (
  SELECT l.path, l.landed_at, l.line_no, l.record
  FROM traffic_lines l
  JOIN (SELECT path, min(landed_at) AS landed_at FROM traffic_lines GROUP BY path) m
    ON l.path = m.path AND l.landed_at = m.landed_at
),
split AS (
  SELECT path, landed_at, line_no, record, {csv_cells('record')} AS cells FROM first_landing
),
files AS (
  SELECT path, {path_date('path')} AS file_month,
         first(cells) FILTER (WHERE line_no = 1) AS pre,
         first(cells) FILTER (WHERE line_no = 2) AS header
  FROM split WHERE line_no <= 2 GROUP BY path
),
files2 AS (
  SELECT *, {period_start('pre[7]')} AS stated_start FROM files
),
files3 AS (
  SELECT *, coalesce(stated_start = file_month, false) AS period_ok FROM files2
),
rows_raw AS (
  SELECT s.path, s.landed_at, s.line_no, s.record, f.file_month AS date, f.period_ok,
         s.cells[list_position(f.header, 'ASIN')] AS asin,
         s.cells[list_position(f.header, 'Product Title')] AS title,
         s.cells[list_position(f.header, '% of Total GVs')] AS total_gv_pct_raw,
         s.cells[list_position(f.header, 'Change in Glance View - Prior Period')] AS change_gv_prior_month_raw,
         s.cells[list_position(f.header, 'Change in GV Last Year')] AS change_gv_last_year_raw,
         s.cells[list_position(f.header, 'Unique Visitors - Prior Period')] AS uv_prior_month_raw,
         s.cells[list_position(f.header, 'Unique Visitors - Last Year')] AS uv_last_year_raw,
         s.cells[list_position(f.header, 'Conversion Percentile')] AS conv_pctl_raw,
         s.cells[list_position(f.header, 'Change in Conversion - Prior Period')] AS change_conv_prior_month_raw,
         s.cells[list_position(f.header, 'Change in Conversion Last Year')] AS change_conv_last_year_raw,
         s.cells[list_position(f.header, 'Fast Track Glance View')] AS fast_track_gv_raw,
         s.cells[list_position(f.header, 'Fast Track Glance View - Prior Period')] AS fast_track_gv_prior_month_raw,
         s.cells[list_position(f.header, 'Fast Track Glance View - Last Year')] AS fast_track_gv_last_year_raw
  FROM split s JOIN files3 f ON s.path = f.path
  WHERE s.line_no >= 3
),
traffic_rows AS (
  SELECT path, landed_at, line_no, record, date, period_ok, asin, title,
         {lenient('total_gv_pct_raw')} AS total_gv_pct,
         {lenient('change_gv_prior_month_raw')} AS change_gv_prior_month,
         {lenient('change_gv_last_year_raw')} AS change_gv_last_year,
         {lenient('uv_prior_month_raw')} AS uv_prior_month,
         {lenient('uv_last_year_raw')} AS uv_last_year,
         {lenient('conv_pctl_raw')} AS conv_pctl,
         {lenient('change_conv_prior_month_raw')} AS change_conv_prior_month,
         {lenient('change_conv_last_year_raw')} AS change_conv_last_year,
         {lenient('fast_track_gv_raw')} AS fast_track_gv,
         {lenient('fast_track_gv_prior_month_raw')} AS fast_track_gv_prior_month,
         {lenient('fast_track_gv_last_year_raw')} AS fast_track_gv_last_year
  FROM rows_raw
)
"""

METRIC_NAMES = [
    "total_gv_pct", "change_gv_prior_month", "change_gv_last_year", "uv_prior_month", "uv_last_year", "conv_pctl",
    "change_conv_prior_month", "change_conv_last_year", "fast_track_gv", "fast_track_gv_prior_month",
    "fast_track_gv_last_year",
]
METRIC_COLUMNS = ", ".join(METRIC_NAMES)
