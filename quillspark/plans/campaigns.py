"""Deal campaign results: typing, per-country metrics, identifier matching and summaries.

Input is ``campaign_reports``: report files as exported, one row per CSV row, all cells
text. A campaign row that appears twice in a report (at another position) counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.csv_cells import csv_cells
from quillspark.functions.dates import us_date
from quillspark.functions.numbers import currency, plain_decimal, plain_integer, trimmed_id
from quillspark.functions.text import strip_formula_quotes
from quillspark.plans import sqlparts as q
from quillspark.tables import read_table

COUNTRIES = ["us", "uk", "ca", "in", "au"]
POSITION_COLUMNS = ["report_file", "row_no"]


def distinct_reports(reports: DataFrame) -> DataFrame:
    """Report rows without file and position, each distinct row once."""
    return reports.drop(*POSITION_COLUMNS).distinct()


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_reports(read_table(spark, data_dir, "campaign_reports"))


def typed_columns() -> list[F.Column]:
    """Declared types of the campaign results table."""
    cols = [
        trimmed_id(F.col("campaign_id")).alias("campaign_id"),
        "title", "author", "category", "state",
        us_date(F.col("submitted_date")).alias("submitted_date"),
        us_date(F.col("featured_date")).alias("featured_date"),
        us_date(F.col("end_date")).alias("end_date"),
        currency(F.col("deal_cost")).alias("deal_cost"),
    ]
    cols += [plain_decimal(F.col(f"deal_price_{c}")).alias(f"deal_price_{c}") for c in COUNTRIES]
    cols += [plain_integer(F.col(f"estimated_subscribers_{c}")).alias(f"estimated_{c}_subscribers") for c in COUNTRIES]
    cols += [plain_integer(F.col(f"total_clicks_{c}")).alias(f"total_clicks_{c}") for c in COUNTRIES]
    cols += [plain_decimal(F.col(f"total_sales_{c}")).alias(f"total_sales_{c}") for c in COUNTRIES]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def campaign_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct report row with declared dates, decimals and integers.

    Publish with ``quillspark.sinks.tables.replace_table``, which recreates the table
    with these types.
    """
    return _reports(spark, data_dir).select(*typed_columns())


CAMPAIGN_TYPED_SQL = f"""
SELECT {q.trimmed_id('campaign_id')} AS campaign_id, title, author, category, state,
  {q.us_date('submitted_date')} AS submitted_date, {q.us_date('featured_date')} AS featured_date, {q.us_date('end_date')} AS end_date,
  {q.plain_decimal("replace(replace(deal_cost, '$', ''), ',', '')")} AS deal_cost,
  {', '.join(f"{q.plain_decimal(f'deal_price_{c}')} AS deal_price_{c}" for c in COUNTRIES)},
  {', '.join(f"{q.plain_integer(f'estimated_subscribers_{c}')} AS estimated_{c}_subscribers" for c in COUNTRIES)},
  {', '.join(f"{q.plain_integer(f'total_clicks_{c}')} AS total_clicks_{c}" for c in COUNTRIES)},
  {', '.join(f"{q.plain_decimal(f'total_sales_{c}')} AS total_sales_{c}" for c in COUNTRIES)}
FROM (SELECT DISTINCT * EXCLUDE (report_file, row_no) FROM campaign_reports)
"""


# --- landed report files --------------------------------------------------------------------

#: Header text of each report column, with its name in ``campaign_reports``.
REPORT_HEADERS = {
    "Campaign ID": "campaign_id",
    "Title": "title",
    "Author": "author",
    "Category": "category",
    "State": "state",
    "Submitted Date": "submitted_date",
    "Featured Date": "featured_date",
    "End Date": "end_date",
    "Deal Cost": "deal_cost",
    **{f"Deal Price ({c.upper()})": f"deal_price_{c}" for c in COUNTRIES},
    **{f"Estimated {c.upper()} Subscribers": f"estimated_subscribers_{c}" for c in COUNTRIES},
    **{f"Total Clicks ({c.upper()})": f"total_clicks_{c}" for c in COUNTRIES},
    **{f"Total Sales ({c.upper()})": f"total_sales_{c}" for c in COUNTRIES},
    "ISBNS": "isbns",
    "ASINS": "asins",
}


def landed_campaign_reports(lines: DataFrame) -> DataFrame:
    """Report files held as CSV records ``(path, line_no, record)``, in the columns of ``campaign_reports``.

    Record 1 of a file is its header. Columns are found by name, in any order, and unknown ones are
    ignored; an empty or missing cell is null. Campaign matching can start from the result.
    """
    headers = lines.where(F.col("line_no") == 1).groupBy("path").agg(csv_cells(F.min("record")).alias("header"))
    position = lambda text: F.nullif(F.array_position("header", text), F.lit(0)).cast("int")
    places = headers.select("path", *[position(text).alias(f"at_{name}") for text, name in REPORT_HEADERS.items()])
    rows = lines.where(F.col("line_no") > 1).withColumn("cells", csv_cells(F.col("record"))).join(places, "path")
    cell = lambda name: F.nullif(F.try_element_at("cells", F.col(f"at_{name}")), F.lit(""))
    return rows.select(F.col("path").alias("report_file"), F.col("line_no").alias("row_no"), *[cell(n).alias(n) for n in REPORT_HEADERS.values()])


def campaign_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the landed campaign report files as a typed row, repeated records kept."""
    reports = landed_campaign_reports(read_table(spark, data_dir, "campaign_lines"))
    return reports.select(
        F.col("report_file").alias("path"), F.col("row_no").alias("line_no"), *typed_columns(),
        F.translate("isbns", '="', "").alias("isbns"), "asins",
    )


CAMPAIGN_REPORT_LOAD_SQL = f"""
WITH headers AS (SELECT path, {q.csv_cells('record')} AS header FROM campaign_lines WHERE line_no = 1),
cells AS (SELECT path, line_no, {q.csv_cells('record')} AS cells FROM campaign_lines WHERE line_no > 1),
r AS (
  SELECT path, line_no,
    {', '.join(f"nullif(cells[list_position(header, '{text}')], '') AS {name}" for text, name in REPORT_HEADERS.items())}
  FROM cells JOIN headers USING (path)
)
SELECT path, line_no, {q.trimmed_id('campaign_id')} AS campaign_id, title, author, category, state,
  {q.us_date('submitted_date')} AS submitted_date, {q.us_date('featured_date')} AS featured_date, {q.us_date('end_date')} AS end_date,
  {q.plain_decimal("replace(replace(deal_cost, '$', ''), ',', '')")} AS deal_cost,
  {', '.join(f"{q.plain_decimal(f'deal_price_{c}')} AS deal_price_{c}" for c in COUNTRIES)},
  {', '.join(f"{q.plain_integer(f'estimated_subscribers_{c}')} AS estimated_{c}_subscribers" for c in COUNTRIES)},
  {', '.join(f"{q.plain_integer(f'total_clicks_{c}')} AS total_clicks_{c}" for c in COUNTRIES)},
  {', '.join(f"{q.plain_decimal(f'total_sales_{c}')} AS total_sales_{c}" for c in COUNTRIES)},
  replace(replace(isbns, '=', ''), '"', '') AS isbns, asins
FROM r
"""


def deal_cost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency value of every distinct deal cost text."""
    raw = read_table(spark, data_dir, "campaign_reports").select(F.col("deal_cost").alias("raw"))
    return raw.where(F.col("raw").isNotNull()).distinct().select("raw", currency(F.col("raw")).alias("value"))


DEAL_COST_VALUES_SQL = f"""
SELECT raw, {q.plain_decimal("replace(replace(raw, '$', ''), ',', '')")} AS value
FROM (SELECT DISTINCT deal_cost AS raw FROM campaign_reports WHERE deal_cost IS NOT NULL)
"""


def campaign_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign row and country: price, audience, clicks, sales and click rate."""
    rows = _reports(spark, data_dir)
    groups = F.array(
        *[
            F.struct(
                F.lit(c.upper()).alias("country"),
                plain_decimal(F.col(f"deal_price_{c}")).alias("deal_price"),
                plain_integer(F.col(f"estimated_subscribers_{c}")).alias("subscribers"),
                plain_integer(F.col(f"total_clicks_{c}")).alias("clicks"),
                plain_decimal(F.col(f"total_sales_{c}")).alias("sales"),
            )
            for c in COUNTRIES
        ]
    )
    long = rows.select(
        trimmed_id(F.col("campaign_id")).alias("campaign_id"),
        us_date(F.col("featured_date")).alias("featured_date"),
        F.inline(groups),
    )
    long = long.where(
        F.col("deal_price").isNotNull() | F.col("subscribers").isNotNull() | F.col("clicks").isNotNull() | F.col("sales").isNotNull()
    )
    rate = F.when(F.col("subscribers") != 0, F.col("clicks").cast("double") / F.col("subscribers").cast("double"))
    return long.withColumn("click_rate", rate)


CAMPAIGN_COUNTRY_METRICS_SQL = f"""
WITH r AS (SELECT DISTINCT * EXCLUDE (report_file, row_no) FROM campaign_reports),
long AS (
  {' UNION ALL '.join(f'''SELECT {q.trimmed_id('campaign_id')} AS campaign_id, {q.us_date('featured_date')} AS featured_date,
     '{c.upper()}' AS country, {q.plain_decimal(f'deal_price_{c}')} AS deal_price,
     {q.plain_integer(f'estimated_subscribers_{c}')} AS subscribers, {q.plain_integer(f'total_clicks_{c}')} AS clicks,
     {q.plain_decimal(f'total_sales_{c}')} AS sales FROM r''' for c in COUNTRIES)}
)
SELECT *, CASE WHEN subscribers <> 0 THEN CAST(clicks AS DOUBLE) / CAST(subscribers AS DOUBLE) END AS click_rate
FROM long WHERE deal_price IS NOT NULL OR subscribers IS NOT NULL OR clicks IS NOT NULL OR sales IS NOT NULL
"""


def campaign_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of featured campaigns: count, cost, US clicks and US sales."""
    rows = _reports(spark, data_dir).withColumn("featured", us_date(F.col("featured_date"))).where(F.col("featured").isNotNull())
    return rows.groupBy(F.trunc("featured", "month").alias("month")).agg(
        F.countDistinct(F.regexp_replace("campaign_id", r"^\s+|\s+$", "")).alias("campaigns"),
        F.sum(currency(F.col("deal_cost"))).cast("decimal(20,2)").alias("deal_cost_total"),
        F.sum(plain_integer(F.col("total_clicks_us"))).alias("clicks_us_total"),
        F.sum(plain_decimal(F.col("total_sales_us"))).cast("decimal(20,2)").alias("sales_us_total"),
    )


CAMPAIGN_MONTHLY_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * EXCLUDE (report_file, row_no) FROM campaign_reports),
t AS (SELECT *, {q.us_date('featured_date')} AS featured FROM r)
SELECT CAST(date_trunc('month', featured) AS DATE) AS month,
       count(DISTINCT regexp_replace(campaign_id, '^\\s+|\\s+$', '', 'g')) AS campaigns,
       CAST(sum({q.plain_decimal("replace(replace(deal_cost, '$', ''), ',', '')")}) AS DECIMAL(20,2)) AS deal_cost_total,
       CAST(sum({q.plain_integer('total_clicks_us')}) AS BIGINT) AS clicks_us_total,
       CAST(sum({q.plain_decimal('total_sales_us')}) AS DECIMAL(20,2)) AS sales_us_total
FROM t WHERE featured IS NOT NULL GROUP BY 1
"""


def campaign_top_click_rate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` campaigns per category by US click rate (clicks / subscribers)."""
    rows = read_table(spark, data_dir, "campaign_reports")
    rated = rows.select(
        trimmed_id(F.col("campaign_id")).alias("campaign_id"),
        "category",
        F.try_divide(plain_integer(F.col("total_clicks_us")).cast("double"), plain_integer(F.col("estimated_subscribers_us")).cast("double")).alias("rate"),
    ).where(F.col("campaign_id").isNotNull() & F.col("rate").isNotNull())
    best = rated.groupBy("campaign_id", "category").agg(F.max("rate").alias("rate"))
    w = Window.partitionBy("category").orderBy(F.col("rate").desc(), F.col("campaign_id").asc())
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int").alias("rank"), "campaign_id", "rate")
    )


CAMPAIGN_TOP_CLICK_RATE_SQL = f"""
WITH t AS (
  SELECT {q.trimmed_id('campaign_id')} AS campaign_id, category,
         {q.plain_integer('total_clicks_us')} AS clicks, {q.plain_integer('estimated_subscribers_us')} AS subs
  FROM campaign_reports
),
b AS (
  SELECT campaign_id, category, max(CAST(clicks AS DOUBLE) / CAST(subs AS DOUBLE)) AS rate FROM t
  WHERE campaign_id IS NOT NULL AND clicks IS NOT NULL AND subs IS NOT NULL AND subs <> 0
  GROUP BY campaign_id, category
),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY rate DESC, campaign_id ASC) AS rank FROM b)
SELECT category, CAST(rank AS INTEGER) AS rank, campaign_id, rate FROM r WHERE rank <= 5
"""


# --- identifier matching ------------------------------------------------------------------


def _tokens(text: F.Column) -> F.Column:
    """Comma list -> tokens without trimming; a null list is one null token."""
    return F.coalesce(F.split(text, ","), F.array(F.lit(None).cast("string")))


def candidates(reports: DataFrame) -> DataFrame:
    """One candidate per report row, ISBN token and ASIN token; equal candidates once.

    Positions are dropped before the product, so a row repeated in the report multiplies
    nothing.
    """
    base = reports.drop(*POSITION_COLUMNS).withColumn("isbns", strip_formula_quotes(F.col("isbns")))
    c = base.withColumn("isbn_token", F.explode(_tokens(F.col("isbns")))).withColumn(
        "asin_token", F.explode(_tokens(F.col("asins")))
    )
    return c.distinct()


def isbn_lookup(pricing: DataFrame) -> DataFrame:
    """Distinct active (primary_isbn13, isbn13) pairs with a real work ISBN."""
    return (
        pricing.where(F.col("primary_isbn13").isNotNull() & (F.col("primary_isbn13") != "") & (F.col("active") == 1))
        .select("primary_isbn13", "isbn13")
        .distinct()
    )


def isbn_tier(cands: DataFrame, pricing: DataFrame) -> DataFrame:
    """Candidates left-joined on their ISBN token to the active crosswalk."""
    lk = isbn_lookup(pricing)
    return cands.join(lk, cands.isbn_token == lk.isbn13, "left").drop("isbn13")


def campaign_isbn_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """First matching tier of campaign results: ISBN tokens resolved to active work ISBNs."""
    tier = isbn_tier(candidates(read_table(spark, data_dir, "campaign_reports")), read_table(spark, data_dir, "pricing"))
    return tier.select("campaign_id", "isbn_token", "asin_token", "primary_isbn13")


_ISBN_TIER_SQL = """
cands AS (
  SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (report_file, row_no, isbns), replace(replace(isbns, '=', ''), '"', '') AS isbns FROM campaign_reports
  ) r,
  LATERAL (SELECT unnest(CASE WHEN r.isbns IS NULL THEN [NULL] ELSE string_split(r.isbns, ',') END) AS isbn_token) i,
  LATERAL (SELECT unnest(CASE WHEN r.asins IS NULL THEN [NULL] ELSE string_split(r.asins, ',') END) AS asin_token) a
),
lk AS (SELECT DISTINCT primary_isbn13, isbn13 FROM pricing WHERE primary_isbn13 IS NOT NULL AND primary_isbn13 <> '' AND active = 1),
tier AS (SELECT c.*, lk.primary_isbn13 FROM cands c LEFT JOIN lk ON c.isbn_token = lk.isbn13)
"""

CAMPAIGN_ISBN_TIER_SQL = f"WITH {_ISBN_TIER_SQL} SELECT campaign_id, isbn_token, asin_token, primary_isbn13 FROM tier"


def campaign_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load check after the ISBN tier: candidate rows and those still unresolved."""
    tier = campaign_isbn_tier(spark, data_dir)
    return tier.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("primary_isbn13").isNull()).alias("unresolved"))


CAMPAIGN_MATCH_COUNTS_SQL = f"""
WITH {_ISBN_TIER_SQL}
SELECT count(*) AS rows, count(*) FILTER (WHERE primary_isbn13 IS NULL) AS unresolved FROM tier
"""


def campaign_title_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign titles that match the titles of several works exactly."""
    pricing = read_table(spark, data_dir, "pricing").where(F.col("title").isNotNull() & F.col("primary_isbn13").isNotNull())
    works = pricing.groupBy("title").agg(F.countDistinct("primary_isbn13").alias("n_works")).where(F.col("n_works") >= 2)
    titles = read_table(spark, data_dir, "campaign_reports").where(F.col("title").isNotNull()).select("title").distinct()
    return titles.join(works, "title")


CAMPAIGN_TITLE_FANOUT_SQL = """
WITH w AS (
  SELECT title, count(DISTINCT primary_isbn13) AS n_works FROM pricing
  WHERE title IS NOT NULL AND primary_isbn13 IS NOT NULL GROUP BY title HAVING count(DISTINCT primary_isbn13) >= 2
)
SELECT t.title, w.n_works FROM (SELECT DISTINCT title FROM campaign_reports WHERE title IS NOT NULL) t JOIN w ON t.title = w.title
"""


def campaign_unknown_asins(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASINs listed in campaign reports that no catalog row or book document knows."""
    rows = read_table(spark, data_dir, "campaign_reports").where(F.col("asins").isNotNull())
    tokens = rows.select("campaign_id", F.explode(F.split("asins", ",")).alias("asin")).where(F.col("asin") != "")
    per = tokens.groupBy("asin").agg(F.countDistinct("campaign_id").alias("n_campaigns"))
    known = (
        read_table(spark, data_dir, "catalog_asins").select("asin")
        .unionByName(read_table(spark, data_dir, "book_docs").select("asin"))
        .where(F.col("asin").isNotNull())
    )
    return per.join(known, "asin", "left_anti")


CAMPAIGN_UNKNOWN_ASINS_SQL = """
WITH t AS (SELECT campaign_id, unnest(string_split(asins, ',')) AS asin FROM campaign_reports WHERE asins IS NOT NULL)
SELECT asin, count(DISTINCT campaign_id) AS n_campaigns FROM t
WHERE asin <> '' AND asin NOT IN (SELECT asin FROM catalog_asins WHERE asin IS NOT NULL)
  AND asin NOT IN (SELECT asin FROM book_docs WHERE asin IS NOT NULL)
GROUP BY asin
"""


def promo_campaign_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns featured while a promotion of the same work was running.

    Campaign works come from the ISBN tier; promotions from the promotion grid, running
    from start to end date (or the start day alone). The join is an equi-join on the work
    ISBN with the date range as a filter, so no pair of unrelated rows is formed.
    """
    from quillspark.plans.promos import promo_grid

    tier = isbn_tier(candidates(read_table(spark, data_dir, "campaign_reports")), read_table(spark, data_dir, "pricing"))
    works = (
        tier.where(F.col("primary_isbn13").isNotNull())
        .select("campaign_id", "primary_isbn13", us_date(F.col("featured_date")).alias("featured_date"))
        .where(F.col("featured_date").isNotNull())
        .distinct()
    )
    promos = (
        promo_grid(spark, data_dir)
        .where(F.col("start_date").isNotNull() & F.col("primaryisbn13").isNotNull())
        .select("primaryisbn13", F.col("campaign").alias("promo_campaign"), "start_date", "end_date")
        .distinct()
    )
    cond = (
        (works.primary_isbn13 == promos.primaryisbn13)
        & (works.featured_date >= promos.start_date)
        & (works.featured_date <= F.coalesce(promos.end_date, promos.start_date))
    )
    return works.join(promos, cond).select(
        "campaign_id", "primary_isbn13", "featured_date", "promo_campaign", "start_date", "end_date"
    ).distinct()


def _promo_alignment_sql() -> str:
    from quillspark.plans.promos import PROMO_GRID_BASE_SQL

    return f"""
WITH {_ISBN_TIER_SQL}, {PROMO_GRID_BASE_SQL},
w AS (SELECT DISTINCT campaign_id, primary_isbn13, {q.us_date('featured_date')} AS featured_date FROM tier WHERE primary_isbn13 IS NOT NULL)
SELECT DISTINCT w.campaign_id, w.primary_isbn13, w.featured_date, g.campaign AS promo_campaign, g.start_date, g.end_date
FROM w JOIN grid g ON g.primaryisbn13 = w.primary_isbn13
 AND w.featured_date >= g.start_date AND w.featured_date <= coalesce(g.end_date, g.start_date)
WHERE w.featured_date IS NOT NULL AND g.start_date IS NOT NULL
"""


PROMO_CAMPAIGN_ALIGNMENT_SQL = _promo_alignment_sql()
