"""Campaign results resolved to work ISBNs by ISBN, then ASIN, then exact title.

Each report row's ISBN list is exploded into candidates, keeping list positions so that
"first" means report order. Tiers run in order and an
earlier tier always wins:

1. ISBN tier: ISBN token -> active crosswalk pair.
2. Between tiers, candidates are reduced to the first row per campaign, title, author,
   featured date, cost and work ISBN. This leaves one unresolved row per campaign.
3. ASIN tier: the title links feed's ASIN -> work pairs. Of the row's ASIN list, the first
   one that the feed knows counts.
4. Title tier: the pricing table's exact title -> work pairs, for rows still unresolved;
   a shared title can match several works.

Reductions are ``min_by`` aggregates on the ordinal, so a campaign with a very long ISBN
list is reduced map-side rather than in one task. Each tier is one join, whose key is null for rows
that are already resolved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.text import strip_formula_quotes
from quillspark.plans.campaigns import isbn_lookup, typed_columns
from quillspark.plans.title_links import feed_asin_pairs
from quillspark.tables import read_table

TIER_KEYS = ["campaign_id", "title", "author", "featured_date", "deal_cost", "primary_isbn13"]
LEAD_COLUMNS = ["isbn13", "featured_date", "deal_price_us"]


def ordered_candidates(reports: DataFrame) -> DataFrame:
    """Candidates, one per ISBN token, with an ordinal (file, row, ISBN position)."""
    null_token = F.array(F.lit(None).cast("string"))
    base = reports.withColumn("isbns", strip_formula_quotes(F.col("isbns")))
    c = base.select(
        "*", F.posexplode(F.coalesce(F.split("isbns", ","), null_token)).alias("isbn_pos", "isbn_token")
    )
    return c.withColumn("ordinal", F.struct("report_file", "row_no", "isbn_pos")).drop(
        "report_file", "row_no", "isbn_pos"
    )


def keep_first(df: DataFrame, keys: list[str]) -> DataFrame:
    """The first row (smallest ``ordinal``) of each group of rows equal in ``keys``."""
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col("ordinal")).alias("r")).select(*keys, "r.*")


def next_tier(df: DataFrame, pairs: DataFrame, key: Column, name: str) -> DataFrame:
    """Give unresolved rows the works of ``pairs(key, work)`` for their ``key``; resolved rows have no key and match nothing."""
    open_key = F.when(F.col("primary_isbn13").isNull(), key)
    joined = df.join(pairs, open_key == F.col("key"), "left")
    return joined.withColumns(
        {"primary_isbn13": F.coalesce("primary_isbn13", "work"), "tier": F.coalesce("tier", F.when(F.col("work").isNotNull(), F.lit(name)))}
    ).drop("key", "work")


def with_known_asin(df: DataFrame, asin_works: DataFrame) -> DataFrame:
    """Give unresolved rows, one for each value of the tier keys, the works of the first ASIN in their list that has any."""
    asins = F.when(F.col("primary_isbn13").isNull(), F.split("asins", ","))
    listed = df.select("*", F.posexplode_outer(asins).alias("place", "asin_token")).join(asin_works, F.col("asin_token") == F.col("key"), "left")
    others = [c for c in df.columns if c not in TIER_KEYS]
    known = F.when(F.col("works").isNotNull(), F.col("place"))
    found = listed.groupBy(*TIER_KEYS).agg(F.any_value(F.struct(*others)).alias("r"), F.min_by("works", known).alias("works"))
    found = found.select(*TIER_KEYS, "r.*", F.explode_outer("works").alias("work"))
    return found.withColumns(
        {"primary_isbn13": F.coalesce("primary_isbn13", "work"), "tier": F.coalesce("tier", F.when(F.col("work").isNotNull(), F.lit("asin")))}
    ).drop("work")


def resolve(cands: DataFrame, isbn_pairs: DataFrame, asin_works: DataFrame, title_pairs: DataFrame) -> DataFrame:
    """Run the three tiers; returns candidates with ``primary_isbn13`` (null when unresolved)
    and ``tier``, the tier that resolved them (null when none did)."""
    nothing = F.lit(None).cast("string")
    rows = next_tier(cands.withColumns({"primary_isbn13": nothing, "tier": nothing}), isbn_pairs, F.col("isbn_token"), "isbn")
    rows = keep_first(with_known_asin(keep_first(rows, TIER_KEYS), asin_works), TIER_KEYS)
    return next_tier(rows, title_pairs, F.col("title"), "title")


def _lookups(pricing: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Works by active ISBN and by title, one row a pair, and the list of works of every ASIN."""
    is_work = (F.col("primary_isbn13") != "") & F.col("primary_isbn13").isNotNull()
    pairs = lambda df, key: df.where(F.col(key).isNotNull() & is_work).select(F.col(key).alias("key"), F.col("primary_isbn13").alias("work")).distinct()
    asin_works = pairs(feed.where("asin <> ''"), "asin").groupBy("key").agg(F.collect_list("work").alias("works"))
    return pairs(isbn_lookup(pricing), "isbn13"), asin_works, pairs(pricing, "title")


def campaign_results_from(reports: DataFrame, pricing: DataFrame, feed: DataFrame) -> DataFrame:
    """Typed campaign results with their resolved work ISBN, key columns first."""
    resolved = resolve(ordered_candidates(reports), *_lookups(pricing, feed))
    raw = resolved.drop("isbns", "asins", "isbn_token", "ordinal", "tier").distinct()
    typed = raw.select(F.col("primary_isbn13").alias("isbn13"), *typed_columns()).distinct()
    rest = [c for c in typed.columns if c not in LEAD_COLUMNS]
    return typed.select(*LEAD_COLUMNS, *rest)


def tier_counts_from(reports: DataFrame, pricing: DataFrame, feed: DataFrame) -> DataFrame:
    """Per matching tier (isbn, asin, title, unresolved): resolved rows and campaigns."""
    resolved = resolve(ordered_candidates(reports), *_lookups(pricing, feed))
    rows = resolved.select("campaign_id", "title", "author", "featured_date", "deal_cost", "primary_isbn13", "tier").distinct()
    return rows.groupBy(F.coalesce("tier", F.lit("unresolved")).alias("tier")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("campaign_id").alias("campaigns")
    )


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASIN -> work pairs of the title links feed built from the same exports."""
    return feed_asin_pairs(
        read_table(spark, data_dir, "book_docs"),
        read_table(spark, data_dir, "pricing"),
        read_table(spark, data_dir, "catalog_asins"),
        read_table(spark, data_dir, "kep_titles"),
    )


def campaign_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load check of campaign matching: how many rows and campaigns each tier resolved and
    how many stay unresolved, to watch the share that falls through to title matching."""
    return tier_counts_from(read_table(spark, data_dir, "campaign_reports"), read_table(spark, data_dir, "pricing"), _feed(spark, data_dir))


def campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each campaign report row to work ISBNs and publish typed campaign results.

    The ASIN tier uses the title links feed built from the same exports. Publish with
    ``quillspark.sinks.tables.replace_table`` (key columns first, declared types).
    """
    return campaign_results_from(read_table(spark, data_dir, "campaign_reports"), read_table(spark, data_dir, "pricing"), _feed(spark, data_dir))


def _campaign_tiers_sql(final: str) -> str:
    from quillspark.plans import sqlparts as q
    from quillspark.plans.campaigns import COUNTRIES
    from quillspark.plans.title_links import feed_ctes

    keys = "campaign_id, title, author, featured_date, deal_cost, primary_isbn13"
    typed = ", ".join(
        [
            "primary_isbn13 AS isbn13",
            f"{q.us_date('featured_date')} AS featured_date",
            f"{q.plain_decimal('deal_price_us')} AS deal_price_us",
            f"{q.trimmed_id('campaign_id')} AS campaign_id",
            "title", "author", "category", "state",
            f"{q.us_date('submitted_date')} AS submitted_date",
            f"{q.us_date('end_date')} AS end_date",
            q.plain_decimal("replace(replace(deal_cost, '$', ''), ',', '')") + " AS deal_cost",
        ]
        + [f"{q.plain_decimal(f'deal_price_{c}')} AS deal_price_{c}" for c in COUNTRIES if c != "us"]
        + [f"{q.plain_integer(f'estimated_subscribers_{c}')} AS estimated_{c}_subscribers" for c in COUNTRIES]
        + [f"{q.plain_integer(f'total_clicks_{c}')} AS total_clicks_{c}" for c in COUNTRIES]
        + [f"{q.plain_decimal(f'total_sales_{c}')} AS total_sales_{c}" for c in COUNTRIES]
    )
    return f"""
WITH {feed_ctes()},
feed_pairs AS (
  SELECT DISTINCT a.asin AS lk_asin, d.primary_isbn AS primary_isbn13
  FROM asins a JOIN book_docs d ON a.doc_id = d.doc_id
  WHERE a.doc_id IN (SELECT doc_id FROM links) AND a.asin <> '' AND d.primary_isbn IS NOT NULL AND d.primary_isbn <> ''
),
isbn_pairs AS (
  SELECT DISTINCT primary_isbn13, isbn13 FROM pricing WHERE primary_isbn13 IS NOT NULL AND primary_isbn13 <> '' AND active = 1
),
title_pairs AS (
  SELECT DISTINCT title AS lk_title, primary_isbn13 FROM pricing WHERE title IS NOT NULL AND primary_isbn13 IS NOT NULL AND primary_isbn13 <> ''
),
base AS (
  SELECT * EXCLUDE (isbns), CASE WHEN isbns IS NULL THEN [NULL] ELSE string_split(replace(replace(isbns, '=', ''), '"', ''), ',') END AS isbn_list
  FROM campaign_reports
),
cands AS (
  SELECT * EXCLUDE (isbn_list), unnest(isbn_list) AS isbn_token, generate_subscripts(isbn_list, 1) AS isbn_pos FROM base
),
t1 AS (
  SELECT c.*, p.primary_isbn13, CASE WHEN p.primary_isbn13 IS NOT NULL THEN 'isbn' END AS tier
  FROM cands c LEFT JOIN isbn_pairs p ON c.isbn_token = p.isbn13
),
k1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY report_file, row_no, isbn_pos) AS rn FROM t1
  ) WHERE rn = 1
),
asin_tokens AS (
  SELECT report_file, row_no, isbn_pos, unnest(string_split(asins, ',')) AS token, generate_subscripts(string_split(asins, ','), 1) AS place
  FROM k1 WHERE primary_isbn13 IS NULL
),
first_asins AS (
  SELECT report_file, row_no, isbn_pos, arg_min(token, place) AS asin_token FROM asin_tokens
  WHERE token IN (SELECT lk_asin FROM feed_pairs) GROUP BY ALL
),
t2 AS (
  SELECT * FROM k1 WHERE primary_isbn13 IS NOT NULL
  UNION ALL
  SELECT k.* EXCLUDE (primary_isbn13, tier), f.primary_isbn13, CASE WHEN f.primary_isbn13 IS NOT NULL THEN 'asin' END AS tier
  FROM k1 k LEFT JOIN first_asins a ON (k.report_file, k.row_no, k.isbn_pos) = (a.report_file, a.row_no, a.isbn_pos)
  LEFT JOIN feed_pairs f ON a.asin_token = f.lk_asin
  WHERE k.primary_isbn13 IS NULL
),
k2 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY report_file, row_no, isbn_pos) AS rn FROM t2
  ) WHERE rn = 1
),
t3 AS (
  SELECT * FROM k2 WHERE primary_isbn13 IS NOT NULL
  UNION ALL
  SELECT k.* EXCLUDE (primary_isbn13, tier), p.primary_isbn13, CASE WHEN p.primary_isbn13 IS NOT NULL THEN 'title' END AS tier
  FROM k2 k LEFT JOIN title_pairs p ON k.title = p.lk_title
  WHERE k.primary_isbn13 IS NULL
)
{final.format(typed=typed)}
"""




def _campaign_results_sql() -> str:
    return _campaign_tiers_sql("SELECT DISTINCT {typed} FROM t3")


def _campaign_tier_counts_sql() -> str:
    return _campaign_tiers_sql(
        "SELECT coalesce(tier, 'unresolved') AS tier, count(*) AS rows, count(DISTINCT campaign_id) AS campaigns "
        "FROM (SELECT DISTINCT campaign_id, title, author, featured_date, deal_cost, primary_isbn13, tier FROM t3) GROUP BY 1"
    )


CAMPAIGN_RESULTS_SQL = _campaign_results_sql()
CAMPAIGN_TIER_COUNTS_SQL = _campaign_tier_counts_sql()


CAMPAIGN_RESULTS_TABLE = "ingests_campaign_report"


def publish_campaign_results(spark: SparkSession, data_dir: str, table: str = CAMPAIGN_RESULTS_TABLE) -> dict:
    """Recreate the campaign results table with its declared types, key columns first.

    Returns the load check observed during the write: rows, and rows left without a work ISBN.
    """
    from quillspark.sinks.tables import observe_counts, replace_table

    rows, observation = observe_counts(campaign_results(spark, data_dir), "isbn13")
    replace_table(spark, rows, table, LEAD_COLUMNS)
    return observation.get
