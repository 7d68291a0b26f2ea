"""The title links feed: one row per book, ASIN and retailer link.

Non-partner books get their active catalog ASINs (through the edition crosswalk, or their
own ASIN when the catalog has none) and their retired ASINs from the inactive list; their
placeholder links are backfilled from newsletters. Partner books keep their own ASIN and
take their newsletter links instead of their own. The whole feed is one lazy plan of
joins on document and work keys; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.links import book_site_links
from quillspark.plans.books import backfilled_links, feed_fields, partner_links
from quillspark.plans.crosswalk import active_asin_rows, crosswalk_pairs, inactive_asin_rows
from quillspark.session import fresh_dir
from quillspark.sinks.tables import dual_publish
from quillspark.tables import read_table, spread

FEED_COLUMNS = [
    "title", "primary_isbn13", "asin", "apple_ean", "google_id", "publisher", "territories", "marketingservices",
    "publicdomain", "page_count", "bundle", "print", "partner_title", "bisac_status", "pub_date", "live_date",
    "us_list_price", "series_name", "volume", "award_winner", "legacy_slugs", "image", "description", "retailer",
    "product_uri", "asin_active", "libraryprice", "reviewquote",
]


def build_title_links(
    docs: DataFrame, news: DataFrame, pricing: DataFrame, catalog: DataFrame, kep: DataFrame
) -> DataFrame:
    """The feed from the five inputs (see the module docstring)."""
    partner_asins = docs.where(F.col("partner_title").isNotNull()).select(
        "doc_id", F.col("primary_isbn").alias("primary_isbn13"), "asin", F.lit(1).alias("asin_active")
    )
    asins = (
        active_asin_rows(docs, catalog, pricing)
        .unionByName(inactive_asin_rows(docs, kep, pricing))
        .unionByName(partner_asins)
        .select("doc_id", "asin", "asin_active")
    )
    links = backfilled_links(docs, news).unionByName(partner_links(docs, news)).select("doc_id", "retailer", "product_uri")
    fields = feed_fields(spread(docs)).drop("asin").withColumnRenamed("slug", "legacy_slugs").fillna("", ["description", "reviewquote"])
    # Documents with equal fields form a class. Rows are made distinct by class, so that long texts
    # are not repeated for every ASIN and link first.
    classes = fields.groupBy(*(c for c in fields.columns if c != "doc_id")).agg(F.min("doc_id").alias("class_id"), F.collect_list("doc_id").alias("doc_ids"))
    members = classes.select("class_id", F.explode("doc_ids").alias("doc_id"))
    rows = members.join(asins, "doc_id").join(links, "doc_id").drop("doc_id").distinct()
    return classes.join(rows, "class_id").select(*FEED_COLUMNS)


def feed_asin_pairs(docs: DataFrame, pricing: DataFrame, catalog: DataFrame, kep: DataFrame) -> DataFrame:
    """Distinct (asin, primary_isbn13) pairs of the feed, without building its other columns.

    A document's ASINs appear in the feed when it lists at least one link: a backfill or override replaces
    links, but leaves at least one row.
    """
    linked = docs.where(F.size(book_site_links(F.col("retailer_site_links"))) > 0)
    parts = (
        active_asin_rows(linked, catalog, pricing),
        inactive_asin_rows(linked, kep, pricing),
        linked.where(F.col("partner_title").isNotNull()).withColumnRenamed("primary_isbn", "primary_isbn13"),
    )
    return reduce(DataFrame.union, (part.select("asin", "primary_isbn13") for part in parts)).distinct()


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    names = ["book_docs", "newsletter_books", "pricing", "catalog_asins", "kep_titles"]
    return tuple(read_table(spark, data_dir, n) for n in names)


def title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the title links feed from the landed exports.

    Publish it with ``publish_title_links``.
    """
    return build_title_links(*_inputs(spark, data_dir))


def publish_title_links(spark: SparkSession, data_dir: str, csv_path: str, targets: list[tuple[str, bool]]) -> None:
    """Write the feed as a CSV export and reload every target table ``(name, empty_is_null)`` from
    the same rows, computed once."""
    dual_publish(spark, title_links(spark, data_dir), targets, csv_path)


# --- incremental upsert -------------------------------------------------------------------


def _changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` in the rows that only one of two snapshots of a table holds."""
    rows = lambda df, side: df.select(F.col(key).alias("key"), F.xxhash64(*new.columns).alias("row"), F.lit(side).alias("side"))
    sides = rows(old, 1).unionByName(rows(new, -1)).groupBy("key", "row").agg(F.sum("side").alias("n"))
    return sides.where("n != 0").select("key").distinct()


def changed_works(old: tuple[DataFrame, ...], new: tuple[DataFrame, ...]) -> DataFrame:
    """Work ISBNs whose feed rows can differ between two snapshots of the five inputs.

    A row that moved to another work counts for the work it left and the one it joined. A null work ISBN
    stands for the documents that have none.
    """
    keys = ["primary_isbn", "primary_isbn", "primary_isbn13", "reference_id", "isbn"]
    docs, news, pricing, catalog, inactive = (_changed_keys(*pair) for pair in zip(old, new, keys))
    works = crosswalk_pairs(old[2]).unionByName(crosswalk_pairs(new[2])).distinct()
    editions = catalog.unionByName(inactive).distinct()
    through = editions.join(works, editions.key == works.isbn13).select(F.col("primary_isbn13").alias("key"))
    return docs.unionByName(news).unionByName(pricing).unionByName(through).select(F.col("key").alias("work")).distinct()


def refresh_title_links(current: DataFrame, old: tuple[DataFrame, ...], new: tuple[DataFrame, ...]) -> DataFrame:
    """The feed of the ``new`` inputs from ``current``, the feed of the ``old`` ones.

    Both are snapshots in the order of ``build_title_links``. Only the documents of changed works are
    run through the feed plan; their rows are replaced as a whole and all others kept as they are.
    """
    works = changed_works(old, new).checkpoint()
    docs = new[0].join(works, new[0].primary_isbn.eqNullSafe(works.work), "left_semi")
    kept = current.join(works, current.primary_isbn13.eqNullSafe(works.work), "left_anti")
    return kept.unionByName(build_title_links(docs, *new[1:]))


def title_links_incremental(spark: SparkSession, data_dir: str, lookback_days: int = 30) -> DataFrame:
    """Upsert the feed for works changed since the last run.

    The last run is taken to be ``lookback_days`` before the newest document change: the
    feed as of then is built from the rows that existed then, written to the shared work
    folder, and refreshed with everything that changed afterwards. The result equals a
    full rebuild from today's exports.
    """
    new = _inputs(spark, data_dir)
    docs, news, pricing, catalog, kep = new
    since = docs.agg(F.max("updated_at")).first()[0]
    if since is None:
        return build_title_links(*new)
    t = F.lit(since - dt.timedelta(days=lookback_days)).cast("timestamp_ntz")
    old = (
        docs.where(F.col("updated_at") <= t),
        news.where(F.col("sent_at") <= t),
        pricing.where(F.col("updated_at") <= t),
        catalog.where(F.col("updated_at") <= t),
        kep,
    )
    path = fresh_dir(spark, "title-links")
    build_title_links(*old).write.parquet(path)
    return refresh_title_links(spark.read.parquet(path), old, new)


def _title_links_sql() -> str:
    return f"""
WITH {feed_ctes()}
SELECT DISTINCT {', '.join(('a.' if c in ('asin', 'asin_active') else 'l.' if c in ('retailer', 'product_uri') else 'f.') + c for c in FEED_COLUMNS)}
FROM fields f JOIN asins a ON a.doc_id = f.doc_id JOIN (SELECT DISTINCT * FROM links) l ON l.doc_id = f.doc_id
"""


def feed_ctes() -> str:
    """DuckDB common table expressions of the feed: asins, links and fields per document."""
    from quillspark.plans.books import _BOOK_LINKS_SQL, _NEWSLETTER_LINKS_SQL

    def as_int(c: str) -> str:
        d = f"TRY_CAST({c} AS DECIMAL(38,9))"
        return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]*)?') AND {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END"

    return f"""
{_BOOK_LINKS_SQL}, {_NEWSLETTER_LINKS_SQL},
xw AS (SELECT DISTINCT isbn13, primary_isbn13 FROM pricing WHERE isbn13 IS NOT NULL AND primary_isbn13 IS NOT NULL),
wa AS (
  SELECT DISTINCT x.primary_isbn13, c.asin
  FROM (SELECT DISTINCT asin, reference_id FROM catalog_asins WHERE activate = 1) c JOIN xw x ON c.reference_id = x.isbn13
),
active AS (
  SELECT DISTINCT d.doc_id, CASE WHEN wa.primary_isbn13 IS NOT NULL THEN wa.asin ELSE d.asin END AS asin, 1 AS asin_active
  FROM book_docs d LEFT JOIN wa ON wa.primary_isbn13 = d.primary_isbn WHERE d.partner_title IS NULL
),
inactive AS (
  SELECT d.doc_id, k.asin, 0 AS asin_active
  FROM kep_titles k JOIN xw x ON k.isbn = x.isbn13 JOIN book_docs d ON d.primary_isbn = x.primary_isbn13 AND d.partner_title IS NULL
  WHERE k.isbn IS NOT NULL AND k.asin IS NOT NULL
),
partner_asins AS (SELECT doc_id, asin, 1 AS asin_active FROM book_docs WHERE partner_title IS NOT NULL),
asins AS (SELECT * FROM active UNION ALL SELECT * FROM inactive UNION ALL SELECT * FROM partner_asins),
own AS (SELECT b.* FROM book_links b JOIN book_docs d ON b.doc_id = d.doc_id WHERE d.partner_title IS NULL),
filled AS (
  SELECT o.doc_id, CASE WHEN n.primary_isbn13 IS NOT NULL THEN n.retailer ELSE '' END AS retailer,
         CASE WHEN n.primary_isbn13 IS NOT NULL THEN n.product_uri ELSE '' END AS product_uri
  FROM own o LEFT JOIN news_links n ON n.primary_isbn13 = o.primary_isbn13 WHERE o.product_uri = ''
),
backfill AS (
  SELECT doc_id, retailer, product_uri FROM own WHERE product_uri IS NULL OR product_uri <> ''
  UNION ALL SELECT * FROM filled
),
partners AS (
  SELECT d.doc_id, d.primary_isbn FROM book_docs d
  WHERE d.partner_title IS NOT NULL AND EXISTS (SELECT 1 FROM book_links b WHERE b.doc_id = d.doc_id)
),
nl AS (SELECT * FROM news_links WHERE product_uri IS NULL OR product_uri <> ''),
partner_rows AS (
  SELECT p.doc_id, CASE WHEN n.primary_isbn13 IS NOT NULL THEN coalesce(n.retailer, '') ELSE '' END AS retailer,
         CASE WHEN n.primary_isbn13 IS NOT NULL THEN coalesce(n.product_uri, '') ELSE '' END AS product_uri
  FROM partners p LEFT JOIN nl n ON n.primary_isbn13 = p.primary_isbn
),
links AS (
  SELECT doc_id, coalesce(retailer, '') AS retailer, coalesce(product_uri, '') AS product_uri FROM backfill
  UNION ALL SELECT * FROM partner_rows
),
fields AS (
  SELECT doc_id, title, primary_isbn AS primary_isbn13, {as_int('apple_ean')} AS apple_ean, google_id, publisher, territories,
    CASE WHEN marketingservices = 'Yes' THEN 'Y' ELSE 'N' END AS marketingservices,
    CASE WHEN publicdomain = 'Yes' THEN 'Y' WHEN publicdomain = 'No' THEN 'N' END AS publicdomain,
    {as_int('page_count')} AS page_count,
    CASE WHEN bundle = 'Yes' THEN 'Y' ELSE 'N' END AS bundle, print,
    CASE WHEN partner_title IS NOT NULL THEN 'Y' ELSE 'N' END AS partner_title,
    bisac_status, pub_date, onsaledate AS live_date, price AS us_list_price, series_name, {as_int('volume')} AS volume,
    CASE WHEN award_winner = 'true' THEN 'Y' WHEN award_winner = 'false' THEN 'N' ELSE award_winner END AS award_winner,
    CASE WHEN len(legacy_slugs) > 0 THEN legacy_slugs[1]
         ELSE coalesce(regexp_replace(regexp_replace(strip_accents(lower(title)), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), '') END AS legacy_slugs,
    image, coalesce(regexp_replace(description, '<[^>\\n]*>', '', 'g'), '') AS description,
    CASE WHEN libraryprice = 'Yes' THEN 'Y' WHEN libraryprice = 'No' THEN 'N' ELSE libraryprice END AS libraryprice,
    coalesce(reviewquote, '') AS reviewquote
  FROM book_docs
)
"""


TITLE_LINKS_SQL = _title_links_sql()
TITLE_LINKS_INCREMENTAL_SQL = TITLE_LINKS_SQL


def title_links_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composition of the title links feed per retailer ('' for rows without a link): feed
    rows, works, and distinct active and retired ASINs, to watch what a publish will load."""
    feed = title_links(spark, data_dir)
    return feed.groupBy("retailer").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("primary_isbn13").alias("works"),
        F.countDistinct(F.when(F.col("asin_active") == 1, F.col("asin"))).alias("active_asins"),
        F.countDistinct(F.when(F.col("asin_active") == 0, F.col("asin"))).alias("retired_asins"),
    )


TITLE_LINKS_SUMMARY_SQL = f"""
SELECT retailer, count(*) AS rows, count(DISTINCT primary_isbn13) AS works,
       count(DISTINCT CASE WHEN asin_active = 1 THEN asin END) AS active_asins,
       count(DISTINCT CASE WHEN asin_active = 0 THEN asin END) AS retired_asins
FROM ({TITLE_LINKS_SQL}) GROUP BY retailer
"""
