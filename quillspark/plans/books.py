"""Book documents: feed fields, retailer links, subject codes and catalog summaries.

Inputs are the document export ``book_docs`` (one row per document) and the newsletter
export ``newsletter_books``. Link lists stay as raw JSON in the export and are resolved
with Spark's VARIANT functions, so no document passes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions import flags
from quillspark.functions.links import book_site_links, named_entry_count, newsletter_links
from quillspark.functions.numbers import optional_int
from quillspark.functions.text import NULL_TOKENS, scrub_null_token, slugify, strip_html
from quillspark.tables import read_table, spread

LINK_COLUMNS = ["doc_id", "primary_isbn13", "retailer", "product_uri"]


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_docs")


def _usable(uri) -> F.Column:
    return uri.isNotNull() & (uri != "")


# --- feed fields --------------------------------------------------------------------------


def feed_fields(docs: DataFrame) -> DataFrame:
    """Cleaned scalar fields of each document (see ``book_feed_fields``) plus passthrough fields."""
    slug = F.when(F.size(F.col("legacy_slugs")) > 0, F.get(F.col("legacy_slugs"), 0)).otherwise(slugify(F.col("title")))
    return docs.select(
        "doc_id",
        F.col("primary_isbn").alias("primary_isbn13"),
        strip_html(F.col("description")).alias("description"),
        slug.alias("slug"),
        flags.present_flag(F.col("partner_title")).alias("partner_title"),
        flags.yes_only_flag(F.col("bundle")).alias("bundle"),
        flags.yes_only_flag(F.col("marketingservices")).alias("marketingservices"),
        flags.yes_no_or_null(F.col("publicdomain")).alias("publicdomain"),
        flags.yes_no_or_keep(F.col("libraryprice")).alias("libraryprice"),
        flags.true_false_or_keep(F.col("award_winner")).alias("award_winner"),
        optional_int(F.col("page_count")).alias("page_count"),
        optional_int(F.col("volume")).alias("volume"),
        optional_int(F.col("apple_ean")).alias("apple_ean"),
        "title", "asin", "google_id", "publisher", "territories", "print", "bisac_status", "pub_date",
        F.col("onsaledate").alias("live_date"),
        F.col("price").alias("us_list_price"),
        "series_name", "image", "reviewquote",
        F.col("partner_title").isNotNull().alias("is_partner"),
    )


FEED_FIELD_COLUMNS = [
    "doc_id", "primary_isbn13", "description", "slug", "partner_title", "bundle", "marketingservices", "publicdomain",
    "libraryprice", "award_winner", "page_count", "volume", "apple_ean",
]


def book_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the scalar fields of each book document for the title links feed.

    HTML tags are stripped from descriptions, a slug comes from the first legacy slug or
    the title, Yes/No/true/false flags become Y/N, and integer fields accept ``3.0``.
    """
    docs = _docs(spark, data_dir)
    return feed_fields(spread(docs)).select(*FEED_FIELD_COLUMNS)


# The slug is folded with Unicode NFKD in the job; DuckDB's strip_accents is the closest match.
BOOK_FEED_FIELDS_SQL = r"""
SELECT doc_id, primary_isbn AS primary_isbn13,
  regexp_replace(description, '<[^>\n]*>', '', 'g') AS description,
  CASE WHEN len(legacy_slugs) > 0 THEN legacy_slugs[1]
       ELSE coalesce(regexp_replace(regexp_replace(strip_accents(lower(title)), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), '') END AS slug,
  CASE WHEN partner_title IS NOT NULL THEN 'Y' ELSE 'N' END AS partner_title,
  CASE WHEN bundle = 'Yes' THEN 'Y' ELSE 'N' END AS bundle,
  CASE WHEN marketingservices = 'Yes' THEN 'Y' ELSE 'N' END AS marketingservices,
  CASE WHEN publicdomain = 'Yes' THEN 'Y' WHEN publicdomain = 'No' THEN 'N' END AS publicdomain,
  CASE WHEN libraryprice = 'Yes' THEN 'Y' WHEN libraryprice = 'No' THEN 'N' ELSE libraryprice END AS libraryprice,
  CASE WHEN award_winner = 'true' THEN 'Y' WHEN award_winner = 'false' THEN 'N' ELSE award_winner END AS award_winner,
  CASE WHEN regexp_full_match(page_count, '-?[0-9]+(\.[0-9]*)?') AND TRY_CAST(page_count AS DECIMAL(38,9)) = floor(TRY_CAST(page_count AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(page_count AS DECIMAL(38,9)) AS BIGINT) END AS page_count,
  CASE WHEN regexp_full_match(volume, '-?[0-9]+(\.[0-9]*)?') AND TRY_CAST(volume AS DECIMAL(38,9)) = floor(TRY_CAST(volume AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(volume AS DECIMAL(38,9)) AS BIGINT) END AS volume,
  CASE WHEN regexp_full_match(apple_ean, '-?[0-9]+(\.[0-9]*)?') AND TRY_CAST(apple_ean AS DECIMAL(38,9)) = floor(TRY_CAST(apple_ean AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(apple_ean AS DECIMAL(38,9)) AS BIGINT) END AS apple_ean
FROM book_docs
"""


# --- link entries -------------------------------------------------------------------------


def link_entries(docs: DataFrame) -> DataFrame:
    """One row per link of each document's chosen list (documents with an empty list vanish)."""
    return docs.select(
        "doc_id", F.col("primary_isbn").alias("primary_isbn13"), F.inline(book_site_links(F.col("retailer_site_links")))
    )


def newsletter_entries(news: DataFrame) -> DataFrame:
    """One row per named newsletter link; null or keyless documents give one ('', '')."""
    return news.select(
        "doc_id", F.col("primary_isbn").alias("primary_isbn13"), F.inline(newsletter_links(F.col("retailer_links")))
    )


def book_link_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest each book document's retailer site links into one row per link."""
    return link_entries(_docs(spark, data_dir))


_BOOK_LINKS_SQL = r"""
book_lists AS (
  SELECT doc_id, primary_isbn, retailer_site_links AS raw,
         CASE WHEN retailer_site_links IS NULL THEN 'null' ELSE json_type(retailer_site_links) END AS kind,
         CASE WHEN json_type(retailer_site_links) = 'OBJECT' THEN json_keys(retailer_site_links) END AS keys
  FROM book_docs
),
book_chosen AS (
  SELECT doc_id, primary_isbn, kind, keys,
         CASE WHEN kind = 'OBJECT' AND list_contains(keys, '6') THEN json_extract(raw, '$."6"')
              WHEN kind = 'OBJECT' AND list_contains(keys, '1') THEN json_extract(raw, '$."1"')
              WHEN kind = 'ARRAY' THEN CAST(raw AS JSON) END AS list
  FROM book_lists
),
book_links AS (
  SELECT doc_id, primary_isbn AS primary_isbn13, '' AS retailer, '' AS product_uri FROM book_chosen WHERE kind = 'null'
  UNION ALL
  SELECT doc_id, primary_isbn, NULL, NULL FROM book_chosen
  WHERE kind = 'OBJECT' AND NOT list_contains(keys, '6') AND NOT list_contains(keys, '1') AND len(keys) > 0
  UNION ALL
  SELECT doc_id, primary_isbn, CASE WHEN e.name IS NOT NULL THEN e.name END, CASE WHEN e.name IS NOT NULL THEN e.url END
  FROM (SELECT doc_id, primary_isbn, unnest(from_json(list, '[{"name":"VARCHAR","url":"VARCHAR"}]')) AS e
        FROM book_chosen WHERE list IS NOT NULL)
)
"""

_NEWSLETTER_LINKS_SQL = r"""
news_lists AS (
  SELECT doc_id, primary_isbn, retailer_links AS raw,
         coalesce(json_type(retailer_links) = 'OBJECT' AND list_contains(json_keys(retailer_links), '1'), false) AS has_one
  FROM newsletter_books
),
news_links AS (
  SELECT doc_id, primary_isbn AS primary_isbn13, '' AS retailer, '' AS product_uri FROM news_lists WHERE NOT has_one
  UNION ALL
  SELECT doc_id, primary_isbn, e.name, e.url
  FROM (SELECT doc_id, primary_isbn, unnest(from_json(json_extract(raw, '$."1"'), '[{"name":"VARCHAR","url":"VARCHAR"}]')) AS e
        FROM news_lists WHERE has_one)
  WHERE e.name IS NOT NULL
)
"""

BOOK_LINK_ENTRIES_SQL = f"WITH {_BOOK_LINKS_SQL} SELECT doc_id, primary_isbn13, retailer, product_uri FROM book_links"


def newsletter_link_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest newsletter book links into one row per named retailer link."""
    return newsletter_entries(read_table(spark, data_dir, "newsletter_books"))


NEWSLETTER_LINK_ENTRIES_SQL = f"WITH {_NEWSLETTER_LINKS_SQL} SELECT doc_id, primary_isbn13, retailer, product_uri FROM news_links"


def books_missing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-partner books with no usable link of their own and none from any newsletter.

    Own links are judged on the parsed array itself, so this needs no explode or shuffle
    of links; only the usable newsletter works (one row per work) are shuffled.
    """
    docs = _docs(spark, data_dir).where(F.col("partner_title").isNull() & F.col("primary_isbn").isNotNull())
    links = docs.select("doc_id", "primary_isbn", book_site_links(F.col("retailer_site_links")).alias("links"))
    own = links.where(~F.exists("links", lambda l: _usable(l["product_uri"])))
    news_ok = (
        newsletter_entries(read_table(spark, data_dir, "newsletter_books"))
        .where(_usable(F.col("product_uri")))
        .select(F.col("primary_isbn13").alias("primary_isbn"))
        .distinct()
    )
    return own.join(news_ok, "primary_isbn", "left_anti").select(
        "doc_id", "primary_isbn", F.size("links").cast("long").alias("own_links")
    )


BOOKS_MISSING_LINKS_SQL = f"""
WITH {_BOOK_LINKS_SQL}, {_NEWSLETTER_LINKS_SQL}
SELECT d.doc_id, d.primary_isbn, (SELECT count(*) FROM book_links b WHERE b.doc_id = d.doc_id) AS own_links
FROM book_docs d
WHERE d.partner_title IS NULL AND d.primary_isbn IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM book_links b WHERE b.doc_id = d.doc_id AND b.product_uri IS NOT NULL AND b.product_uri <> '')
  AND NOT EXISTS (SELECT 1 FROM news_links n WHERE n.primary_isbn13 = d.primary_isbn AND n.product_uri IS NOT NULL AND n.product_uri <> '')
"""


def backfilled_links(docs: DataFrame, news: DataFrame) -> DataFrame:
    """Links of non-partner documents, placeholders ('' uri) replaced by newsletter links."""
    own = link_entries(docs.where(F.col("partner_title").isNull()))
    nl = (
        newsletter_entries(news)
        .select(F.col("primary_isbn13").alias("nl_isbn"), F.col("retailer").alias("nl_retailer"), F.col("product_uri").alias("nl_uri"))
        .distinct()
    )
    blank = own.where(F.col("product_uri") == "")
    kept = own.where(~F.coalesce(F.col("product_uri") == "", F.lit(False)))
    filled = blank.join(nl, blank.primary_isbn13 == nl.nl_isbn, "left").select(
        "doc_id",
        "primary_isbn13",
        F.when(F.col("nl_isbn").isNotNull(), F.col("nl_retailer")).otherwise(F.lit("")).alias("retailer"),
        F.when(F.col("nl_isbn").isNotNull(), F.col("nl_uri")).otherwise(F.lit("")).alias("product_uri"),
    )
    out = kept.unionByName(filled)
    return out.select(
        "doc_id", "primary_isbn13", F.coalesce("retailer", F.lit("")).alias("retailer"), F.coalesce("product_uri", F.lit("")).alias("product_uri")
    ).distinct()


def link_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-partner books whose link is the empty placeholder take their newsletter links."""
    return backfilled_links(_docs(spark, data_dir), read_table(spark, data_dir, "newsletter_books"))


LINK_BACKFILL_SQL = f"""
WITH {_BOOK_LINKS_SQL}, {_NEWSLETTER_LINKS_SQL},
own AS (SELECT b.* FROM book_links b JOIN book_docs d ON b.doc_id = d.doc_id WHERE d.partner_title IS NULL),
filled AS (
  SELECT o.doc_id, o.primary_isbn13,
         CASE WHEN n.primary_isbn13 IS NOT NULL THEN n.retailer ELSE '' END AS retailer,
         CASE WHEN n.primary_isbn13 IS NOT NULL THEN n.product_uri ELSE '' END AS product_uri
  FROM own o LEFT JOIN news_links n ON n.primary_isbn13 = o.primary_isbn13
  WHERE o.product_uri = ''
),
allrows AS (
  SELECT doc_id, primary_isbn13, retailer, product_uri FROM own WHERE product_uri IS NULL OR product_uri <> ''
  UNION ALL SELECT * FROM filled
)
SELECT DISTINCT doc_id, primary_isbn13, coalesce(retailer, '') AS retailer, coalesce(product_uri, '') AS product_uri FROM allrows
"""


def partner_links(docs: DataFrame, news: DataFrame) -> DataFrame:
    """Partner documents with at least one own link take their works' newsletter links instead."""
    partners = docs.where(F.col("partner_title").isNotNull() & (F.size(book_site_links(F.col("retailer_site_links"))) > 0))
    nl = (
        newsletter_entries(news)
        .where(~F.coalesce(F.col("product_uri") == "", F.lit(False)))
        .select(F.col("primary_isbn13").alias("nl_isbn"), F.col("retailer").alias("nl_retailer"), F.col("product_uri").alias("nl_uri"))
        .distinct()
    )
    joined = partners.join(nl, partners.primary_isbn == nl.nl_isbn, "left")
    return joined.select(
        "doc_id",
        F.col("primary_isbn").alias("primary_isbn13"),
        F.when(F.col("nl_isbn").isNotNull(), F.coalesce("nl_retailer", F.lit(""))).otherwise(F.lit("")).alias("retailer"),
        F.when(F.col("nl_isbn").isNotNull(), F.coalesce("nl_uri", F.lit(""))).otherwise(F.lit("")).alias("product_uri"),
    ).distinct()


def partner_link_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner books drop their own retailer links and take their newsletter links instead."""
    return partner_links(_docs(spark, data_dir), read_table(spark, data_dir, "newsletter_books"))


PARTNER_LINK_OVERRIDE_SQL = f"""
WITH {_BOOK_LINKS_SQL}, {_NEWSLETTER_LINKS_SQL},
partners AS (
  SELECT d.doc_id, d.primary_isbn FROM book_docs d
  WHERE d.partner_title IS NOT NULL AND EXISTS (SELECT 1 FROM book_links b WHERE b.doc_id = d.doc_id)
),
nl AS (SELECT * FROM news_links WHERE product_uri IS NULL OR product_uri <> '')
SELECT DISTINCT p.doc_id, p.primary_isbn AS primary_isbn13,
       CASE WHEN n.primary_isbn13 IS NOT NULL THEN coalesce(n.retailer, '') ELSE '' END AS retailer,
       CASE WHEN n.primary_isbn13 IS NOT NULL THEN coalesce(n.product_uri, '') ELSE '' END AS product_uri
FROM partners p LEFT JOIN nl n ON n.primary_isbn13 = p.primary_isbn
"""


def retailer_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retailer: works with at least one usable link in their documents, and link rows."""
    links = link_entries(_docs(spark, data_dir)).where(
        F.col("retailer").isNotNull() & (F.col("retailer") != "") & _usable(F.col("product_uri"))
    )
    return links.groupBy("retailer").agg(F.countDistinct("primary_isbn13").alias("works"), F.count(F.lit(1)).alias("links"))


RETAILER_LINK_COVERAGE_SQL = f"""
WITH {_BOOK_LINKS_SQL}
SELECT retailer, count(DISTINCT primary_isbn13) AS works, count(*) AS links
FROM book_links WHERE retailer IS NOT NULL AND retailer <> '' AND product_uri IS NOT NULL AND product_uri <> ''
GROUP BY retailer
"""


def publisher_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: documents, works, described documents and documents with named links."""
    docs = _docs(spark, data_dir)
    return docs.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("docs"),
        F.countDistinct("primary_isbn").alias("works"),
        F.count_if(F.col("description").isNotNull() & (F.col("description") != "")).alias("described"),
        F.count_if(named_entry_count(F.col("retailer_site_links")) > 0).alias("linked"),
    )


PUBLISHER_CATALOG_SUMMARY_SQL = f"""
WITH {_BOOK_LINKS_SQL},
linked AS (SELECT DISTINCT b.doc_id FROM book_links b JOIN book_docs d ON b.doc_id = d.doc_id
           WHERE b.retailer IS NOT NULL AND d.retailer_site_links IS NOT NULL)
SELECT publisher, count(*) AS docs, count(DISTINCT primary_isbn) AS works,
       count(*) FILTER (WHERE description IS NOT NULL AND description <> '') AS described,
       count(*) FILTER (WHERE doc_id IN (SELECT doc_id FROM linked)) AS linked
FROM book_docs GROUP BY publisher
"""


# --- subject codes ------------------------------------------------------------------------


def title_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and subject code, in list order, for the subject lookup table.

    Null and the whole-value spellings ``nan`` and ``None`` become ''. Publish with
    ``quillspark.sinks.files.write_csv`` and ``quillspark.sinks.tables.reload_table``.
    """
    docs = _docs(spark, data_dir)
    return docs.select("title", "primary_isbn", F.explode("bisacs").alias("bisac")).select(
        scrub_null_token(F.col("bisac")).alias("bisac"),
        scrub_null_token(F.col("title")).alias("title"),
        scrub_null_token(F.col("primary_isbn")).alias("primary_isbn13"),
    )


TITLE_SUBJECTS_SQL = """
SELECT CASE WHEN b IS NULL OR b IN ('nan', 'None') THEN '' ELSE b END AS bisac,
       CASE WHEN title IS NULL OR title IN ('nan', 'None') THEN '' ELSE title END AS title,
       CASE WHEN primary_isbn IS NULL OR primary_isbn IN ('nan', 'None') THEN '' ELSE primary_isbn END AS primary_isbn13
FROM (SELECT title, primary_isbn, unnest(bisacs) AS b FROM book_docs)
"""


def _codes(docs: DataFrame) -> DataFrame:
    exploded = docs.select("doc_id", "primary_isbn", F.explode("bisacs").alias("bisac"))
    return exploded.where(F.col("bisac").isNotNull() & (F.col("bisac") != "") & ~F.col("bisac").isin(*NULL_TOKENS))


def subject_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and works filed under each subject code."""
    return _codes(_docs(spark, data_dir)).groupBy("bisac").agg(
        F.countDistinct("doc_id").alias("docs"), F.countDistinct("primary_isbn").alias("works")
    )


SUBJECT_CODE_COUNTS_SQL = """
SELECT b AS bisac, count(DISTINCT doc_id) AS docs, count(DISTINCT primary_isbn) AS works
FROM (SELECT doc_id, primary_isbn, unnest(bisacs) AS b FROM book_docs)
WHERE b IS NOT NULL AND b NOT IN ('', 'nan', 'None')
GROUP BY b
"""


def subject_prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject code uses rolled up from code to three-letter prefix to the grand total."""
    codes = _codes(_docs(spark, data_dir)).select(F.substring("bisac", 1, 3).alias("prefix"), "bisac")
    return codes.rollup("prefix", "bisac").agg(F.count(F.lit(1)).alias("n"))


SUBJECT_PREFIX_ROLLUP_SQL = """
SELECT substr(b, 1, 3) AS prefix, b AS bisac, count(*) AS n
FROM (SELECT unnest(bisacs) AS b FROM book_docs)
WHERE b IS NOT NULL AND b NOT IN ('', 'nan', 'None')
GROUP BY ROLLUP (substr(b, 1, 3), b)
"""


# --- duplicate and latest documents -------------------------------------------------------


def book_duplicate_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works exported as two or more documents, with distinct titles and the newest document."""
    docs = _docs(spark, data_dir).where(F.col("primary_isbn").isNotNull())
    return (
        docs.groupBy("primary_isbn")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.countDistinct("title").alias("n_titles"),
            F.max_by("doc_id", F.struct("updated_at", "doc_id")).alias("latest_doc_id"),
        )
        .where(F.col("n_docs") >= 2)
    )


BOOK_DUPLICATE_DOCS_SQL = """
SELECT primary_isbn, count(*) AS n_docs, count(DISTINCT title) AS n_titles,
       arg_max(doc_id, (updated_at, doc_id)) AS latest_doc_id
FROM book_docs WHERE primary_isbn IS NOT NULL GROUP BY primary_isbn HAVING count(*) >= 2
"""

LATEST_DOC_COLUMNS = ["primary_isbn", "doc_id", "updated_at", "title", "publisher", "asin"]


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep the row with the greatest ``order`` values per ``key`` (an aggregate, not a window,
    so a key holding a large share of rows is reduced map-side)."""
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(key).agg(best.alias("r")).select(key, "r.*")


def book_latest_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book master: the newest document per work (greatest updated_at, then doc_id).

    The same rule merges later exports into a stored master with
    ``quillspark.sinks.tables.upsert_latest``; any order of batches gives this result.
    """
    docs = _docs(spark, data_dir).where(F.col("primary_isbn").isNotNull()).select(*LATEST_DOC_COLUMNS)
    return latest_per_key(docs, "primary_isbn", ["updated_at", "doc_id"]).select(*LATEST_DOC_COLUMNS)


BOOK_LATEST_DOCS_SQL = """
SELECT primary_isbn, doc_id, updated_at, title, publisher, asin FROM (
  SELECT *, row_number() OVER (PARTITION BY primary_isbn ORDER BY updated_at DESC, doc_id DESC) AS rn
  FROM book_docs WHERE primary_isbn IS NOT NULL
) WHERE rn = 1
"""


# --- near-duplicate descriptions ----------------------------------------------------------


def description_near_duplicates(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of documents whose descriptions are near copies (3-shingle Jaccard >= 0.8).

    Catches re-exported and copied blurbs. Uses MinHash banding, so pairs at 0.9 or more
    are found with probability above 0.999, and every returned pair's similarity is exact.
    """
    from quillspark.operators.near_duplicates import near_duplicate_pairs

    return near_duplicate_pairs(_docs(spark, data_dir), "doc_id", "description", threshold=threshold)


def publish_title_subjects(
    spark: SparkSession, data_dir: str, csv_path: str, targets: tuple[tuple[str, bool], ...] = (("title_to_bisac", True), ("title_to_bisac_mirror", False))
) -> None:
    """Write the subject lookup as a UTF-8 CSV and reload it into two tables: the first
    loads '' as null, the second keeps ''. The rows are computed once."""
    from quillspark.sinks.tables import dual_publish

    dual_publish(spark, title_subjects(spark, data_dir), list(targets), csv_path)
