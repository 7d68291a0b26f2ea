"""ISBNs as typed in the feeds, against those that the catalog knows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.text import strip_formula_quotes
from quillspark.tables import read_table


def clean_isbn(text: Column) -> Column:
    """The text without white space and hyphens, and then without a final ``.0``."""
    return F.regexp_replace(F.regexp_replace(text, r"(?U)[\s-]", ""), r"\.0\z", "")


def known_isbns(pricing: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct 13-digit ISBNs of editions and works."""
    texts = (pricing.select("isbn13"), pricing.select("primary_isbn13"), docs.select("primary_isbn"))
    return reduce(DataFrame.union, texts).where(F.col("isbn13").rlike(r"^[0-9]{13}\z")).distinct()


def isbn_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISBN texts that exact joins miss but that are known once cleaned.

    ``raw`` is the text as written in its ``source`` (promotions, catalog, inactive or campaigns), ``isbn13`` the cleaned
    one, and ``n`` how often it occurs there.
    """
    table = lambda name: read_table(spark, data_dir, name)
    tokens = F.explode(F.split(strip_formula_quotes(F.col("isbns")), ","))
    texts = {
        "promotions": table("promo_sheets").select("primary_isbn"),
        "catalog": table("catalog_asins").select("reference_id"),
        "inactive": table("kep_titles").select("isbn"),
        "campaigns": table("campaign_reports").select(tokens),
    }
    counts = [df.toDF("raw").groupBy(F.lit(source).alias("source"), "raw").agg(F.count(F.lit(1)).alias("n")) for source, df in texts.items()]
    # A text that cleaning leaves as it was is known as written, if at all.
    unclean = reduce(DataFrame.union, counts).withColumn("isbn13", clean_isbn(F.col("raw"))).where("isbn13 <> raw")
    known = known_isbns(table("pricing"), table("book_docs"))
    return unclean.join(known, "isbn13", "left_semi").select("source", "raw", "isbn13", "n")


ISBN_REPAIRS_SQL = r"""
WITH known AS (
  SELECT isbn13 FROM pricing UNION SELECT primary_isbn13 FROM pricing UNION SELECT primary_isbn FROM book_docs
), texts AS (
  SELECT 'promotions' AS source, primary_isbn AS raw FROM promo_sheets
  UNION ALL SELECT 'catalog', reference_id FROM catalog_asins
  UNION ALL SELECT 'inactive', isbn FROM kep_titles
  UNION ALL SELECT 'campaigns', unnest(string_split(replace(replace(isbns, '=', ''), '"', ''), ',')) FROM campaign_reports
), cleaned AS (
  SELECT source, raw, regexp_replace(regexp_replace(raw, '[\s\x0B\x{85}\p{Z}-]', '', 'g'), '\.0$', '') AS isbn13, count(*) AS n
  FROM texts GROUP BY ALL
)
SELECT source, raw, isbn13, n FROM cleaned
WHERE regexp_full_match(isbn13, '[0-9]{13}') AND isbn13 IN (SELECT isbn13 FROM known WHERE isbn13 IS NOT NULL)
  AND raw NOT IN (SELECT isbn13 FROM known WHERE isbn13 IS NOT NULL)
"""
