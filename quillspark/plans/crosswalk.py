"""Identifier matching: the edition crosswalk, retailer catalog, ASIN lookups and identity graphs.

``pricing`` is the source of the edition -> work crosswalk (``isbn13 -> primary_isbn13``),
which is not a function: an edition can point at several works. ``catalog_asins`` lists
retailer ASINs against edition ISBNs and ``kep_titles`` lists retired ASINs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators.graph import connected_components, follow_single_links
from quillspark.tables import read_table


def crosswalk_pairs(pricing: DataFrame) -> DataFrame:
    """Distinct (isbn13, primary_isbn13) pairs with both non-null; '' is kept as a value."""
    return (
        pricing.where(F.col("isbn13").isNotNull() & F.col("primary_isbn13").isNotNull())
        .select("isbn13", "primary_isbn13")
        .distinct()
    )


def edition_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct edition-to-work ISBN pairs of the pricing table."""
    return crosswalk_pairs(read_table(spark, data_dir, "pricing"))


EDITION_CROSSWALK_SQL = """
SELECT DISTINCT isbn13, primary_isbn13 FROM pricing WHERE isbn13 IS NOT NULL AND primary_isbn13 IS NOT NULL
"""


def crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editions mapped to two or more works, with the sorted list of those works."""
    pairs = crosswalk_pairs(read_table(spark, data_dir, "pricing")).where(F.col("primary_isbn13") != "")
    return (
        pairs.groupBy("isbn13")
        .agg(F.count(F.lit(1)).alias("n_primary"), F.array_sort(F.collect_list("primary_isbn13")).alias("primaries"))
        .where(F.col("n_primary") >= 2)
    )


CROSSWALK_CONFLICTS_SQL = """
SELECT isbn13, count(DISTINCT primary_isbn13) AS n_primary, list_sort(list(DISTINCT primary_isbn13)) AS primaries
FROM pricing WHERE primary_isbn13 IS NOT NULL AND primary_isbn13 <> ''
GROUP BY isbn13 HAVING count(DISTINCT primary_isbn13) >= 2
"""


def crosswalk_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each edition to its final work by following single crosswalk links.

    Status ``ok`` with the final ISBN, ``ambiguous`` where an ISBN has several targets, or
    ``cycle`` where the walk returns to an ISBN; ``steps`` counts links followed.
    """
    pricing = read_table(spark, data_dir, "pricing")
    links = (
        crosswalk_pairs(pricing)
        .where((F.col("primary_isbn13") != "") & (F.col("isbn13") != F.col("primary_isbn13")))
        .select(F.col("isbn13").alias("src"), F.col("primary_isbn13").alias("dst"))
    )
    starts = pricing.where(F.col("isbn13").isNotNull()).select(F.col("isbn13").alias("node")).distinct()
    walked = follow_single_links(starts, links)
    return walked.select(F.col("node").alias("isbn13"), "resolved", "status", "steps")


def catalog_asin_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASINs listed against two or more edition ISBNs in the catalog."""
    cat = read_table(spark, data_dir, "catalog_asins").where(
        F.col("reference_id").isNotNull() & (F.col("reference_id") != "")
    )
    return (
        cat.groupBy("asin")
        .agg(
            F.countDistinct("reference_id").alias("n_refs"),
            F.countDistinct(F.when(F.col("activate") == 1, F.col("reference_id"))).alias("active_refs"),
        )
        .where(F.col("n_refs") >= 2)
    )


CATALOG_ASIN_CONFLICTS_SQL = """
SELECT asin, count(DISTINCT reference_id) AS n_refs,
       count(DISTINCT CASE WHEN activate = 1 THEN reference_id END) AS active_refs
FROM catalog_asins WHERE reference_id IS NOT NULL AND reference_id <> ''
GROUP BY asin HAVING count(DISTINCT reference_id) >= 2
"""


def pricing_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest pricing row per (isbn13, currency); ties by smaller work ISBN, then smaller price.

    An aggregate (``min_by`` over an ordering key) rather than a window, so one hot
    edition is reduced map-side instead of in a single task.
    """
    p = read_table(spark, data_dir, "pricing")
    key = F.struct(
        (-F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', updated_at)")).alias("t"),
        F.col("primary_isbn13").isNull().alias("p_null"),
        F.col("primary_isbn13").alias("p"),
        F.col("list_price").isNull().alias("l_null"),
        F.col("list_price").alias("l"),
    )
    best = F.min_by(F.struct("updated_at", "primary_isbn13", "active", "list_price"), key)
    return p.groupBy("isbn13", "currency").agg(best.alias("r")).select(
        "isbn13", "currency", "r.updated_at", "r.primary_isbn13", "r.active", "r.list_price"
    )


PRICING_CURRENT_SQL = """
SELECT isbn13, currency, updated_at, primary_isbn13, active, list_price FROM (
  SELECT *, row_number() OVER (PARTITION BY isbn13, currency
                               ORDER BY updated_at DESC, primary_isbn13 ASC NULLS LAST, list_price ASC NULLS LAST) AS rn
  FROM pricing
) WHERE rn = 1
"""


# --- ASIN lookups of the title links feed -------------------------------------------------


def work_asins(catalog: DataFrame, pricing: DataFrame) -> DataFrame:
    """Distinct (primary_isbn13, asin): active catalog ASINs reached through the crosswalk."""
    pairs = catalog.where(F.col("activate") == 1).select("asin", "reference_id").distinct()
    xw = crosswalk_pairs(pricing)
    return pairs.join(xw, pairs.reference_id == xw.isbn13).select("primary_isbn13", "asin").distinct()


def active_asin_rows(docs: DataFrame, catalog: DataFrame, pricing: DataFrame) -> DataFrame:
    """Active ASINs of non-partner documents, or the document's own ASIN when none is found."""
    books = docs.where(F.col("partner_title").isNull()).select("doc_id", "primary_isbn", F.col("asin").alias("own_asin"))
    wa = work_asins(catalog, pricing)
    joined = books.join(wa, books.primary_isbn == wa.primary_isbn13, "left")
    return joined.select(
        "doc_id",
        F.col("primary_isbn").alias("primary_isbn13"),
        F.when(F.col("primary_isbn13").isNotNull(), F.col("asin")).otherwise(F.col("own_asin")).alias("asin"),
        F.lit(1).alias("asin_active"),
    ).distinct()


def active_asins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active retailer ASINs of each non-partner book, falling back to the book's own ASIN."""
    return active_asin_rows(
        read_table(spark, data_dir, "book_docs"),
        read_table(spark, data_dir, "catalog_asins"),
        read_table(spark, data_dir, "pricing"),
    )


ACTIVE_ASINS_SQL = """
WITH wa AS (
  SELECT DISTINCT x.primary_isbn13, c.asin
  FROM (SELECT DISTINCT asin, reference_id FROM catalog_asins WHERE activate = 1) c
  JOIN (SELECT DISTINCT isbn13, primary_isbn13 FROM pricing WHERE isbn13 IS NOT NULL AND primary_isbn13 IS NOT NULL) x
    ON c.reference_id = x.isbn13
)
SELECT DISTINCT d.doc_id, d.primary_isbn AS primary_isbn13,
       CASE WHEN wa.primary_isbn13 IS NOT NULL THEN wa.asin ELSE d.asin END AS asin, 1 AS asin_active
FROM book_docs d LEFT JOIN wa ON wa.primary_isbn13 = d.primary_isbn
WHERE d.partner_title IS NULL
"""


def inactive_asin_rows(docs: DataFrame, kep: DataFrame, pricing: DataFrame) -> DataFrame:
    """Retired ASINs of non-partner documents through the inactive list and the crosswalk."""
    k = kep.where(F.col("isbn").isNotNull() & F.col("asin").isNotNull())
    xw = crosswalk_pairs(pricing)
    books = docs.where(F.col("partner_title").isNull()).select("doc_id", "primary_isbn")
    return (
        k.join(xw, k.isbn == xw.isbn13)
        .join(books, F.col("primary_isbn13") == F.col("primary_isbn"))
        .select("doc_id", "primary_isbn13", "asin", F.lit(0).alias("asin_active"))
    )


def inactive_asins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retired ASINs of non-partner books, found through the inactive list and the crosswalk."""
    return inactive_asin_rows(
        read_table(spark, data_dir, "book_docs"),
        read_table(spark, data_dir, "kep_titles"),
        read_table(spark, data_dir, "pricing"),
    )


INACTIVE_ASINS_SQL = """
SELECT d.doc_id, x.primary_isbn13, k.asin, 0 AS asin_active
FROM kep_titles k
JOIN (SELECT DISTINCT isbn13, primary_isbn13 FROM pricing WHERE isbn13 IS NOT NULL AND primary_isbn13 IS NOT NULL) x ON k.isbn = x.isbn13
JOIN book_docs d ON d.primary_isbn = x.primary_isbn13 AND d.partner_title IS NULL
WHERE k.isbn IS NOT NULL AND k.asin IS NOT NULL
"""


# --- identity clusters --------------------------------------------------------------------


def identity_edges(pricing: DataFrame, catalog: DataFrame, docs: DataFrame) -> DataFrame:
    """Edges between (kind, id) nodes, encoded so that ISBN nodes sort before ASIN nodes."""

    def node(kind: str, c: str) -> F.Column:
        return F.concat(F.lit("0" if kind == "isbn" else "1"), F.col(c))

    def edges(df: DataFrame, a: str, ka: str, b: str, kb: str) -> DataFrame:
        ok = F.col(a).isNotNull() & (F.col(a) != "") & F.col(b).isNotNull() & (F.col(b) != "")
        return df.where(ok).select(node(ka, a).alias("src"), node(kb, b).alias("dst"))

    return (
        edges(pricing, "isbn13", "isbn", "primary_isbn13", "isbn")
        .unionByName(edges(catalog, "asin", "asin", "reference_id", "isbn"))
        .unionByName(edges(docs, "primary_isbn", "isbn", "asin", "asin"))
        .distinct()
    )


def work_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ISBN and ASIN grouped into identity clusters over all crosswalk, catalog and
    document links; a cluster is named by its smallest ISBN, else its smallest ASIN."""
    edges = identity_edges(
        read_table(spark, data_dir, "pricing"),
        read_table(spark, data_dir, "catalog_asins"),
        read_table(spark, data_dir, "book_docs"),
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.when(F.col("node").startswith("0"), F.lit("isbn")).otherwise(F.lit("asin")).alias("kind"),
        F.substring("node", 2, 1 << 30).alias("id"),
        F.substring("component", 2, 1 << 30).alias("cluster"),
        "size",
    )


CROSSWALK_CHAIN_RESOLUTION_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT isbn13 AS src, primary_isbn13 AS dst FROM pricing
  WHERE isbn13 IS NOT NULL AND primary_isbn13 IS NOT NULL AND primary_isbn13 <> '' AND isbn13 <> primary_isbn13
),
deg AS (SELECT src, count(*) AS n_out, min(dst) AS nxt FROM links GROUP BY src),
walk(start, cur, steps, seen, cycle) AS (
  SELECT isbn13, isbn13, 0, [isbn13], false FROM (SELECT DISTINCT isbn13 FROM pricing WHERE isbn13 IS NOT NULL)
  UNION ALL
  SELECT w.start, d.nxt, w.steps + 1, list_append(w.seen, d.nxt), list_contains(w.seen, d.nxt)
  FROM walk w JOIN deg d ON d.src = w.cur
  WHERE NOT w.cycle AND d.n_out = 1
),
last AS (SELECT start, arg_max(cur, steps) AS cur, max(steps) AS steps, bool_or(cycle) AS cycle FROM walk GROUP BY start)
SELECT l.start AS isbn13,
       CASE WHEN NOT l.cycle AND d.src IS NULL THEN l.cur END AS resolved,
       CASE WHEN l.cycle THEN 'cycle' WHEN d.src IS NULL THEN 'ok' ELSE 'ambiguous' END AS status,
       CAST(l.steps AS INTEGER) AS steps
FROM last l LEFT JOIN deg d ON d.src = l.cur
"""

# Reachability restatement: every node reaches every node of its component, so the cluster
# is the smallest reachable node (ISBN nodes are prefixed '0', ASIN nodes '1').
WORK_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE e0 AS (
  SELECT '0' || isbn13 AS a, '0' || primary_isbn13 AS b FROM pricing WHERE isbn13 <> '' AND primary_isbn13 <> ''
  UNION SELECT '1' || asin, '0' || reference_id FROM catalog_asins WHERE asin <> '' AND reference_id <> ''
  UNION SELECT '0' || primary_isbn, '1' || asin FROM book_docs WHERE primary_isbn <> '' AND asin <> ''
),
e AS (SELECT a, b FROM e0 UNION SELECT b, a FROM e0),
reach(a, b) AS (SELECT a, a FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a),
comp AS (SELECT a AS node, min(b) AS c, count(DISTINCT b) AS size FROM reach GROUP BY a)
SELECT CASE WHEN node[1] = '0' THEN 'isbn' ELSE 'asin' END AS kind, node[2:] AS id, c[2:] AS cluster, size FROM comp
"""
